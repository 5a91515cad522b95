"""A page as a tree of block elements, with the features that tell articles from page furniture."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

# Never text of a page: code, metadata and the contents of controls.
NO_TEXT = {"script", "style", "noscript", "template", "head", "title", "textarea", "select", "datalist", "iframe", "object", "svg", "canvas"}
# What may stand in a head; anything else ends one that isn't closed.
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template"}
# Text that belongs to a form; it ends at the next block at the latest, so that one that isn't closed hides nothing else.
CONTROLS = {"button", "label", "option", "output", "legend"}
BLOCKS = {
    "html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd",
    "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "blockquote", "pre", "figure", "figcaption", "address", "details",
    "summary", "nav", "header", "footer", "aside", "form", "fieldset", "dialog", "center", "hgroup", "menu", "search",
}
# Elements without an end tag; those that separate blocks are not kept as nodes.
RULES = {"hr"}
SPACES = {"br", "wbr"}
# A start tag of these ends open elements of the given kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
        "tr": {"td", "th", "tr", "p"}, "tbody": {"td", "th", "tr", "thead", "tbody", "p"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# What class names, ids and roles say about an element, by kind.
HINTS = {
    "content": "article main content post entry story body text prose single blog news page document",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs tabs pagination pager toc skip",
    "head": "header masthead banner topbar branding logo toolbar",
    "foot": "footer colophon copyright legal bottom imprint contentinfo",
    "side": "sidebar aside side rail complementary widget widgets related recommended recommendations popular trending more teaser",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner300 adsense outbrain taboola",
    "notice": "cookie cookies consent gdpr notice alert alertdialog popup modal overlay toast warning disclaimer paywall",
    "form": "form newsletter subscribe subscription signup login search searchbox contact register",
    "comments": "comment comments reply replies respond disqus discussion feedback reviews guestbook",
    "share": "share sharing social follow tags tag byline author meta metadata rating toolbox",
}
KIND_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
# Tags that say the same as such a name.
TAG_KIND = {tag: KIND_OF[word] for tag, word in {
    "article": "article", "main": "main", "nav": "nav", "menu": "menu", "header": "header", "footer": "footer", "aside": "aside",
    "form": "form", "search": "search", "dialog": "modal"}.items()}
TAGS = ["p", "li", "ul", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "table", "td", "h1", "h2", "body", "blockquote"]
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

FEATURES = (
    [f"tag_{t}" for t in TAGS] + [f"own_{k}" for k in HINTS] + [f"above_{k}" for k in HINTS]
    + ["own_furniture", "above_furniture", "depth", "place", "siblings", "same_siblings", "chars", "share_of_page", "link_share", "links", "stops", "paragraphs",
       "chars_per_block", "start", "children", "parent_chars", "parent_link_share", "before_chars", "after_chars"]
)


class Page(HTMLParser):
    """Block elements in page order, and the runs of text between their boundaries."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints, self.marks = ["root"], [-1], [frozenset()], [None]
        self.runs: list[tuple[int, str, int]] = []  # node, text, characters inside links
        self._open, self._hidden, self._link = [0], [], False
        self._open_tags: Counter[str] = Counter()
        self._control = ""
        self._text: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if text := " ".join("".join(self._text).split()):
            node = self._open[-1]
            if not node:  # text outside all elements is judged like a paragraph of its own
                node = self._add("p", 0, frozenset(), None)
            self.runs.append((node, text, min(self._linked, len(text))))
        self._text, self._linked, self._link, self._control = [], 0, False, ""

    def _add(self, tag: str, parent: int, hints: frozenset[int], mark: str | None) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.hints.append(hints)
        self.marks.append(mark)
        return len(self.tags) - 1

    def _close(self) -> str:
        """End the innermost element and tell its tag."""
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden == ["head"] and tag not in IN_HEAD:
            self._hidden = []
        if self._hidden:
            if tag == self._hidden[-1] or self._hidden == ["head"] and tag in NO_TEXT:
                self._hidden.append(tag)
        if self._hidden:
            return
        if tag in NO_TEXT:
            self._hidden.append(tag)
        elif tag == "a":
            self._link = True
        elif tag in CONTROLS:
            self._control = tag
        elif tag in SPACES:
            self._text.append(" ")
        elif tag in RULES:
            self._flush()
        elif tag in BLOCKS:
            self._flush()
            while self.tags[self._open[-1]] in ENDS.get(tag, {"p"} if tag not in ("html", "body") else ()):
                self._close()
            values = dict(attrs)
            words = TOKEN.findall(" ".join(filter(None, (values.get("class"), values.get("id"), values.get("role")))))
            hints = {KIND_OF[w.lower()] for w in words if w.lower() in KIND_OF}
            hints = frozenset(hints | {TAG_KIND[tag]} if tag in TAG_KIND else hints)
            self._open.append(self._add(tag, self._open[-1], hints, values.get("data-mark")))
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in NO_TEXT:  # as in <script/>, which browsers leave open, but generators mean to close
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
        elif tag == "a":
            self._link = False
        elif tag == self._control:
            self._control = ""
        elif self._open_tags[tag]:
            self._flush()
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden = []
        if not self._hidden and not self._control:
            self._text.append(data)
            if self._link:
                self._linked += len(data.strip())

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` per node."""
        n = len(self.tags)
        parents = np.array(self.parents)
        chars, linked, links, stops, paragraphs, blocks, children = (np.zeros(n) for _ in range(7))
        start = np.full(n, -1.0)
        at = 0
        for node, text, in_link in self.runs:
            chars[node] += len(text)
            linked[node] += in_link
            links[node] += in_link > 0
            stops[node] += text.count(".") + text.count(",") + text.count("!") + text.count("?")
            blocks[node] += 1
            if start[node] < 0:
                start[node] = at
            at += len(text)
        depth = np.zeros(n)
        above = np.zeros((n, len(HINTS)))
        own = np.zeros((n, len(HINTS)))
        place, same = np.zeros(n), np.zeros(n)
        by_tag: dict[tuple[int, str], int] = {}
        for i in range(1, n):
            p = parents[i]
            depth[i] = depth[p] + 1
            own[i, list(self.hints[i])] = 1
            above[i] = np.maximum(above[p], own[p])
            place[i] = children[p]
            children[p] += 1
            by_tag[p, self.tags[i]] = by_tag.get((p, self.tags[i]), 0) + 1
        for i in range(n - 1, 0, -1):
            p = parents[i]
            for total in (chars, linked, links, stops, blocks, paragraphs):
                total[p] += total[i]
            paragraphs[p] += self.tags[i] == "p"
            same[i] = by_tag[p, self.tags[i]]
            if start[i] >= 0:
                start[p] = start[i] if start[p] < 0 else min(start[p], start[i])
        page = max(1.0, chars[0])
        share = linked / np.maximum(1, chars)
        before, after = np.zeros(n), np.zeros(n)
        latest: dict[int, int] = {}
        for i in range(1, n):  # text of the neighbours under the same parent
            if (j := latest.get(parents[i])) is not None:
                before[i], after[j] = chars[j], chars[i]
            latest[parents[i]] = i
        tag = np.array([[t == x for x in TAGS] for t in self.tags], float)
        up = np.maximum(parents, 0)
        numbers = np.stack([
            own[:, 1:].sum(1), above[:, 1:].sum(1),  # all kinds but the first, which is content
            depth, place, children[up], same, np.log1p(chars), chars / page, share, np.log1p(links), 100 * stops / np.maximum(20, chars), np.log1p(paragraphs),
            np.log1p(chars / np.maximum(1, blocks)), np.maximum(start, 0) / page, np.log1p(children), np.log1p(chars[up]), share[up], np.log1p(before), np.log1p(after)], axis=1)
        return np.concatenate([tag, own, above, numbers], axis=1)
