"""Made-up pages in many layouts, on which the article classifier is trained.

Every element is marked: ``1`` if the article or a part of it is inside, ``0`` if it is page
furniture. The layouts vary in what labels real pages: semantic tags or plain ``div``, telling class
names or none, long and very short paragraphs, furniture before, after, beside and inside the article.
"""

from __future__ import annotations

from html import escape
from random import Random

LETTERS = "eeeetttaaooiinnsshhrrdlucmfwypvbgkéüñжд中"
# Kinds of furniture: tags it comes in, class names, and how it is built.
FURNITURE = {
    "menu": (["nav", "div", "ul"], ["nav", "main-nav", "menu", "breadcrumb", "navbar", "pagination"], "links"),
    "head": (["header", "div"], ["header", "masthead", "site-header", "topbar", "branding"], "short"),
    "foot": (["footer", "div"], ["footer", "site-footer", "copyright", "colophon"], "short"),
    "side": (["aside", "div", "section"], ["sidebar", "related", "widget", "recommended", "popular", "teaser-list"], "teasers"),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo", "ad-slot"], "prose"),
    "notice": (["div", "section", "dialog"], ["cookie-notice", "consent", "gdpr", "alert", "notice", "popup"], "prose"),
    "form": (["form", "div"], ["newsletter", "subscribe", "search-form", "login", "signup", "contact-form"], "form"),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "disqus", "discussion", "replies"], "comments"),
    "share": (["div", "ul"], ["share", "social", "tags", "author-meta", "share-buttons"], "links"),
}
SEMANTIC = {"nav", "header", "footer", "aside", "form"}


class Layout:
    """Writes one page from the random numbers of its seed."""

    def __init__(self, seed: int):
        self.r = Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        text = " ".join("".join(r.choices(LETTERS, k=r.randint(1, 11))) for _ in range(r.randint(low, high)))
        return escape(text[:1].upper() + text[1:]) + self.r.choice(["", "", "", "", ",", ".", "!", "$$$"])

    def prose(self, low: int = 1, high: int = 60) -> str:
        mark = self.r.choice([".", ".", ".", "!!", "$$$", ""])
        return " ".join(self.words(1, 14) + mark for _ in range(max(1, self.r.randint(low, high) // 8)))

    def element(self, tag: str, inside: str, mark: int, name: str = "") -> str:
        attribute = f' {self.r.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f'<{tag}{attribute} data-mark="{mark}">{inside}</{tag}>'

    def links(self, low: int, high: int, tag: str = "li") -> str:
        return "".join(self.element(tag, f'<a href="/x">{self.words(1, 4)}</a>', 0) for _ in range(self.r.randint(low, high)))

    def furniture(self, kind: str) -> str:
        r = self.r
        tags, names, build = FURNITURE[kind]
        tag = r.choice(tags)
        # Furniture is recognisable by its tag or by its name.
        name = r.choice(names) if tag not in SEMANTIC or r.random() < 0.5 else ""
        if build == "links":
            inside = self.links(2, 9)
            inside = inside if tag in ("ul", "ol") else self.element("ul", inside, 0)
        elif build == "short":
            inside = r.choice([self.words(2, 12), self.element("p", self.words(2, 20), 0), self.element("h1", self.words(1, 4), 0), self.element("ul", self.links(1, 6), 0)])
        elif build == "teasers":
            inside = self.element("h3", self.words(1, 4), 0) + "".join(
                self.element(r.choice(["div", "li", "p"]), f'<a href="/x">{self.words(3, 9)}</a> {self.words(0, 15)}', 0) for _ in range(r.randint(1, 6)))
        elif build == "form":
            inside = self.element("p", self.words(2, 15), 0) + f'<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>'
        elif build == "comments":
            inside = self.element("h3", self.words(1, 3), 0) + "".join(
                self.element(r.choice(["div", "li", "article"]), self.element("p", self.prose(1, 50), 0), 0, r.choice(["comment", "reply", ""])) for _ in range(r.randint(1, 6)))
        else:
            inside = r.choice([self.words(2, 25), self.element("p", self.prose(1, 40), 0), self.prose(1, 40)])
        return self.element(tag, inside, 0, name)

    def article(self) -> str:
        r = self.r
        paragraphs = []
        for _ in range(r.choice([1, 2, 3, 5, 8, 13, 30])):
            kind = r.random()
            if kind < 0.74:
                paragraphs.append(self.element("p", self.prose(1, r.choice([3, 20, 80, 250])), 1))
            elif kind < 0.80:
                paragraphs.append(self.element(r.choice(["h2", "h3"]), self.words(1, 8), 1))
            elif kind < 0.86:
                paragraphs.append(self.element(r.choice(["ul", "ol"]), "".join(self.element("li", self.words(1, 15), 1) for _ in range(r.randint(2, 6))), 1))
            elif kind < 0.93:
                paragraphs.append(self.element("blockquote", self.element("p", self.prose(), 1), 1))
            elif kind < 0.96:
                rows = "".join(self.element("tr", "".join(self.element("td", self.words(1, 3), 1) for _ in range(3)), 1) for _ in range(r.randint(2, 5)))
                paragraphs.append(self.element("table", rows, 1))
            else:
                paragraphs.append(self.element("div", self.prose(), 1))
        if r.random() < 0.3:
            paragraphs.insert(r.randint(0, len(paragraphs)), self.furniture(r.choice(["advert", "share", "side", "form", "notice"])))
        title = self.element("h1", self.words(1, 12), 1) if r.random() < 0.8 else ""
        inside = title + "".join(paragraphs)
        if r.random() < 0.2:
            inside += self.furniture("comments")
        if r.random() < 0.15:  # an article without an element of its own
            return inside
        if r.random() < 0.06:  # a layout table with a menu column
            return self.element("table", self.element("tr", self.element("td", self.links(1, 6, "p"), 0) + self.element("td", inside, 1), 1), 1)
        tag = r.choice(["article", "article", "main", "div", "div", "section"])
        name = r.choice(["content", "post", "entry-content", "article-body", "story", "main"]) if tag in ("div", "section") or r.random() < 0.3 else ""
        return self.element(tag, inside, 1, name if r.random() < 0.85 else "")

    def page(self) -> str:
        r = self.r
        body = self.article()
        for _ in range(r.choice([0, 0, 1, 1, 2])):
            beside = self.furniture(r.choice(["side", "advert", "comments", "share"]))
            body = r.choice([beside + body, body + beside])
            body = self.element(r.choice(["div", "main", "section"]), body, 1, r.choice(["", "wrapper", "container", "page", "content", "row"]))
        before = [self.furniture(k) for k in ("head", "menu", "notice", "advert", "form") if r.random() < 0.5]
        after = [self.furniture(k) for k in ("comments", "side", "form", "notice", "foot") if r.random() < 0.5]
        r.shuffle(before)
        if r.random() < 0.1:  # a fragment without html and body
            return body
        return f'<html data-mark="1"><body data-mark="1">{"".join(before)}{body}{"".join(after)}</body></html>'
