"""A word-level BPE tokenizer compiled into a transducer that emits token counts.

What makes merging finite-state: a sequence of tokens is what BPE gives for a text exactly if every two
neighbours stay apart when they are encoded together. So the encoding of a text ends in the one token that gets along
with the last token before it. A state stands for the last token so far. A transition leads to a next token that stays
apart from it, and adds one to the count.

Which tokens may end at a symbol is told by an automaton over the symbols of all tokens (Aho and Corasick, "Efficient String
Matching", 1975). The transducer reads a word symbol by symbol and keeps the state and the count at every place, because a later, longer
token may begin there.

Transitions between tokens are compiled when texts first ask for them. The tokenizer's library is asked about single characters alone.
White space always leads back to the start, so the transitions of a whole word compose into one, which is kept too.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from itertools import pairwise

from tokenizers import Tokenizer

MAX_TRANSITIONS = 400_000  # compiled transitions that a task keeps; beyond, it starts compiling anew
MAX_WORDS = 400_000  # the same for composed transitions
MAX_WORD_CHARS = 64  # longer words are read symbol by symbol each time
WORD_END = "</w>"
LAST = 0x10000  # added to the code of a symbol that ends a word
# How the tokenizer splits texts into words: contractions, runs of letters, single digits, runs of marks.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, DIGIT, MARK = " a0!"
# The same for texts in which these four stand for all characters of their kinds outside ASCII.
WORDS = re.compile("|".join(CONTRACTIONS) + r"|[a-z]+|[0-9]|[^ a-z0-9]+")
NEVER = float("inf")
# The separators U+001C to U+001F are white space to Python's str.split, but text to tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"
GAP = re.compile(rf"[^\S{SEPARATORS}]+")


def words_of(text: str) -> list[str]:
    """The runs of characters between white space."""
    return GAP.split(text) if any(c in text for c in SEPARATORS) else text.split()


class Transitions(dict):
    """Whether a token may follow another: by ``number of the first * size + number of the second``, compiled when first asked for."""

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int]):
        super().__init__()
        self.size = len(ids)
        self._rank = {ids[left] * self.size + ids[right]: rank for rank, (left, right) in enumerate(merges)}
        self._parts = {ids[left + right]: (ids[left], ids[right], rank) for rank, (left, right) in enumerate(merges)}
        self._edges: tuple[dict, dict] = {}, {}

    def __missing__(self, pair: int) -> bool:
        left, right = divmod(pair, self.size)
        follows = self[pair] = left == self.size or self._apart(left, right)  # any token may come first
        return follows

    def _edge(self, token: int, side: int) -> list[tuple[int, float, float]]:
        """The symbols at the left (0) or right (1) edge of ``token`` while it is put together.

        With each come the ranks of the merges by which it appears and is merged away.
        """
        edges = self._edges[side]
        if token not in edges:
            symbol, gone, lives = token, NEVER, []
            while parts := self._parts.get(symbol):
                lives.append((symbol, parts[2], gone))
                symbol, gone = parts[side], parts[2]
            edges[token] = [*lives, (symbol, -1, gone)]
        return edges[token]

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of ``left`` to the start of ``right``. Of equal merges, the left one comes first."""
        starts = self._edge(right, 0)
        for a, a_born, a_gone in self._edge(left, 1):
            row = a * self.size
            for b, b_born, b_gone in starts:
                rank = self._rank.get(row + b)
                if rank is not None and rank < a_gone and rank <= b_gone and a_born <= b_gone and b_born < a_gone:
                    return False
        return True


class Node(dict):
    """A beginning of tokens: its children by symbol. Other symbols lead on from its longest proper end that begins tokens too."""

    __slots__ = ("ends", "shorter")

    def __init__(self):
        super().__init__()
        self.ends: tuple[tuple[int, int], ...] = ()  # the tokens that end here and where they begin, counted back; longest first
        self.shorter: Node | None = None

    def __missing__(self, symbol: str) -> Node:
        return self if self.shorter is None else self.shorter[symbol]


def automaton(ids: dict[str, int]) -> Node:
    """The root of the automaton that finds all tokens in a sequence of symbols."""
    root = Node()
    for token, number in ids.items():
        symbols = last_marked(token.removesuffix(WORD_END)) if token.endswith(WORD_END) and token != WORD_END else token
        node = root
        for symbol in symbols:
            if symbol not in node:
                node[symbol] = Node()
            node = node[symbol]
        node.ends = ((number, -len(symbols)),)
    level = [root]
    while level:
        for node in level:
            for symbol, child in node.items():
                child.shorter = root if node is root else node.shorter[symbol]
                child.ends += child.shorter.ends
        level = [child for node in level for child in node.values()]
    return root


def last_marked(symbols: str) -> str:
    """``symbols`` of a whole word: the last one merges differently."""
    return symbols[:-1] + chr(ord(symbols[-1]) + LAST)


class Kept(dict):
    """Results of ``compute`` by text; those of long texts are not kept."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self._compute = compute

    def __missing__(self, text: str) -> int:
        result = self._compute(text)
        if len(text) <= MAX_WORD_CHARS:
            self[text] = result
        return result


class Characters(dict):
    """A table for ``str.translate`` that asks ``compute`` about each new character."""

    def __init__(self, compute: Callable[[str], str]):
        super().__init__()
        self._compute = compute

    def __missing__(self, code: int) -> str:
        result = self[code] = self._compute(chr(code))
        return result


class CountTransducer:
    """Counts the tokens that a tokenizer file gives for whole texts, without added special tokens."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model.get("end_of_word_suffix") != WORD_END or WORD_PATTERN not in json.dumps(spec["pre_tokenizer"]).replace("\\\\", "\\"):
            raise ValueError(f"{tokenizer_path} is not a BPE tokenizer with word ends and the known word pattern")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._follows = Transitions(merges, model["vocab"])
        self._root = automaton(model["vocab"])
        self._library = Tokenizer.from_file(tokenizer_path)
        added = [t["content"] for t in spec["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._special_chars = set("".join(added))
        split = self._library.pre_tokenizer.pre_tokenize_str
        self._normal = Characters(self._library.normalizer.normalize_str)
        self._kinds = Characters(self._kind)
        self._symbols = Characters(lambda char: "".join(piece for piece, _ in split(char)))
        self._words = Kept(self.read_word)
        self._parts = Kept(self._read)

    def _kind(self, char: str) -> str:
        """ASCII letters and digits, which contractions and words are told by, stand for themselves."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        if not split(char):
            return SPACE
        if char.isascii():
            return char
        return LETTER if len(split("a" + char)) == 1 else MARK if len(split("!" + char)) == 1 else DIGIT

    def _read(self, part: str) -> int:
        """Tokens of one word as the tokenizer splits them, read symbol by symbol."""
        follows, size = self._follows, self._follows.size
        node, states, counts = self._root, [size * size], [0]
        for symbol in last_marked(part.translate(self._symbols)):
            node = node[symbol]
            for token, begin in node.ends:
                if follows[states[begin] + token]:
                    states.append(token * size)
                    counts.append(counts[begin] + 1)
                    break
            else:  # a symbol that the tokenizer does not know
                states.append(size * size)
                counts.append(counts[-1])
        return counts[-1]

    def read_word(self, word: str) -> int:
        """Tokens of a text without white space."""
        if len(self._follows) > MAX_TRANSITIONS:
            self._follows.clear()
        if len(self._parts) > MAX_WORDS:
            self._parts.clear()
        word, total = self._special.subn("\n", word)
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
        word = word.translate(self._normal)
        kinds = word.translate(self._kinds)
        parts = WORDS.findall(word) if kinds == word else [word[p.start():p.end()] for p in WORDS.finditer(kinds)]
        return total + sum(map(self._parts.__getitem__, parts))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self._words) > MAX_WORDS:
            self._words.clear()
        return sum(map(self._words.__getitem__, words_of(text)))

    def breaks(self, left: str, right: str) -> bool:
        """Whether a word always ends between two characters, whatever stands before and after them."""
        if right in self._special_chars or unicodedata.category(right)[0] == "M":
            return False
        before, after = left.translate(self._normal)[-1].translate(self._kinds), right.translate(self._normal)[0].translate(self._kinds)
        if before == SPACE or after == SPACE or before.isdigit() or after.isdigit():
            return True
        return before.isalpha() and not after.isalpha()

    def first_break(self, text: str) -> int | None:
        """The first place in ``text`` where a word always ends."""
        return next((i for i, (a, b) in enumerate(pairwise(text), 1) if self.breaks(a, b)), None)

    def last_break(self, text: str) -> int:
        """The last such place; there must be one."""
        return next(i for i in range(len(text) - 1, 0, -1) if self.breaks(text[i - 1], text[i]))
