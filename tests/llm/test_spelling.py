"""Spelling variants against all pairs of words."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import spelling


def plain(counts: dict[str, int]) -> list[tuple]:
    """By definition: words are near if leaving out one place in each, or in the longer one, makes them equal."""
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = defaultdict(list)
    for a in known:
        for b in known:
            if a < b and abs(len(a) - len(b)) < 2 and near(a, b):
                others[a].append(b)
                others[b].append(a)
    form = {}
    for word, found in others.items():
        best = min(found, key=lambda w: (-known[w], w))
        if known[best] >= 5 * known[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(others[w]), known.get(form.get(w))) for w, n in known.items())


def found(occurrences) -> list[tuple]:
    return sorted(tuple(r) for r in spelling.variants(occurrences).collect())


def test_words_in_many_small_cells(spark, monkeypatch):
    """Few letters, so that many words are near and many only have the same letters."""
    monkeypatch.setattr(spelling, "CELL_WORDS", 20)
    monkeypatch.setattr(spelling, "SAMPLE", 150)
    rng = np.random.default_rng(7)
    counts = {"".join(rng.choice(list("abéz"), rng.integers(5, 9))): int(5 ** rng.uniform(0.5, 5)) for _ in range(600)}
    counts |= {"yyyyyy": 5, "yyyyyx": 25, "yyyyxxx": 6, "yyyyxx": 125}  # a chain of forms
    rows = spark.createDataFrame(list(counts.items()), "word string, k int").select("word", F.explode(F.sequence(F.lit(1), "k"))).repartition(5)
    expected = plain(counts)
    assert found(rows) == expected
    assert len({r[1] for r in expected}) > 20 and any(r[1] not in (None, r[2]) for r in expected)


def test_words_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    words = docs.select(F.explode(spelling.words(F.col("text"))).alias("word"))
    assert found(words) == plain(Counter(r.word for r in words.collect()))


def test_odd_words(spark, odd_docs, no_docs):
    """Null, short and very long words and foreign letters."""
    words = ["Straße", "strasse", "straßen", "×" * 6, "b" * 5_000, "b" * 5_001, "日本語日本語", "日本語日本誰", None, "", "short"]
    rows = spark.createDataFrame([(w, i) for w in words for i in range(5 if w != "straßen" else 40)], "word string, cell int")
    assert found(rows) == plain(Counter(r.word for r in rows.collect() if r.word is not None))
    split = spark.createDataFrame([("Ein Wort, ÀÉÿ don't x1yĀz_A", ), (None,)], "text string").select(spelling.words(F.col("text")).alias("w")).collect()
    assert [r.w for r in split] == [["ein", "wort", "ÀÉÿ", "don", "t", "x", "y", "z", "a"], []]
    assert spelling.variants(no_docs.select(F.explode(spelling.words(F.col("text"))).alias("word"))).isEmpty()


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=6), st.text("abc", min_size=1, max_size=6))
def test_one_edit_stays_within_reach(a, b):
    if len(b) - len(a) in (0, 1):
        other = [b[:i] + c + b[i + 1:] for i in range(len(b)) for c in ("abc" if len(a) == len(b) else [""])]
        assert spelling.one_edit(a, b) == (a != b and a in other)
        if spelling.one_edit(a, b):
            x, y = spelling.letter_counts([a, b])
            assert spelling.within(x, y, y, spelling.ADDED if len(b) > len(a) else spelling.REPLACED)
