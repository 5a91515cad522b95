"""Approximate counts stay within their stated bounds on the test corpus."""

from __future__ import annotations

import os

from tessera.operators import sketches
from tessera.operators import text as text_ops
from tessera.plans import sketches as plans


def test_vocabulary_within_two_percent(spark, sf_mid):
    exact = text_ops.word_counts(spark.read.parquet(os.path.join(sf_mid, "book_lines.parquet"))).count()
    est = plans.approx_vocabulary_size(spark, sf_mid).first().n_words_est
    assert abs(est - exact) / exact <= 0.02


def test_frequent_words_bounds(spark, sf_mid):
    lines = spark.read.parquet(os.path.join(sf_mid, "book_lines.parquet"))
    exact = {r.word: r.n for r in text_ops.word_counts(lines).collect()}
    n = sum(exact.values())
    for phi, eps in ((0.001, 0.0001), (0.01, 0.005)):
        got = {r.word: r.n_est for r in sketches.frequent_items(text_ops.tokens(lines), "word", phi, eps).collect()}
        assert {w for w, c in exact.items() if c >= phi * n} <= set(got)
        assert not {w for w, c in exact.items() if c < (phi - eps) * n} & set(got)
        assert all(abs(got[w] - exact[w]) <= eps * n for w in got)


def test_frequent_items_merge_many_small_summaries(spark):
    words = [f"w{i % 7}" for i in range(700)] + [f"rare{i}" for i in range(300)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(16)
    got = {r.word: r.n_est for r in sketches.frequent_items(df, "word", 0.05, 0.02).collect()}
    assert set(got) == {f"w{i}" for i in range(7)}
    assert all(abs(v - 100) <= 0.02 * 1000 for v in got.values())
