"""Operators whose rows multiply deal them over tasks by their number."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from tessera.operators import history, iterative
from tessera.session import hand_over


def test_related_papers_deal_pairs_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(history, "PAIRS_A_TASK", 10, raising=False)
    lists = {s: range(100 + s, 108 + s) for s in range(6)}
    edges = spark.createDataFrame([(s, d) for s, refs in lists.items() for d in refs], "src long, dst long")
    together = Counter(p for refs in lists.values() for p in permutations(refs, 2))
    expected = set()
    for a in {a for a, _ in together}:
        best = sorted((-n, b) for (x, b), n in together.items() if x == a)[:10]
        expected |= {(a, i + 1, b, -n) for i, (n, b) in enumerate(best)}
    got = history.related_papers(edges)
    assert {tuple(r) for r in got.collect()} == expected
    assert got.rdd.getNumPartitions() == 2 * 17  # six lists of 28 pairs


def test_pagerank_does_not_sort_edges_again(spark, monkeypatch):
    edges = spark.createDataFrame([(i, (i * 7 + 3) % 20) for i in range(20)] + [(i, i // 2) for i in range(20)], "src long, dst long")
    plans, checkpoint = [], type(edges).checkpoint

    def recorded(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(edges), "checkpoint", recorded)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert abs(sum(r.rank for r in iterative.pagerank(edges).collect()) - 1) < 1e-9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) > 2 and not any(re.search(r"Sort \[src#", p) for p in plans)
