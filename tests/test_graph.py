"""Graph operators on the hand-made graph and against brute force on random small graphs."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import graph as g
from tessera.operators import iterative, sketches

BASE = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (5, 3)]
EXTRA = BASE + [(3, 1), (6, 6), (1, 2)]


def edges_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "src bigint, dst bigint")


def as_dict(df, key="vertex"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


def test_hand_graph(spark):
    e = edges_df(spark, BASE)
    assert as_dict(g.vertex_degrees(e)) == {1: (0, 2, 2), 2: (1, 2, 3), 3: (3, 1, 4), 4: (2, 0, 2), 5: (0, 1, 1)}
    assert as_dict(g.two_hop_path_count(e)) == {3: (1,), 4: (4,)}
    assert [(r.vertex, r.n_citers) for r in g.citation_significance(e).orderBy("pos").collect()] == [(4, 4), (3, 3), (2, 1)]
    assert g.inlink_pair_score(e).first().score_sum == 4
    assert as_dict(g.triangles_per_vertex(e)) == {1: (1,), 2: (2,), 3: (2,), 4: (1,), 5: (0,)}
    assert tuple(g.triangle_total(e).first()) == (5, 2)
    t, w, c = g.global_clustering(e).first()
    assert (t, w) == (2, 11) and abs(c - 6 / 11) < 1e-12
    assert g.reciprocal_edges(e).count() == 0 and g.directed_three_cycles(e).count() == 0


def test_hand_graph_with_loops_repeats_and_mutual_pair(spark):
    e = edges_df(spark, EXTRA)
    assert sorted(tuple(r) for r in g.reciprocal_edges(e).collect()) == [(1, 3), (3, 1)]
    assert sorted(tuple(r) for r in g.prune_reciprocal_edges(e).collect()) == [(1, 2), (2, 3), (2, 4), (3, 4), (5, 3)]
    assert [tuple(r) for r in g.directed_three_cycles(e).collect()] == [(1, 2, 3)]
    assert as_dict(g.triangles_per_vertex(e))[6] == (0,)
    t, w, _ = g.global_clustering(e).first()
    assert (t, w) == (2, 11)
    prof = as_dict(g.vertex_profile(e))
    assert prof[6] == (0, 0, 0, 0, 0)


def test_empty_graph(spark):
    e = edges_df(spark, [])
    assert g.inlink_pair_score(e).first().score_sum == 0
    assert tuple(g.triangle_total(e).first()) == (0, 0)
    assert g.global_clustering(e).first().coefficient is None


def brute(pairs):
    rows = [(s, d) for s, d in pairs if s != d]
    und = {(min(s, d), max(s, d)) for s, d in rows}
    adj = {}
    for a, b in und:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    verts = {x for p in pairs for x in p}
    tri = {v: 0 for v in verts}
    total = 0
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            total += 1
            for x in (a, b, c):
                tri[x] += 1
    directed = set(rows)
    cycles = set()
    for a, b in directed:
        for c in {d for s, d in directed if s == b}:
            if (c, a) in directed and a < b and a < c and len({a, b, c}) == 3:
                cycles.add((a, b, c))
    indeg = Counter(d for _, d in rows)
    paths = Counter()
    for s, d in rows:
        if indeg[s]:
            paths[d] += indeg[s]
    dedup = set(rows)
    citers = {}
    for x, m in dedup:
        citers.setdefault(m, set()).add(x)
        for m2, v in dedup:
            if m2 == m and v != x:
                citers.setdefault(v, set()).add(x)
    score = 0
    for v in verts:
        w = []
        for u in adj.get(v, ()):
            i = sum(1 for s, d in rows if s == u and d == v)
            o = sum(1 for s, d in rows if s == v and d == u)
            w.append(i * (i + o))
        d = len(w)
        if d >= 3:
            S, Q = sum(w), sum(x * x for x in w)
            score += 3 * (S * S - Q) // (d * (d - 1) * (d - 2) // 6)
    return tri, total, cycles, dict(paths), {v: len(x) for v, x in citers.items()}, score


EDGES = st.lists(st.tuples(st.integers(1, 9), st.integers(1, 9)), max_size=40)


@settings(max_examples=12, deadline=None)
@given(EDGES)
def test_matches_brute_force(spark, pairs):
    e = edges_df(spark, pairs)
    tri, total, cycles, paths, citers, score = brute(pairs)
    assert {k: v[0] for k, v in as_dict(g.triangles_per_vertex(e)).items()} == tri
    assert g.triangle_total(e).first().n_triangles == total
    assert {tuple(r) for r in g.directed_three_cycles(e).collect()} == cycles
    assert {k: v[0] for k, v in as_dict(g.two_hop_path_count(e)).items()} == paths
    assert {k: v[0] for k, v in as_dict(g.citers_within_two_hops(e)).items()} == citers
    assert g.inlink_pair_score(e).first().score_sum == score
    assert sketches.approx_triangle_count(e, wedges=100_000).first().n_triangles_est == pytest.approx(total, rel=0.1)


@settings(max_examples=25, deadline=None)
@given(EDGES)
def test_components_match_union_find(spark, pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {v: find(v) for v in list(parent)}
    got = {r.vertex: r.component for r in iterative.connected_components(edges_df(spark, pairs)).collect()}
    assert got == expected


def test_components_of_a_path_with_two_local_minima(spark):
    got = {r.vertex: r.component for r in iterative.connected_components(
        edges_df(spark, [(1, 5), (2, 3), (3, 4), (4, 5)])).collect()}
    assert got == {v: 1 for v in range(1, 6)}


def test_long_chain_components(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 98)]
    got = {r.vertex: r.component for r in iterative.connected_components(edges_df(spark, pairs)).collect()}
    assert set(got.values()) == {1, 98} and got[60] == 1 and got[100] == 98


def test_pagerank_matches_power_iteration(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 40, size=(160, 2))]
    got = {r.vertex: r.rank for r in iterative.pagerank(edges_df(spark, pairs)).collect()}
    edges = sorted({(a, b) for a, b in pairs if a != b})
    verts = sorted({x for p in edges for x in p})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1 / n)
    src = np.array([idx[s] for s, _ in edges])
    dst = np.array([idx[d] for _, d in edges])
    for _ in range(1000):
        c = np.zeros(n)
        np.add.at(c, dst, r[src] / out[src])
        r = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in verts) < 1e-3


def test_triangle_estimates_within_five_percent(spark, data_root):
    e = g.edges_from(spark.read.parquet(os.path.join(data_root, "sf0.1", "citations.parquet"))).persist()
    exact = g.triangle_total(e).first().n_triangles
    for seed in range(5):
        assert sketches.approx_triangle_count(e, seed=seed).first().n_triangles_est == pytest.approx(exact, rel=0.05)
    e.unpersist()


def test_triangle_samples_grow_until_enough_wedges_are_closed(spark):
    # No wedge between two sides is closed, so the first samples find next to none of the ten triangles.
    sides = [(a, b) for a in range(60) for b in range(100, 160)]
    few = sides + [(k + i, k + (i + 1) % 3) for k in range(1_000, 1_100, 10) for i in range(3)]
    assert sketches.approx_triangle_count(edges_df(spark, few), wedges=10_000).first().n_triangles_est == 10
    assert sketches.approx_triangle_count(edges_df(spark, sides), wedges=10_000).first().n_triangles_est == 0
    full = edges_df(spark, [(a, b) for a in range(100) for b in range(a)]).persist()
    for seed in range(5):
        assert sketches.approx_triangle_count(full, wedges=100, seed=seed).first().n_triangles_est == pytest.approx(161_700, rel=0.05)
    full.unpersist()


def test_wedges_of_huge_degrees_are_exact(spark, monkeypatch):
    hubs = spark.createDataFrame([(1, 200_000_003), (2, 4_000_000_000)], "vertex long, degree long")
    monkeypatch.setattr(g, "undirected_degrees", lambda und: hubs)
    monkeypatch.setattr(g, "triangle_count", lambda edges: spark.createDataFrame([(1,)], "n_triangles long"))
    got = g.global_clustering(edges_df(spark, [(1, 2)])).first().n_wedges
    assert got == sum(d * (d - 1) // 2 for d in (200_000_003, 4_000_000_000))


def test_unfinished_iterations_are_errors(spark):
    chain = edges_df(spark, [(i, i + 1) for i in range(40)])
    with pytest.raises(RuntimeError, match="still"):
        iterative.connected_components(chain, max_rounds=1)
    with pytest.raises(RuntimeError, match="still"):
        iterative.pagerank(chain, max_iter=5)
