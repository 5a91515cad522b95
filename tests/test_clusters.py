"""Clusters of papers that are cited together, measured against greedy merging."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tessera.operators.clusters import co_cited_clusters
from tessera.operators.graph import edges_from
from tessera.operators.history import co_cited_pairs


def modularity(links, cluster) -> float:
    total, inside, weight = sum(w for *_, w in links), 0, Counter()
    for a, b, w in links:
        weight[cluster[a]] += w
        weight[cluster[b]] += w
        inside += w * (cluster[a] == cluster[b])
    return inside / total - sum(s * s for s in weight.values()) / (4 * total * total)


def greedily_merged(links) -> dict[int, int]:
    """From single vertices, always merge the two clusters that raise modularity most."""
    total, near, weight = sum(w for *_, w in links), defaultdict(Counter), Counter()
    for a, b, w in links:
        near[a][b] += w
        near[b][a] += w
        weight[a] += w
        weight[b] += w
    members = {v: [v] for v in near}
    while True:
        gain, a, b = max(((w / total - weight[a] * weight[b] / (2 * total * total), a, b) for a in near for b, w in near[a].items() if a < b), default=(0, 0, 0))
        if gain <= 0:
            return {v: a for a, found in members.items() for v in found}
        for other, w in near.pop(b).items():
            near[other].pop(b)
            if other != a:
                near[a][other] += w
                near[other][a] += w
        weight[a] += weight.pop(b)
        members[a] += members.pop(b)


def check(rows, links) -> dict[int, int]:
    """Labels, strengths, positions and connectedness by definition; returns the clusters."""
    cluster = {r.vertex: r.cluster for r in rows}
    assert len(cluster) == len(rows) and set(cluster) == {v for a, b, _ in links for v in (a, b)}
    strength, near = Counter(), defaultdict(list)
    for a, b, w in links:
        if cluster[a] == cluster[b]:
            strength[a] += w
            strength[b] += w
            near[a].append(b)
            near[b].append(a)
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.cluster, r.pos)):
        assert r.strength == strength[r.vertex]
        lists[r.cluster].append(r)
    for name, papers in lists.items():
        assert name == min(r.vertex for r in papers) and [r.pos for r in papers] == list(range(1, len(papers) + 1))
        assert papers == sorted(papers, key=lambda r: (-r.strength, r.vertex))
        seen, queue = {name}, [name]
        while queue:
            queue += (new := set(near[queue.pop()]) - seen)
            seen |= new
        assert seen == {r.vertex for r in papers}
    return cluster


def test_clusters_of_the_citation_graph(spark, sf_small):
    edges = edges_from(spark.read.parquet(f"{sf_small}/citations.parquet"))
    links = [tuple(r) for r in co_cited_pairs(edges).where("n_citers >= 3").collect()]
    cluster = check(co_cited_clusters(edges).collect(), links)
    assert modularity(links, cluster) >= 0.9 * modularity(links, greedily_merged(links))


@pytest.mark.parametrize("n", [0, 4])
def test_groups_with_their_own_citers(spark, n):
    """Each group of five papers is cited by three papers of its own, and one paper cites everything."""
    rows = [(1_000 + 10 * g + c, 10 * g + p) for g in range(n) for c in range(3) for p in range(5)]
    rows += [(9_999, p) for _, p in set(rows)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    got = co_cited_clusters(edges).collect()
    assert {(r.vertex, r.cluster, r.strength) for r in got} == {(10 * g + p, 10 * g, 16) for g in range(n) for p in range(5)}
