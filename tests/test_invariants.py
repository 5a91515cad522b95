"""Laws that tie the jobs together, checked on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import graph, text


def test_token_total_is_sum_of_word_counts(spark, sf_mid):
    total = text.token_total(spark, sf_mid).first().n_tokens
    assert total == text.word_count(spark, sf_mid).agg(F.sum("n")).first()[0]
    summary = text.text_summary(spark, sf_mid).agg(F.sum("n_tokens")).first()[0]
    assert summary == total


def test_reciprocal_and_pruned_edges_partition_the_distinct_edges(spark, sf_mid):
    rec = {tuple(r) for r in graph.reciprocal_edges(spark, sf_mid).collect()}
    pruned = {tuple(r) for r in graph.prune_reciprocal_edges(spark, sf_mid).collect()}
    edges = graph.edges(spark, sf_mid).where(F.col("src") != F.col("dst")).distinct()
    assert not rec & pruned
    assert rec | pruned == {tuple(r) for r in edges.collect()}


def test_triangle_laws(spark, sf_mid):
    total = graph.triangle_total(spark, sf_mid).first()
    per_vertex = graph.triangles_per_vertex(spark, sf_mid)
    assert per_vertex.agg(F.sum("n_triangles")).first()[0] == 3 * total.n_triangles
    assert per_vertex.count() == total.n_vertices
    coefficient = graph.global_clustering(spark, sf_mid).first().coefficient
    assert 0.0 <= coefficient <= 1.0
    local = graph.local_clustering(spark, sf_mid).where(F.col("coefficient").isNotNull())
    assert local.where((F.col("coefficient") < 0) | (F.col("coefficient") > 1)).count() == 0


def test_in_degree_histogram_law(spark, sf_mid):
    degrees = {r.vertex: r.in_degree for r in graph.vertex_degrees(spark, sf_mid).collect() if r.in_degree > 0}
    hist = {r.in_degree: r.n_papers for r in graph.citation_in_degree_histogram(spark, sf_mid).collect()}
    assert sum(hist.values()) == len(degrees)
    assert sum(d * n for d, n in hist.items()) == sum(degrees.values())
