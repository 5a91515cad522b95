"""Citation-graph jobs over the ``citations`` table (``src`` cites ``dst``).

Each job is ``job(spark, data_dir) -> DataFrame``; ``*_SQL`` constants state the same result in
DuckDB SQL (brute force where the Spark plan is clever), and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph as g
from tessera.operators import cores, iterative, reach
from tessera.sources import sinks
from tessera.sources.tables import load


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows of the citations table: rows with a destination, loops and repeats kept."""
    return g.edges_from(load(spark, data_dir, "citations"))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.adjacency_lists(edges(spark, data_dir))


def citation_in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degree_histogram(edges(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.vertex_degrees(edges(spark, data_dir))


def reciprocal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.reciprocal_edges(edges(spark, data_dir))


def prune_reciprocal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.prune_reciprocal_edges(edges(spark, data_dir))


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_out_degree(edges(spark, data_dir), 10)


def two_hop_path_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.two_hop_path_count(edges(spark, data_dir))


def citation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.citation_significance(edges(spark, data_dir), 10)


def inlink_pair_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.inlink_pair_score(edges(spark, data_dir))


def triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.triangles_per_vertex(edges(spark, data_dir))


def triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.triangle_total(edges(spark, data_dir))


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.global_clustering(edges(spark, data_dir))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.local_clustering(edges(spark, data_dir))


def directed_three_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.directed_three_cycles(edges(spark, data_dir))


def vertex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.vertex_profile(edges(spark, data_dir))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return iterative.pagerank(edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return iterative.connected_components(edges(spark, data_dir))


def citation_cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers that cite each other in circles, which the order of publication should rule out."""
    return reach.cycle_groups(edges(spark, data_dir))


def paper_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each paper lies in the densely linked core of the literature."""
    return cores.core_numbers(edges(spark, data_dir))


def citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how much later work builds on each paper, directly or through other papers."""
    return reach.citation_reach(edges(spark, data_dir))


def write_vertex_counts(counts: DataFrame, path: str) -> None:
    """``vertex<TAB>count`` lines, e.g. for two-hop paths or triangles per vertex."""
    sinks.write_tsv(counts, path)


_E = "citations WHERE dst IS NOT NULL AND src <> dst"

ADJACENCY_LISTS_SQL = f"""
SELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM {_E} GROUP BY src
"""

CITATION_IN_DEGREE_HISTOGRAM_SQL = f"""
SELECT in_degree, count(*)::BIGINT AS n_papers
FROM (SELECT dst, count(*)::BIGINT AS in_degree FROM {_E} GROUP BY dst) GROUP BY in_degree
"""

VERTEX_DEGREES_SQL = f"""
WITH e AS (SELECT src, dst FROM {_E}),
t AS (SELECT dst AS vertex, src AS other, 1 AS i, 0 AS o FROM e
      UNION ALL SELECT src, dst, 0, 1 FROM e)
SELECT vertex, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree,
       count(DISTINCT other)::BIGINT AS n_neighbors
FROM t GROUP BY vertex
"""

RECIPROCAL_EDGES_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM {_E})
SELECT src, dst FROM e WHERE EXISTS (SELECT 1 FROM e r WHERE r.src = e.dst AND r.dst = e.src)
"""

PRUNE_RECIPROCAL_EDGES_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM {_E})
SELECT src, dst FROM e WHERE NOT EXISTS (SELECT 1 FROM e r WHERE r.src = e.dst AND r.dst = e.src)
"""

TOP_OUT_DEGREE_SQL = f"""
WITH c AS (SELECT src AS vertex, count(DISTINCT dst)::BIGINT AS n FROM {_E} GROUP BY src)
SELECT row_number() OVER (ORDER BY n DESC, vertex)::INTEGER AS pos, vertex, n
FROM c ORDER BY n DESC, vertex LIMIT 10
"""

TWO_HOP_PATH_COUNT_SQL = f"""
WITH e AS (SELECT src, dst FROM {_E}),
i AS (SELECT dst AS m, count(*) AS c FROM e GROUP BY dst)
SELECT e.dst AS vertex, sum(i.c)::BIGINT AS n_paths FROM e JOIN i ON e.src = i.m GROUP BY e.dst
"""

CITATION_SIGNIFICANCE_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM {_E}),
p AS (SELECT src AS x, dst AS v FROM e
      UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst),
c AS (SELECT v AS vertex, count(*)::BIGINT AS n_citers FROM p GROUP BY v)
SELECT row_number() OVER (ORDER BY n_citers DESC, vertex)::INTEGER AS pos, vertex, n_citers
FROM c ORDER BY n_citers DESC, vertex LIMIT 10
"""

INLINK_PAIR_SCORE_SQL = f"""
WITH e AS (SELECT src, dst FROM {_E}),
t AS (SELECT dst AS v, src AS u, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, dst, 0, 1 FROM e),
n AS (SELECT v, u, sum(i)::HUGEINT AS i, sum(o)::HUGEINT AS o FROM t GROUP BY v, u),
s AS (SELECT v, sum(i * (i + o)) AS s, sum((i * (i + o)) * (i * (i + o))) AS q, count(*)::HUGEINT AS d
      FROM n GROUP BY v)
SELECT coalesce(sum(CASE WHEN d >= 3 THEN (3 * (s * s - q)) // (d * (d - 1) * (d - 2) // 6) ELSE 0 END), 0)::BIGINT
       AS score_sum
FROM s
"""

# Brute-force triangle listing: every triangle once, as a < b < c.
_TRIANGLES = f"""
e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_E}),
t AS (SELECT e1.a AS a, e1.b AS b, e2.b AS c
      FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
      JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b),
vs AS (SELECT src AS vertex FROM citations WHERE dst IS NOT NULL
       UNION SELECT dst FROM citations WHERE dst IS NOT NULL),
deg AS (SELECT x AS vertex, count(*)::BIGINT AS degree
        FROM (SELECT a AS x FROM e UNION ALL SELECT b FROM e) GROUP BY x),
tv AS (SELECT vs.vertex, count(c.x)::BIGINT AS n_triangles
       FROM vs LEFT JOIN (SELECT a AS x FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) c
       ON vs.vertex = c.x GROUP BY vs.vertex)
"""

TRIANGLES_PER_VERTEX_SQL = f"WITH {_TRIANGLES} SELECT vertex, n_triangles FROM tv"

TRIANGLE_TOTAL_SQL = f"""
WITH {_TRIANGLES}
SELECT (SELECT count(*) FROM vs)::BIGINT AS n_vertices, (SELECT count(*) FROM t)::BIGINT AS n_triangles
"""

GLOBAL_CLUSTERING_SQL = f"""
WITH {_TRIANGLES},
x AS (SELECT (SELECT count(*) FROM t) AS nt,
             (SELECT coalesce(sum(degree * (degree - 1) // 2), 0) FROM deg) AS nw)
SELECT nt::BIGINT AS n_triangles, nw::BIGINT AS n_wedges,
       CASE WHEN nw = 0 THEN NULL ELSE 3.0 * nt / nw END::DOUBLE AS coefficient
FROM x
"""

LOCAL_CLUSTERING_SQL = f"""
WITH {_TRIANGLES}
SELECT tv.vertex, coalesce(deg.degree, 0)::BIGINT AS degree, tv.n_triangles,
       CASE WHEN coalesce(deg.degree, 0) < 2 THEN NULL
            ELSE tv.n_triangles / (deg.degree * (deg.degree - 1) / 2.0) END::DOUBLE AS coefficient
FROM tv LEFT JOIN deg ON tv.vertex = deg.vertex
"""

DIRECTED_THREE_CYCLES_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM {_E})
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c
FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e2.dst = e3.src AND e3.dst = e1.src
WHERE e1.src < e1.dst AND e1.src < e2.dst
"""

VERTEX_PROFILE_SQL = f"""
WITH {_TRIANGLES},
d AS ({VERTEX_DEGREES_SQL}),
p AS ({TWO_HOP_PATH_COUNT_SQL})
SELECT tv.vertex, coalesce(d.in_degree, 0)::BIGINT AS in_degree, coalesce(d.out_degree, 0)::BIGINT AS out_degree,
       coalesce(d.n_neighbors, 0)::BIGINT AS n_neighbors, coalesce(p.n_paths, 0)::BIGINT AS n_paths, tv.n_triangles
FROM tv LEFT JOIN d ON tv.vertex = d.vertex LEFT JOIN p ON tv.vertex = p.vertex
"""

# All pairs of papers that chains of citations join; only for small graphs.
CITATION_CYCLE_GROUPS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM {_E}),
t AS (SELECT src, dst FROM e UNION SELECT t.src, e.dst FROM t JOIN e ON t.dst = e.src),
g AS (SELECT a.src AS vertex, least(a.src, min(a.dst)) AS cycle_group FROM t a JOIN t b ON a.src = b.dst AND a.dst = b.src
      WHERE a.src <> a.dst GROUP BY a.src)
SELECT vertex, cycle_group, count(*) OVER (PARTITION BY cycle_group) AS n_papers FROM g
"""
