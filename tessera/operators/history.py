"""Citation impact over time and papers that are cited together."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import distinct_edges
from tessera.session import hand_over

PAIRS_A_TASK = 1_000_000


def _years(papers: DataFrame, vertex: str, year: str) -> DataFrame:
    return papers.where(F.col("pub_year").isNotNull()).select(F.col("paper_id").alias(vertex), F.col("pub_year").alias(year))


def citation_history(edges: DataFrame, papers: DataFrame) -> DataFrame:
    """``(vertex, year, n, n_total)``: citations a paper received in a year, and up to it.

    A citation happens in the year of the citing paper; without one it is left out. The running total sees one row
    per paper and year, however often a paper is cited.
    """
    yearly = distinct_edges(edges).join(_years(papers, "src", "year"), "src").groupBy(F.col("dst").alias("vertex"), "year").agg(
        F.count(F.lit(1)).alias("n"))
    return yearly.withColumn("n_total", F.sum("n").over(Window.partitionBy("vertex").orderBy("year")))


def citation_ages(edges: DataFrame, papers: DataFrame) -> DataFrame:
    """``(year, n_citations, n_reversed, median_age)`` per year of the citing paper.

    ``n_reversed`` citations point to a later year and do not count for the median. The median is taken over
    one weighted row per age.
    """
    dated = distinct_edges(edges).join(_years(papers, "src", "year"), "src").join(_years(papers, "dst", "cited"), "dst")
    ages = dated.groupBy("year", (F.col("year") - F.col("cited")).alias("age")).agg(F.count(F.lit(1)).alias("n"))
    reversed_ = F.sum(F.when(F.col("age") < 0, F.col("n")).otherwise(0))
    median = F.percentile(F.when(F.col("age") >= 0, F.col("age")), 0.5, F.col("n"))
    return ages.groupBy("year").agg(F.sum("n").alias("n_citations"), reversed_.alias("n_reversed"), median.alias("median_age"))


def co_cited_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b, n_citers)`` with ``a < b``: how many papers cite both.

    Work follows the reference lists, not the citation counts: each citing paper contributes the pairs
    of its own references.
    """
    return _counted_pairs(edges)[0]


def _counted_pairs(edges: DataFrame) -> tuple[DataFrame, int]:
    """The pairs of ``co_cited_pairs``, and over how many tasks they are dealt.

    The pairs are many times the edges, so the number of tasks follows the pairs: a task holds about ``PAIRS_A_TASK``
    however large the graph is.
    """
    e = hand_over(distinct_edges(edges), "citations")
    n = F.col("n").cast("double")
    listed = e.groupBy("src").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    tasks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(listed / PAIRS_A_TASK))
    pairs = e.select("src", F.col("dst").alias("a")).join(e.select("src", F.col("dst").alias("b")), "src").where("a < b")
    return pairs.select("a", "b").repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_citers")), tasks


def related_papers(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(vertex, pos, related, n_citers)``: the ``k`` papers most often cited together with each paper."""
    pairs, tasks = _counted_pairs(edges)
    both = pairs.select("n_citers", F.explode(F.array(
        F.struct(F.col("a").alias("vertex"), F.col("b").alias("related")), F.struct(F.col("b").alias("vertex"), F.col("a").alias("related")))).alias("p"))
    place = F.row_number().over(Window.partitionBy("vertex").orderBy(F.desc("n_citers"), "related"))
    return both.select("p.*", "n_citers").repartition(2 * tasks, "vertex").withColumn("pos", place).where(F.col("pos") <= k).select("vertex", "pos", "related", "n_citers")
