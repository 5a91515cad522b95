"""Approximate counting in bounded memory: distinct counts, frequent items, triangles.

Distinct counts and frequent items use Spark's sketch aggregates: each task folds its rows into a
sketch of fixed size and sketches merge after the shuffle. Triangles are estimated from a sample of wedges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.session import hand_over

WEDGES = 1_000_000
CLOSED = 6_000  # closed wedges that hold an estimate within 5% in more than 999 of 1,000 runs


def approx_distinct(values: DataFrame, col: str, rsd: float, name: str) -> DataFrame:
    """One row: the HyperLogLog++ estimate of the distinct values of ``col``."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def frequent_items(words: DataFrame, col: str = "word", phi: float = 0.001, epsilon: float = 0.0001) -> DataFrame:
    """``(word, n_est)``: every value with count >= ``phi*N`` and none below ``(phi-epsilon)*N``.

    The sketch keeps ``7 / epsilon`` counters, which holds its error below ``epsilon*N / 2``; values
    estimated at ``(phi - epsilon/2)*N`` or more are listed.
    """
    counters = math.ceil(7 / epsilon)
    most = min(counters, math.ceil(1 / (phi - epsilon)) + 1)  # values that can reach the threshold
    top = words.agg(F.count(col).alias("total"), F.expr(f"approx_top_k(`{col}`, {most}, {counters})").alias("top"))
    listed = top.select("total", F.explode("top").alias("t"))
    return listed.where(F.col("t.item").isNotNull() & (F.col("t.count") >= (phi - epsilon / 2) * F.col("total"))).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n_est"))


def approx_triangle_count(edges: DataFrame, wedges: int = WEDGES, seed: int = 0) -> DataFrame:
    """One row ``n_triangles_est`` of the undirected simple graph of ``edges``.

    With edges pointing to the endpoint of higher degree, every triangle has exactly one wedge of two edges
    that leave the same vertex. About ``wedges`` of these wedges are drawn and looked up: the share that
    is closed by an edge, times the number of wedges, estimates the triangles (Seshadhri, Pinar and Kolda,
    "Triadic Measures on Graphs: The Power of Wedge Sampling", 2013). The error depends on the number of closed
    wedges found, so while they are fewer than ``CLOSED``, a larger sample is drawn, in the end every wedge once.
    """
    und = g.undirected_simple(edges)
    place = F.row_number().over(Window.partitionBy("u").orderBy("w")) - 1
    placed = hand_over(g.oriented_edges(und).withColumn("at", place), "oriented-edges")
    total = placed.agg(F.sum(F.col("at").cast("bigint"))).first()[0] or 0
    rate = min(1.0, wedges / max(1, total))
    while (closed := _closed_wedges(placed, rate, seed)) < CLOSED and rate < 1:
        rate = min(1.0, rate * min(10, 2 * CLOSED / max(1, closed)))
    return edges.sparkSession.range(1).select(F.lit(closed / rate).alias("n_triangles_est"))


def _closed_wedges(placed: DataFrame, rate: float, seed: int) -> int:
    """How many wedges of a sample are closed by an edge, when each wedge is drawn ``rate`` times on average.

    ``placed`` numbers the edges ``(u, w)`` of each vertex by ``at``, from 0. An edge is drawn with edges before it, one
    from each of as many equal stretches as it has draws. So only drawn wedges are made, and at rate 1 each comes once.
    """
    def chance(*cols: str) -> Column:
        return F.pmod(F.xxhash64(*cols, F.lit(seed), F.lit(rate)), F.lit(1 << 30)) / float(1 << 30)

    draws = F.floor(F.col("at") * rate + chance("u", "w")).cast("int")
    drawn = placed.withColumn("draws", draws).where("draws > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)).alias("draw"))
    before = F.floor((F.col("draw") + chance("u", "w", "draw")) * F.col("at") / F.col("draws")).cast("int")
    ends = drawn.select("u", "w", before.alias("at")).join(placed.withColumnRenamed("w", "x"), ["u", "at"]).select(
        F.least("w", "x").alias("lo"), F.greatest("w", "x").alias("hi"))
    closing = placed.select(F.least("u", "w").alias("lo"), F.greatest("u", "w").alias("hi"))
    return ends.join(closing, ["lo", "hi"], "left_semi").count()
