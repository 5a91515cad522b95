"""Iterative graph operators: PageRank and connected components.

Each iteration is a DataFrame plan; the state it produces is checkpointed to the shared folder
(``spark.checkpoint.dir``), which cuts the lineage and lets a job lose executors without
recomputing earlier iterations. The per-iteration convergence test is a one-row aggregate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import distinct_edges, vertices
from tessera.session import hand_over, shared_dir

log = logging.getLogger(__name__)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1.5e-4, max_iter: int = 500,
             block: int = 5) -> DataFrame:
    """``(vertex, rank)``: stationary random-surfer ranks of the distinct non-loop edges.

    Dangling vertices (no out-edge) spread their rank evenly over all vertices; ranks sum to 1.

    With ``M`` the column-normalised citation matrix, the ranks satisfy ``r = c + d*M*r`` where
    the scalar ``c`` collects the teleport and dangling mass. So ``r`` is proportional to the
    solution of ``x = 1 + d*M*x``, and normalising ``x`` to sum 1 gives the ranks exactly. The
    series for ``x`` needs no dangling sum per iteration; on an acyclic graph it stops changing
    after as many iterations as the longest citation chain, and cycles make it converge
    geometrically at rate ``d``, like the plain power method.

    ``block`` iterations run as one Spark job; ``x`` is checkpointed after each block and the
    loop stops once no ``x`` changed by more than ``tol`` (relative) over the block. The error
    shrinks by about ``d`` per iteration, so the remaining error is then below
    ``tol * d / (1 - d)``. The weighted edges and the vertex list are stored once. A block shuffles
    them once for all its iterations, and each iteration looks them up in hash tables of the
    smaller side, so the edges are never sorted.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = hand_over(distinct_edges(edges), "citations")
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = hand_over(e.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("out")).alias("w")), "weighted-edges")
    v = hand_over(e.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct(), "vertices")
    x = v.select("vertex", F.lit(1.0).alias("x"))
    step = 0
    while step < max_iter:
        start = x
        for _ in range(block):
            step += 1
            contrib = (
                weighted.join(x.select(F.col("vertex").alias("src"), "x").hint("shuffle_hash"), "src")
                .groupBy("dst").agg(F.sum(F.col("x") * F.col("w")).alias("s"))
            )
            # Each iteration refers to the previous vector once (through the contributions) and
            # joins them onto the fixed vertex list, so the plan of a block grows linearly.
            x = v.join(contrib.hint("shuffle_hash"), v["vertex"] == contrib["dst"], "left").select(
                "vertex", (F.lit(1.0) + F.coalesce("s", F.lit(0.0))).alias("x"))
        x = x.checkpoint(eager=True)
        previous = start.select("vertex", F.col("x").alias("old"))
        change = x.join(previous, "vertex").agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        log.info("pagerank iteration %d: largest relative change over the block %.3g", step, change or 0.0)
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change:.3g} after {step} iterations")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("vertex", (F.col("x") / F.lit(total or 1.0)).alias("rank"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest vertex of ``u``'s closed neighbourhood."""
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = hand_over(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "minima")
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them; edges point to smaller ids."""
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = hand_over(oriented.groupBy("u").agg(F.min("v").alias("m")), "minima")
    moved = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = moved.unionByName(m.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v"))
    return out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(vertex, component)``: weakly connected components labelled by their smallest vertex.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", SoCC 2014), which needs O(log^2 n) rounds and never gathers a
    component in one place. It stops when the edges form disjoint stars: no vertex is both a
    child (``u``) and a parent (``v``), and no child has two parents. Each child then points at
    its component's smallest vertex.
    """
    shared_dir(edges.sparkSession)
    nl = edges.where(F.col("src") != F.col("dst"))
    e = nl.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    e = hand_over(e, "stars")
    for _ in range(max_rounds):
        e = hand_over(_small_star(hand_over(_large_star(e), "large-stars")), "stars")
        # e holds distinct (child, parent) pairs: no vertex may have two parents, or one and a child.
        ends = e.select(F.explode(F.array(F.struct(F.col("u").alias("x"), F.lit(1).alias("up")), F.struct(F.col("v").alias("x"), F.lit(0).alias("up")))).alias("p"))
        unfinished = ends.groupBy("p.x").agg(F.sum("p.up").alias("parents"), F.min("p.up").alias("least")).where("parents > 1 OR parents = 1 AND least = 0")
        if unfinished.isEmpty():
            break
    else:
        raise RuntimeError(f"components are still joined after {max_rounds} rounds")
    labels = e.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    v = vertices(edges)
    return v.join(labels, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))
