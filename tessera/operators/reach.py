"""What chains of citations of any length lead to: papers that cite each other in circles, and all later work.

Chains are followed by all vertices at once, one edge a round, and only from vertices that learned something
new in the round before. So the number of rounds is the length of the longest chain that matters, and a vertex with
very many edges is one row that joins a stored table, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import distinct_edges, vertices
from tessera.session import delete_at_exit, hand_over, new_output_dir

SKETCH_BITS = 12  # 4,096 registers: a standard error of about 1.6%, so that one estimate in millions is 10% off


def spread(edges: DataFrame, start: DataFrame, per_edge: int | None = None) -> DataFrame:
    """``(vertex, value)``: the greatest ``value`` in ``start`` of a vertex and of all vertices from which edges lead to it.

    With ``per_edge``, values grow by so much on every edge; the graph must not have a cycle then.
    """
    passed_on = F.col("value") if per_edge is None else F.col("value") + per_edge
    state = hand_over(start.select("vertex", "value", F.lit(True).alias("rose")), "values")
    while not (rose := state.where("rose").select(F.col("vertex").alias("src"), passed_on.alias("value"))).isEmpty():
        received = edges.join(rose, "src").groupBy(F.col("dst").alias("vertex")).agg(F.max("value").alias("new"))
        state = hand_over(state.join(received, "vertex", "left").select(
            "vertex", F.greatest("value", "new").alias("value"), F.coalesce(F.col("new") > F.col("value"), F.lit(False)).alias("rose")), "values")
    return state.select("vertex", "value")


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without most of those that end at or come from a vertex that no cycle can pass."""
    left = edges.count()
    while left:
        before = left
        edges = hand_over(
            edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
            .join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi").select("src", "dst"), "trimmed")
        left = edges.count()
        if left > 0.9 * before:
            break
    return edges


def cycle_groups(edges: DataFrame) -> DataFrame:
    """``(vertex, cycle_group, n_papers)``: vertices that are on a cycle together, labelled by the smallest of them.

    These are the strongly connected components of two or more vertices. Each round (Orzan, "On Distributed Verification and
    Verified Distribution", 2004) gives every vertex the colour of the busiest vertex that leads to it. The vertices of a
    colour that lead back to where it comes from form one group; what is left is searched again, colour by colour.
    """
    e = hand_over(distinct_edges(edges), "citations")
    found = hand_over(e.select(F.col("src").alias("vertex"), F.col("dst").alias("root")).limit(0), "groups")
    while not (e := _trimmed(e)).isEmpty():
        busy = e.select(F.explode(F.array("src", "dst")).alias("vertex")).groupBy("vertex").agg(F.count(F.lit(1)).alias("n"))
        colours = hand_over(spread(e, busy.select("vertex", F.struct("n", F.col("vertex").alias("root")).alias("value"))).select(
            "vertex", "value.root"), "colours")
        inside = hand_over(
            e.join(colours.toDF("src", "root"), "src").join(colours.toDF("dst", "other"), "dst").where("root = other").select("src", "dst"), "inside")
        leads_back = spread(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                            colours.select("vertex", (F.col("vertex") == F.col("root")).alias("value")))
        group = hand_over(leads_back.where("value").join(colours, "vertex").select("vertex", "root"), "groups")
        found = found.unionByName(group)
        e = inside.join(group.select(F.col("vertex").alias("src")), "src", "left_anti").join(
            group.select(F.col("vertex").alias("dst")), "dst", "left_anti").select("src", "dst")
        e = hand_over(e, "unresolved")
    size = found.groupBy("root").agg(F.min("vertex").alias("cycle_group"), F.count(F.lit(1)).alias("n_papers")).where("n_papers > 1")
    return found.join(hand_over(size, "group-sizes"), "root").select("vertex", "cycle_group", "n_papers")


def citation_reach(edges: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(vertex, n_citers_est)``: about how many papers lead to each cited paper over chains of any length.

    Papers on a common cycle have the same citers, so each group of them becomes one node. In the acyclic graph of nodes, a
    HyperLogLog sketch of the papers that lead to a node is complete once those of all its citers are; each sketch is then
    passed on once over every edge.
    """
    spark = edges.sparkSession
    e = hand_over(distinct_edges(edges), "citations")
    groups = cycle_groups(e).select("vertex", F.col("cycle_group").alias("node"))
    nodes = hand_over(vertices(e).join(groups, "vertex", "left").select("vertex", F.coalesce("node", "vertex").alias("node")), "nodes")
    between = hand_over(e.join(nodes.toDF("src", "a"), "src").join(nodes.toDF("dst", "b"), "dst").where("a != b").select(
        F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "between")
    # The level of a node is the length of the longest chain that leads to it.
    levels = spread(between, nodes.select(F.col("node").alias("vertex"), F.lit(0).alias("value")).distinct(), per_edge=1).toDF("node", "level")
    placed = hand_over(between.join(levels.toDF("src", "level"), "src").join(levels.toDF("dst", "next"), "dst"), "placed")
    own = nodes.join(levels, "node").groupBy("node", "level").agg(F.hll_sketch_agg("vertex", F.lit(bits)).alias("sketch"))
    # Sketches on their way wait in the folder of the level that they are for.
    path = new_output_dir(spark, "sketches")
    own.write.partitionBy("level").parquet(path)
    delete_at_exit(spark, path)
    schema = f"node {edges.schema['src'].dataType.simpleString()}, sketch binary, level int"
    estimates = []
    for level in range((levels.agg(F.max("level")).first()[0] or 0) + 1):
        waiting = spark.read.schema(schema).parquet(path).where(F.col("level") == level)
        whole = hand_over(waiting.groupBy("node").agg(F.hll_union_agg("sketch").alias("sketch")), "whole-sketches")
        estimates.append(whole.select("node", F.hll_sketch_estimate("sketch").alias("n")))
        sent = placed.where(F.col("level") == level).join(whole.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node"), F.col("next").alias("level")).agg(F.hll_union_agg("sketch").alias("sketch"))
        sent.write.mode("append").partitionBy("level").parquet(path)
    reached = estimates[0]
    for part in estimates[1:]:
        reached = reached.unionByName(part)
    cited = nodes.join(e.select(F.col("dst").alias("vertex")).distinct(), "vertex", "left_semi")
    return cited.join(hand_over(reached, "reached"), "node").select("vertex", (F.col("n") - 1).cast("double").alias("n_citers_est"))
