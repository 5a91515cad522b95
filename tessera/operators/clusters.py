"""Topics of the literature: papers that are often cited together, grouped by modularity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.history import co_cited_pairs
from tessera.operators.iterative import connected_components
from tessera.operators.ranking import with_positions
from tessera.session import hand_over

log = logging.getLogger(__name__)

# Rounds of moves: among single papers, among the clusters found so, and among single papers again.
ROUNDS = (16, 8, 8)


def _moved(links: DataFrame, state: DataFrame, total: float, turn: int) -> DataFrame:
    """``state`` after half of the nodes went to the neighbouring cluster that raises modularity most, if any does.

    ``links`` has each link in both directions (``node``, ``other``, ``w``); ``state`` has ``node``, ``cluster`` and ``weight``, the
    weight of all links of the node. If all nodes moved at once, many would swap places with each other.
    """
    moves = F.xxhash64("node", F.lit(turn)) % 2 == 0
    sums = hand_over(state.groupBy("cluster").agg(F.sum("weight").alias("in_cluster")), "cluster-weights")
    own = state.where(moves).select("node", F.col("cluster").alias("own"), "weight")
    towards = links.where(moves).join(state.select(F.col("node").alias("other"), "cluster"), "other").select("node", "cluster", "w").unionByName(
        own.select("node", F.col("own").alias("cluster"), F.lit(0).cast("long").alias("w")))
    choices = towards.groupBy("node", "cluster").agg(F.sum("w").alias("w")).join(sums, "cluster").join(own, "node")
    stays = F.col("cluster") == F.col("own")
    others = F.col("in_cluster") - F.when(stays, F.col("weight")).otherwise(0)
    gain = F.col("w") - F.col("weight") * others / (2 * total)
    # A node that can gain nothing stays; of equal gains the smallest cluster wins.
    best = choices.groupBy("node").agg(F.max(F.struct(F.round(gain, 6).alias("gain"), stays.alias("stays"), (-F.col("cluster")).alias("to"))).alias("best"))
    return hand_over(state.join(best, "node", "left").select(
        "node", F.coalesce(-F.col("best.to"), "cluster").alias("cluster"), "weight",
        F.coalesce(-F.col("best.to") != F.col("cluster"), F.lit(False)).alias("moved")), "clusters")


def _settled(links: DataFrame, state: DataFrame, total: float, rounds: int, turn: int) -> DataFrame:
    quiet = 0
    for i in range(rounds):
        state = _moved(links, state, total, turn + i)
        quiet = quiet + 1 if state.where("moved").isEmpty() else 0
        if quiet == 2:  # either half had its turn
            break
    log.info("clusters settled after %d rounds", i + 1)
    return state.select("node", "cluster", "weight")


def modularity_clusters(links: DataFrame) -> DataFrame:
    """``(vertex, cluster)``: clusters of an undirected graph with more weight inside than chance explains.

    ``links`` has ``a``, ``b`` and ``w``, each pair once. Nodes move to the neighbouring cluster that raises modularity most,
    first single vertices, then whole clusters, then single vertices again (after Blondel et al., "Fast unfolding of communities in
    large networks", 2008). At last, clusters whose own links don't connect them are taken apart, which only raises modularity. A
    cluster is labelled by its smallest vertex.
    """
    flipped = links.select(F.col("b").alias("node"), F.col("a").alias("other"), "w")
    both = hand_over(links.toDF("node", "other", "w").unionByName(flipped), "links")
    state = hand_over(both.groupBy("node").agg(F.sum("w").alias("weight")).select("node", F.col("node").alias("cluster"), "weight"), "clusters")
    total = (state.agg(F.sum("weight")).first()[0] or 2) / 2
    first, merged, last = ROUNDS
    state = _settled(both, state, total, first, 0)
    label = state.select("node", "cluster")
    between = hand_over(
        both.join(label, "node").join(label.toDF("other", "to"), "other").where("cluster != to")
        .groupBy(F.col("cluster").alias("node"), F.col("to").alias("other")).agg(F.sum("w").alias("w")), "cluster-links")
    whole = state.groupBy(F.col("cluster").alias("node")).agg(F.sum("weight").alias("weight")).select("node", F.col("node").alias("cluster"), "weight")
    whole = hand_over(_settled(between, hand_over(whole, "whole"), total, merged, first).select(F.col("node").alias("cluster"), F.col("cluster").alias("to")), "merged")
    state = hand_over(state.join(whole, "cluster").select("node", F.col("to").alias("cluster"), "weight"), "clusters")
    label = _settled(both, state, total, last, first + merged).select("node", "cluster")
    inside = both.join(label, "node").join(label.toDF("other", "to"), "other").where("cluster = to").select(
        F.col("node").alias("src"), F.col("other").alias("dst"))
    connected = connected_components(hand_over(inside, "inside"))
    return label.select(F.col("node").alias("vertex")).join(connected, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("cluster"))


def co_cited_clusters(edges: DataFrame, least: int = 3) -> DataFrame:
    """``(cluster, pos, vertex, strength)``: papers linked by being cited together ``least`` times or more, as reading lists.

    ``strength`` is the number of common citations with the rest of the list, by which it is ordered.
    """
    links = hand_over(co_cited_pairs(edges).where(F.col("n_citers") >= least).select("a", "b", F.col("n_citers").alias("w")), "co-cited")
    label = hand_over(modularity_clusters(links), "labels")
    inside = links.join(label.toDF("a", "cluster"), "a").join(label.toDF("b", "other"), "b").where("cluster = other")
    strength = inside.select("w", F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex").agg(F.sum("w").alias("strength"))
    listed = with_positions(
        label.join(strength, "vertex", "left").select("cluster", "vertex", F.coalesce("strength", F.lit(0)).cast("long").alias("strength")),
        [F.col("cluster"), F.desc("strength"), F.col("vertex")], "place")
    first = hand_over(listed.groupBy("cluster").agg(F.min("place").alias("first")), "first-places")
    return listed.join(first, "cluster").select("cluster", (F.col("place") - F.col("first") + 1).alias("pos"), "vertex", "strength")
