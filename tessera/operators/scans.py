"""Hosts that try many ports within a short time, and networks that much blocked traffic comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import hand_over

CHUNK_MICROS = 60_000_000  # stretch of time whose events of a host are summed up in one task


def most_ports_in_window(packets: DataFrame, window_seconds: int = 600) -> DataFrame:
    """``(src_host, max_ports, window_start, n_packets)``: the window in which each host tried most destination ports.

    Every packet opens a window. A port counts for all windows that open within ``window_seconds`` before one of its packets, or with
    it, so each port gives few stretches of time in which it counts, and sweeping over their ends tells the number of ports at any
    time without a copy of a packet for each window. The sweep is cut into minutes: their totals are added up first.
    Of equal windows the earliest is taken. Copies of a packet count once; packets without a port count for ``n_packets`` only.
    """
    span = window_seconds * 1_000_000
    seen = packets.select("packet_id", "src_host", F.unix_micros("captured_at").alias("at"), "dst_port")
    # Packets to one port in one slot are less than a window apart, so that the time in which they count has no gap.
    slots = seen.where(F.col("dst_port").isNotNull()).groupBy("src_host", "dst_port", F.floor(F.col("at") / span).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("src_host", "dst_port").orderBy("slot"))
    counts = slots.select("src_host", F.greatest(F.col("first") - span, before).alias("after"), "last")
    ends = counts.select("src_host", F.inline(F.array(
        F.struct(F.col("after").alias("at"), F.lit(1).alias("change")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("change")))))
    events = hand_over(
        ends.withColumn("opens", F.lit(False)).unionByName(seen.select("src_host", "at", F.lit(0).alias("change"), F.lit(True).alias("opens")))
        .groupBy("src_host", "at").agg(F.sum("change").alias("change"), F.max("opens").alias("opens")).withColumn("chunk", F.floor(F.col("at") / CHUNK_MICROS)),
        "port-events")
    earlier = lambda *keys: Window.partitionBy("src_host", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    chunks = events.groupBy("src_host", "chunk").agg(F.sum("change").alias("change")).select(
        "src_host", "chunk", F.coalesce(F.sum("change").over(earlier("chunk")), F.lit(0)).alias("open_ports"))
    ports = events.withColumn("within", F.coalesce(F.sum("change").over(earlier("chunk", "at")), F.lit(0))).where("opens").join(
        hand_over(chunks, "chunk-totals"), ["src_host", "chunk"])
    best = hand_over(ports.groupBy("src_host").agg(
        F.max(F.struct((F.col("open_ports") + F.col("within")).alias("ports"), (-F.col("at")).alias("at"))).alias("best")).select(
        "src_host", F.col("best.ports").alias("max_ports"), (-F.col("best.at")).alias("start")), "busiest-windows")
    inside = seen.join(best, "src_host").where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + span))
    return inside.select("src_host", "max_ports", "start", "packet_id").distinct().groupBy("src_host", "max_ports", "start").agg(
        F.count(F.lit(1)).alias("n_packets")).select("src_host", "max_ports", F.timestamp_micros("start").alias("window_start"), "n_packets")


def standout_prefixes(log_hosts: DataFrame, share_percent: int = 1) -> DataFrame:
    """``(prefix, n_parts, n, n_rest)``: address prefixes with ``share_percent`` of all rows or more, those of reported longer ones left out.

    Rows are counted per host first. At most ``100 / share_percent`` prefixes can be reported in all, since no row counts
    for two of them, so the list of those reported so far is safe to broadcast.
    """
    hosts = hand_over(log_hosts.groupBy("src_host").agg(F.count(F.lit(1)).alias("n")).withColumn("open", F.lit(True)), "blocked-hosts")
    total = hosts.agg(F.sum("n")).first()[0] or 0
    parts = F.size(F.split("src_host", r"\."))
    found = []
    for k in (4, 3, 2, 1):
        prefix = F.when(parts >= k, F.substring_index("src_host", ".", k))
        sums = hosts.where(prefix.isNotNull()).groupBy(prefix.alias("prefix")).agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("open"), F.col("n")).otherwise(0)).alias("n_rest"))
        found.append(hand_over(sums.where(F.col("n_rest") * 100 >= total * share_percent).select(
            "prefix", F.lit(k).alias("n_parts"), "n", "n_rest"), "prefixes"))
        reported = F.broadcast(found[-1].select("prefix"))
        hosts = hosts.withColumn("cut", prefix).join(reported, F.col("cut") == F.col("prefix"), "left").select(
            "src_host", "n", (F.col("open") & F.col("prefix").isNull()).alias("open"))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
