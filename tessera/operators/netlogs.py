"""Packet-trace and firewall operators.

The trace is large and skewed (one scanning host sends a tenth of all packets); verdicts hold
about one row per connection. Joins therefore run on ``conn_id`` with pre-filtered verdicts,
aggregations combine partially before their shuffles, and adaptive execution splits a hot
join partition if one connection id ever dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hosts import cut_last_part, first_four_parts
from tessera.operators.ranking import top_k, with_positions
from tessera.session import hand_over


def tcp_host_pairs(trace: DataFrame) -> DataFrame:
    """Distinct ``(src_host, dst_host)`` of TCP packets, ports cut at the last dot."""
    tcp = trace.where(F.col("proto") == "tcp")
    return tcp.select(cut_last_part(F.col("src")).alias("src_host"), cut_last_part(F.col("dst")).alias("dst_host")).distinct()


def tcp_fanout(trace: DataFrame) -> DataFrame:
    """``(src_host, n_dests)``: distinct destination hosts per source host."""
    pairs = tcp_host_pairs(trace).where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
    return pairs.groupBy("src_host").agg(F.count(F.lit(1)).cast("bigint").alias("n_dests"))


def top_tcp_fanout(trace: DataFrame, k: int = 10) -> DataFrame:
    """``(pos, src_host, n_dests)``: the ``k`` sources reaching most distinct hosts over TCP."""
    return top_k(tcp_fanout(trace), [F.desc("n_dests"), F.asc("src_host")], k).select("pos", "src_host", "n_dests")


def approx_tcp_fanout(trace: DataFrame, log_registers: int = 12) -> DataFrame:
    """``(src_host, n_dests_est)``: distinct destinations per source host from HyperLogLog sketches.

    A sketch has ``2^log_registers`` registers at most and starts as a short list, so hosts with few
    destinations are estimated almost exactly. Its standard error is about 1.6% for 12.
    """
    tcp = trace.where(F.col("proto") == "tcp").select(
        cut_last_part(F.col("src")).alias("src_host"), cut_last_part(F.col("dst")).alias("dst_host"))
    sketch = F.hll_sketch_agg("dst_host", F.lit(log_registers))
    return tcp.where(F.col("src_host").isNotNull()).groupBy("src_host").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("n_dests_est"))


def blocked_verdicts(verdicts: DataFrame, actions: tuple[str, ...] = ("Blocked",)) -> DataFrame:
    """Verdict rows whose action is exactly one of ``actions`` (case-sensitive)."""
    return verdicts.where(F.col("action").isin(list(actions)) & F.col("conn_id").isNotNull()).select("conn_id", "action")


def connection_timeline(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(conn_id, n_packets, first_time, last_time, src, dst, n_verdicts, n_blocked)`` per connection.

    Packets are summarised per connection id (times compare as ``HH:MM:SS.ffffff`` text, so
    late lines do not matter); verdicts are counted per id too, those that block on their own, so
    conflicting verdicts stay visible. Both sides are aggregated before the join, so
    the join sees one row per connection on each side.
    """
    packets = trace.where(F.col("conn_id").isNotNull()).groupBy("conn_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_packets"),
        F.min("time_of_day").alias("first_time"),
        F.max("time_of_day").alias("last_time"),
        F.min("src").alias("src"),
        F.min("dst").alias("dst"),
    )
    decided = verdicts.where(F.col("conn_id").isNotNull()).groupBy("conn_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_verdicts"), F.count_if(F.col("action") == "Blocked").alias("n_blocked"))
    out = packets.join(decided, "conn_id", "left")
    return out.select("conn_id", "n_packets", "first_time", "last_time", "src", "dst",
                      *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_verdicts", "n_blocked")))


def firewall_log(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(time_of_day, conn_id, src, dst, action)``: every packet of a blocked connection.

    A connection with ``t`` packets and ``b`` blocked verdicts yields ``t*b`` rows.
    """
    t = trace.where(F.col("conn_id").isNotNull()).select("time_of_day", "conn_id", "src", "dst")
    return t.join(blocked_verdicts(verdicts), "conn_id").select("time_of_day", "conn_id", "src", "dst", "action")


def firewall_log_hosts(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The firewall log with both addresses cut to their first four dotted parts."""
    log = firewall_log(trace, verdicts)
    return log.select(
        "time_of_day", "conn_id",
        first_four_parts(F.col("src")).alias("src_host"),
        first_four_parts(F.col("dst")).alias("dst_host"),
        "action",
    )


def count_ranked(df: DataFrame, key: str) -> DataFrame:
    """``(pos, key, n)``: rows per key, most first, then key ascending."""
    n = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return with_positions(n, [F.desc("n"), F.asc(key)]).select("pos", key, "n")


def blocked_by_endpoint(log: DataFrame) -> DataFrame:
    return count_ranked(log, "src")


def blocked_by_host(log_hosts: DataFrame) -> DataFrame:
    return count_ranked(log_hosts, "src_host")


def host_traffic_summary(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(src_host, n_packets, n_dest_hosts, n_blocked)`` per source host.

    Blocked verdicts are first counted per connection (``b``), so the trace joins a table of
    one row per blocked connection and each packet contributes ``b`` log rows without the
    ``t*b`` rows being formed. Counting per ``(src_host, dst_host)`` first keeps the distinct
    destination count a plain count in the second aggregation.
    """
    # Stored first, so that Spark can split the packets that share a connection id or have none.
    b = hand_over(blocked_verdicts(verdicts).groupBy("conn_id").agg(F.count(F.lit(1)).alias("b")), "blocked-connections")
    t = trace.select(
        first_four_parts(F.col("src")).alias("src_host"), first_four_parts(F.col("dst")).alias("dst_host"), "conn_id")
    joined = t.join(b, "conn_id", "left")
    per_pair = joined.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("p"), F.sum(F.coalesce("b", F.lit(0))).alias("nb"))
    return per_pair.groupBy("src_host").agg(
        F.sum("p").cast("bigint").alias("n_packets"),
        F.count("dst_host").cast("bigint").alias("n_dest_hosts"),
        F.sum("nb").cast("bigint").alias("n_blocked"),
    )


def reconcile(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(conn_id, n_packets, actions)`` of connections without packets, without a verdict, or with several.

    Both tables are reduced to one row per connection before they meet.
    """
    packets = trace.where(F.col("conn_id").isNotNull()).groupBy("conn_id").agg(F.count(F.lit(1)).alias("n_packets"))
    decided = verdicts.where(F.col("conn_id").isNotNull()).groupBy("conn_id").agg(F.sort_array(F.collect_set("action")).alias("actions"))
    both = packets.join(decided, "conn_id", "full").select(
        "conn_id", F.coalesce("n_packets", F.lit(0)).cast("bigint").alias("n_packets"),
        F.coalesce("actions", F.array().cast("array<string>")).alias("actions"))
    return both.where((F.col("n_packets") == 0) | (F.size("actions") != 1))


# Packets of a host are first summed up over slots of this length; it must not exceed the pause that ends a session.
SLOT_SECONDS = 600


def blocked_sessions(packets: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """``(src_host, started_at, ended_at, n_packets, n_dest_hosts)``: bursts of blocked packets per source host.

    A session ends when no packet follows for more than ``pause_seconds``. Within a slot there is no such pause, so
    sessions are found on one row per host and slot, however many packets a scanning host sends.
    """
    blocked = packets.where(F.col("action") == "Blocked").select("packet_id", "src_host", "captured_at", "dst_host").distinct()
    slot = F.floor(F.unix_seconds("captured_at") / SLOT_SECONDS)
    by_dest = blocked.groupBy("src_host", slot.alias("slot"), "dst_host").agg(
        F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first"), F.max("captured_at").alias("last"))
    slots = by_dest.groupBy("src_host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("src_host").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    sessions = slots.withColumn("new", F.coalesce(waited > pause_seconds * 1_000_000, F.lit(True)).cast("int")).select(
        "src_host", "slot", F.sum("new").over(in_order).alias("session"))
    per_dest = by_dest.join(sessions, ["src_host", "slot"]).groupBy("src_host", "session", "dst_host").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    return per_dest.groupBy("src_host", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_packets"), F.count("dst_host").alias("n_dest_hosts"),
    ).drop("session")
