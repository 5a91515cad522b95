"""Streaming jobs: word counts, citation counts, the blocked-packet log and per-host counts.

Each ``run_*`` function processes all input available in its source folder and returns;
calling it again later (with the same checkpoint) continues from the recorded offsets. The
``*_table`` functions read the published result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.hosts import first_four_parts
from tessera.functions.tokens import whitespace_tokens
from tessera.operators.netlogs import blocked_verdicts
from tessera.streaming.publish import current_counts, run_update_stream


def _source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)


def run_word_count_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str) -> None:
    """Count white-space tokens of the ``line`` column of new files under ``source``."""
    lines = _source(spark, source, schema)
    counts = lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word")).groupBy("word").count()
    run_update_stream(counts.withColumnRenamed("count", "n"), ["word"], table, checkpoint)


def word_count_table(spark: SparkSession, table: str) -> DataFrame:
    return current_counts(spark, table, ["word"], ["n"], "word string, n bigint")


def run_citation_degree_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str) -> None:
    """Count citation rows per cited paper (``dst``), loops and short rows skipped."""
    rows = _source(spark, source, schema)
    edges = rows.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    counts = edges.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("n_citations"))
    run_update_stream(counts, ["vertex"], table, checkpoint)


def citation_degree_table(spark: SparkSession, table: str) -> DataFrame:
    return current_counts(spark, table, ["vertex"], ["n_citations"], "vertex bigint, n_citations bigint")


def _stream_log(spark: SparkSession, source: str, schema: StructType, verdicts: DataFrame) -> DataFrame:
    trace = _source(spark, source, schema).where(F.col("conn_id").isNotNull())
    blocked = blocked_verdicts(verdicts)
    # Stream-static join: the verdict table is complete before the stream starts.
    return trace.join(blocked, "conn_id").select("time_of_day", "conn_id", "src", "dst", "action")


def run_firewall_log_stream(spark: SparkSession, source: str, schema: StructType, verdicts: DataFrame,
                            output: str, checkpoint: str) -> None:
    """Append the blocked-packet log of new trace files to a Parquet folder.

    The file sink records committed files in its own log, so output is exactly once across
    restarts.
    """
    log = _stream_log(spark, source, schema, verdicts)
    query = (log.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def firewall_log_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)


def run_blocked_by_host_stream(spark: SparkSession, source: str, schema: StructType, verdicts: DataFrame,
                               table: str, checkpoint: str) -> None:
    """Keep blocked-packet log rows per source host (first four dotted parts) current."""
    log = _stream_log(spark, source, schema, verdicts)
    counts = log.groupBy(first_four_parts(F.col("src")).alias("src_host")).agg(F.count(F.lit(1)).alias("n"))
    run_update_stream(counts, ["src_host"], table, checkpoint)


def blocked_by_host_table(spark: SparkSession, table: str) -> DataFrame:
    return current_counts(spark, table, ["src_host"], ["n"], "src_host string, n bigint")


# How late a packet may arrive and still count. As packets stream in order of arrival, no later one can fall
# into a window that ended this long before the newest capture time; the second covers packets on the limit.
LATEST_ARRIVAL = "1 hour"
WINDOW_STATE_KEPT = "3601 seconds"


def _on_time() -> Column:
    delay = F.col("arrived_at") - F.col("captured_at")
    return F.coalesce((F.col("arrived_at") >= F.col("captured_at")) & (delay <= F.expr(f"interval {LATEST_ARRIVAL}")), F.lit(False))


def run_traffic_window_stream(spark: SparkSession, source: str, schema: StructType, table: str, set_aside: str,
                              checkpoint: str) -> None:
    """Count packets and blocked packets per ten-minute window of capture and source host.

    Packets must stream in order of ``arrived_at``; copies of a packet count once. Packets that arrive more than
    an hour after their capture, or before it, go to the table ``set_aside`` instead.
    """
    packets = _source(spark, source, schema)
    late = packets.where(~_on_time()).withWatermark("arrived_at", "1 second").dropDuplicatesWithinWatermark(["packet_id"])
    (late.writeStream.format("parquet").option("path", set_aside).option("checkpointLocation", f"{checkpoint}/set-aside")
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    counted = packets.where(_on_time()).withWatermark("captured_at", WINDOW_STATE_KEPT).dropDuplicatesWithinWatermark(["packet_id"])
    counts = counted.groupBy(F.window("captured_at", "10 minutes").alias("w"), "src_host").agg(
        F.count(F.lit(1)).alias("n_packets"), F.count_if(F.col("action") == "Blocked").alias("n_blocked"))
    run_update_stream(counts.select(F.col("w.start").alias("window_start"), "src_host", "n_packets", "n_blocked"),
                      ["window_start", "src_host"], table, f"{checkpoint}/windows")


def traffic_window_table(spark: SparkSession, table: str) -> DataFrame:
    return current_counts(spark, table, ["window_start", "src_host"], ["n_packets", "n_blocked"],
                          "window_start timestamp, src_host string, n_packets bigint, n_blocked bigint")
