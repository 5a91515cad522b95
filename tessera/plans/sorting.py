"""Sort jobs over the ``sort_records`` table (``sort_key``, ``payload``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import keyspace_bounds
from tessera.operators import sorting as ops
from tessera.session import new_output_dir
from tessera.sources import seqfile, sinks
from tessera.sources.tables import load

N_RANGES = 10


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sort_records")


def total_order_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten range-partitioned sorted part files; return ``(pos, sort_key, payload)`` read back."""
    path = new_output_dir(spark, "sorted")
    ops.sort_into_ranges(_records(spark, data_dir), "sort_key", path, N_RANGES, ["payload"])
    return ops.read_sorted_files(spark, path, "sort_key", ["payload"]).select("pos", "sort_key", "payload")


def key_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.key_split_points(_records(spark, data_dir), "sort_key", N_RANGES)


def keyspace_bucket_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one folder per fixed key range, each sorted; return ``(bucket, pos, sort_key, payload)``."""
    path = new_output_dir(spark, "buckets")
    ops.sort_into_buckets(_records(spark, data_dir), "sort_key", keyspace_bounds(N_RANGES), path, ["payload"])
    back = ops.read_sorted_files(spark, path, "sort_key", ["payload"], group_cols=["bucket"])
    return back.select(F.col("bucket").cast("int"), "pos", "sort_key", "payload")


def bucket_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ops.with_bucket(_records(spark, data_dir), "sort_key", keyspace_bounds(N_RANGES))
    return ops.bucket_head_tail(b, "sort_key", 10)


def sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``(sort_key, payload)`` as a sequence file of text pairs and read it back."""
    path = new_output_dir(spark, "pairs-seq")
    pairs = _records(spark, data_dir).select(F.col("sort_key").alias("key"), F.col("payload").alias("value"))
    seqfile.write_sequence_file(pairs, path)
    return seqfile.read_sequence_file(spark, path)


def sink_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``sort_key payload`` lines and read them back."""
    path = new_output_dir(spark, "lines")
    sinks.write_space_separated(_records(spark, data_dir), path, ["sort_key", "payload"])
    return sinks.read_lines(spark, path)


_BUCKET = "({})".format(" + ".join(
    "CASE WHEN sort_key > '{}' THEN 1 ELSE 0 END".format(b.replace("'", "''")) for b in keyspace_bounds(N_RANGES)))

TOTAL_ORDER_SORT_SQL = """
SELECT row_number() OVER (ORDER BY sort_key, payload NULLS FIRST)::BIGINT AS pos, sort_key, payload FROM sort_records
"""

KEYSPACE_BUCKET_SORT_SQL = f"""
SELECT {_BUCKET}::INTEGER AS bucket,
       row_number() OVER (PARTITION BY {_BUCKET} ORDER BY sort_key, payload NULLS FIRST)::BIGINT AS pos, sort_key, payload
FROM sort_records
"""

BUCKET_HEAD_TAIL_SQL = f"""
WITH b AS (SELECT {_BUCKET}::INTEGER AS bucket, sort_key FROM sort_records),
r AS (SELECT bucket, sort_key,
             row_number() OVER (PARTITION BY bucket ORDER BY sort_key) AS h,
             row_number() OVER (PARTITION BY bucket ORDER BY sort_key DESC) AS t FROM b)
SELECT bucket, 'head' AS side, h::INTEGER AS pos, sort_key FROM r WHERE h <= 10
UNION ALL
SELECT bucket, 'tail' AS side, t::INTEGER AS pos, sort_key FROM r WHERE t <= 10
"""

SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT sort_key AS key, coalesce(payload, '') AS value FROM sort_records"

SINK_LINES_SQL = "SELECT sort_key || ' ' || coalesce(payload, '') AS line FROM sort_records"
