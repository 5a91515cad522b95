"""Sequence files of text key/value pairs, the binary hand-over format between sort rounds.

The DataFrame API has no sequence-file source, so this goes through Spark's RDD support
(Hadoop ``Text`` keys and values); it is the only place the library uses RDDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "org.apache.hadoop.io.Text"


def write_sequence_file(pairs: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write ``(key, value)`` text pairs; nulls are written as empty text."""
    texts = pairs.select(F.coalesce(F.col(key), F.lit("")).alias("k"), F.coalesce(F.col(value), F.lit("")).alias("v"))
    texts.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` rows of a sequence file of text pairs."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, "key string, value string")
