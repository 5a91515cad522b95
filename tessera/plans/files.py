"""Sink jobs: write a table in a text layout and read the lines back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_output_dir
from tessera.sources import sinks
from tessera.sources.tables import load


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts as ``conn_id<TAB>action`` lines in exactly two part files, read back."""
    path = new_output_dir(spark, "verdicts-tsv")
    sinks.write_tsv(load(spark, data_dir, "verdicts"), path, ["conn_id", "action"], n_files=2)
    return sinks.read_lines(spark, path)


def sink_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts as ``(conn_id,action)`` lines, read back."""
    path = new_output_dir(spark, "verdicts-tuples")
    sinks.write_tuple_text(load(spark, data_dir, "verdicts"), path, ["conn_id", "action"])
    return sinks.read_lines(spark, path)


SINK_TSV_SQL = "SELECT CAST(conn_id AS VARCHAR) || chr(9) || coalesce(action, '') AS line FROM verdicts"

SINK_TUPLE_TEXT_SQL = "SELECT '(' || CAST(conn_id AS VARCHAR) || ',' || coalesce(action, '') || ')' AS line FROM verdicts"
