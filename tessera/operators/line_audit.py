"""Audit of text inputs: how many lines each holds, and which of them no reader can use."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.sources.readers import WELL_FORMED
from tessera.sources.sinks import read_lines


def audit_lines(spark: SparkSession, inputs: Mapping[str, str], quarantine: str) -> DataFrame:
    """``(input, n_lines, n_bad)``: one row per entry of ``inputs``, a format of ``WELL_FORMED`` and its folder.

    Malformed lines are written unchanged to ``quarantine``, in one folder ``input=<name>`` per input, by the
    same pass that counts them. Fails if ``quarantine`` exists.
    """
    seen, malformed = {}, []
    for name, path in inputs.items():
        seen[name] = Observation(name)
        checked = read_lines(spark, path).withColumn("ok", F.coalesce(WELL_FORMED[name](F.col("line")), F.lit(False)))
        counted = checked.observe(seen[name], F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("ok")).alias("n_bad"))
        malformed.append(counted.where(~F.col("ok")).select(F.lit(name).alias("input"), F.col("line").alias("value")))
    reduce(DataFrame.unionByName, malformed).write.mode("errorifexists").option("lineSep", "\n").partitionBy("input").text(quarantine)
    rows = [(name, counts.get["n_lines"], counts.get["n_bad"]) for name, counts in seen.items()]
    return spark.createDataFrame(rows, "input string, n_lines bigint, n_bad bigint")
