"""Publishing streaming aggregates into a changelog table with idempotent per-batch folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


# Every so many batches, the whole table is written instead of the changes, so that readers need no older batch.
BATCHES_PER_SNAPSHOT = 20


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of each key, the row of the highest batch id."""
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch_id")))
    return log.withColumn("_r", newest).where(F.col("_r") == 1).drop("_r")


def changelog_writer(table_path: str, keys: Sequence[str], per_snapshot: int = BATCHES_PER_SNAPSHOT):
    """A ``foreachBatch`` function writing each micro-batch to ``<table>/batch_id=<id>``.

    A replayed batch (after a failure between writing and committing) overwrites its own
    folder, so the table never holds a batch twice. Batches older than the last snapshot stay on disk.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % per_snapshot == 0:
            earlier = _published(batch.sparkSession, table_path, batch_id, per_snapshot)
            if earlier is not None:
                changes = batch.withColumn("batch_id", F.lit(batch_id))
                batch = _latest(earlier.unionByName(changes), keys).drop("batch_id")
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")
    return write


def _published(spark: SparkSession, table_path: str, before: int | None = None,
               per_snapshot: int = BATCHES_PER_SNAPSHOT) -> DataFrame | None:
    """The last snapshot and the batches after it, up to batch ``before``; None if nothing was published."""
    try:
        log = spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    last = log.agg(F.max("batch_id")).first()[0] or 0
    return log.where(F.col("batch_id") >= (last + 1) // per_snapshot * per_snapshot - 1)


def run_update_stream(agg: DataFrame, keys: Sequence[str], table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Run an aggregating stream over everything available now, publishing updated rows."""
    query = (agg.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path, keys))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_counts(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """The latest published values per key."""
    log = _published(spark, table_path)
    if log is None:
        return spark.createDataFrame([], schema)
    return _latest(log, keys).select(*keys, *values)
