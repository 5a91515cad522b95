"""Batch size of rows that hold whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

TEXTS_PER_BATCH = 1_000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_text_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting how many rows the session hands to a Python worker at a time.

    Spark's default of 10,000 rows suits numbers; with whole texts and their tokens, batches of that size take
    hundreds of MB in every worker. A smaller limit that is already set stays.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(SETTING)) <= TEXTS_PER_BATCH:
        conf.set(SETTING, str(TEXTS_PER_BATCH))
    return df
