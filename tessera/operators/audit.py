"""Audit of written key order, taking line order from the files themselves."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch and file split: lines, adjacent keys out of order, first and last key. Rows come in line order."""
    number = 0
    for batch in batches:
        at = 0
        places = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        while at < len(places):
            end = at + 1
            while end < len(places) and places[end] == places[at]:
                end += 1
            keys = batch.column(2).slice(at, end - at).cast(pa.binary())
            falls = pc.sum(pc.less(keys[1:], keys[:-1])).as_py() or 0
            file, start = places[at]
            # The running number keeps the batches of one split in order.
            yield pa.RecordBatch.from_pylist([{
                "file": file, "start": start, "number": number, "n": end - at, "falls": falls, "first": keys[0].as_py().decode(), "last": keys[-1].as_py().decode()}],
                pa.schema([("file", pa.string()), ("start", pa.int64()), ("number", pa.int64()), ("n", pa.int64()), ("falls", pa.int64()), ("first", pa.string()), ("last", pa.string())]))
            number += 1
            at = end


def sort_order(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(n_lines, n_within, n_across)`` for the ``key<TAB>...`` files under ``path``.

    Adjacent lines, in file-name and line order, are out of order if the second key is smaller by bytes.
    ``n_within`` counts them inside files and ``n_across`` between the last line of a file and the first of the next.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    keys = lines.select(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.substring_index("value", "\t", 1))
    runs = keys.mapInArrow(_runs, "file string, start bigint, number bigint, n bigint, falls bigint, first string, last string")
    # One row per batch of lines is all that is put in order here.
    order = Window.orderBy("file", "start", "number")
    joined = runs.withColumns({"before": F.lag("last").over(order), "file_before": F.lag("file").over(order)})
    falls, same = F.col("first") < F.col("before"), F.col("file") == F.col("file_before")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines"),
        (F.coalesce(F.sum("falls"), F.lit(0)) + F.count_if(falls & same)).alias("n_within"), F.count_if(falls & ~same).alias("n_across"))
