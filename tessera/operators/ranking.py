"""Ordering operators: top-k lists and 1-based positions over a total order.

A window over the whole table (``Window.orderBy`` without ``partitionBy``) moves every row to
one task, so positions over unbounded results are computed in three distributed steps instead:
range-partition and sort, number rows inside each partition, and add the row counts of the
earlier partitions. Only the per-partition counts (one row per partition) are gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps only its own best
    ``k`` rows, so at most ``k`` rows per task cross the network.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in ``order``, which must be a total order.

    The sorted, numbered rows are checkpointed to the shared folder, so that the partition
    counts and the rows come from one computation even if an executor is lost.
    """
    shared_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # One row per partition of the sorted result: a bounded table, safe to broadcast.
    joined = numbered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return joined.withColumn(pos_col, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint")).drop(
        "_rid", "_part", "_idx", "_offset", "_first"
    )


def positions_in_files(lines: DataFrame, group_cols: Sequence[str] = (), pos_col: str = "pos") -> DataFrame:
    """Positions of lines read back from files, in file-name order and then line order.

    ``lines`` carries where a line was read: ``_file``, ``_start`` (of the file's split) and ``_line``, a number that
    rises within a split. Lines are numbered per split, so no task handles more than one split's worth of
    rows, and the numbering shows the order of the file, sorted or not.
    """
    group, split = list(group_cols), [*group_cols, "_file", "_start"]
    counts = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*split, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = lines.withColumn("_within", F.row_number().over(Window.partitionBy(*split).orderBy("_line")))
    # One row per split of the written files.
    joined = numbered.join(F.broadcast(offsets), split)
    return joined.withColumn(pos_col, (F.col("_offset") + F.col("_within")).cast("bigint")).drop(
        "_offset", "_within", "_file", "_start", "_line")
