"""Total-order sorting: sampled key ranges, fixed key ranges, and an audit of the result.

Keys compare as bytes (digits, then upper case, then lower case), Spark's string order.
Output files are written in range order, so part files read in name order are globally sorted.
Positions are derived from the written files (file offsets plus the place inside each file),
which combines one row per written file and never needs a single-partition window over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import bucket_of
from tessera.operators.ranking import positions_in_files
from tessera.sources.sinks import join_fields

# A sample of at most this many keys chooses the split points; its quantiles are within a
# fraction of a percent of the true ones.
SAMPLE_TARGET = 100_000


def _with_row_id(df: DataFrame) -> DataFrame:
    """Tag rows with an id fixed by the input splits, before any shuffle.

    Appended to the range key, it lets a key (or a group of identical rows) that holds a large
    share of the input spread over consecutive ranges instead of landing in one task; equal keys
    may come in any order, so the global key order is unaffected.
    """
    return df.withColumn("_rid", F.monotonically_increasing_id())


def sort_into_ranges(df: DataFrame, key: str, path: str, n: int = 10, cols: Sequence[str] = ()) -> None:
    """Range-partition on ``key`` from a sample of keys and write ``n`` sorted part files.

    ``repartitionByRange`` samples the keys to choose the ``n - 1`` boundaries; each task sorts
    its range and writes ``key<TAB>...`` lines. Fails if ``path`` exists.
    """
    fields = [key, *cols]
    # Ranges and the order inside them follow (key, other columns): rows with equal keys come
    # out in a reproducible order even when a hot key spans several files.
    ranged = _with_row_id(df).repartitionByRange(n, *fields, "_rid").sortWithinPartitions(*fields)
    ranged.select(join_fields(fields, "\t").alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_sorted_files(spark: SparkSession, path: str, key: str, cols: Sequence[str] = (),
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows of written ``key<TAB>...`` files with ``pos``: place in file-name then line order.

    Empty trailing fields read back as null.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "\t", -1)
    fields = [key, *cols]
    typed = [F.get(parts, 0).alias(key)] + [
        F.when(F.get(parts, i) != F.lit(""), F.get(parts, i)).alias(c) for i, c in enumerate(cols, start=1)]
    df = raw.select(*[F.col(g) for g in group_cols], *typed, F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_line"))
    return positions_in_files(df, group_cols)


def key_split_points(df: DataFrame, key: str, n: int = 10, sample_target: int = SAMPLE_TARGET) -> DataFrame:
    """``(i, boundary)`` for ``i = 1 .. n-1``: keys cutting the input into ``n`` equal ranges.

    About ``sample_target`` rows are sampled by a hash of key and row id, so copies of a frequent key are
    drawn like any other rows, and counted per key. Boundary ``i`` is the key up to which the share of rows is
    nearest to ``i / n``. If one key is nearest for several ``i``, only the first is returned.
    """
    keys = _with_row_id(df.select(F.col(key).alias("k"))).where(F.col("k").isNotNull())
    fraction = sample_target / max(df.count(), 1)
    drawn = F.pmod(F.xxhash64("k", "_rid"), F.lit(1 << 30)) < F.lit(fraction * (1 << 30))
    counted = keys.where(drawn).groupBy("k").agg(F.count(F.lit(1)).alias("c"))
    # At most one row per sampled key.
    ranked = counted.select("k", F.sum("c").over(Window.orderBy("k")).alias("upto"), F.sum("c").over(Window.partitionBy()).alias("total"))
    each = ranked.select("k", "upto", "total", F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("i"))
    off = F.abs(F.col("upto") * n - F.col("total") * F.col("i"))
    cuts = each.groupBy("i").agg(F.min(F.struct(off.alias("off"), "k")).alias("best"))
    first = cuts.groupBy(F.col("best.k").alias("boundary")).agg(F.min("i").alias("i"))
    return first.select(F.col("i").cast("int").alias("i"), "boundary")


def with_bucket(df: DataFrame, key: str, bounds: Sequence[str]) -> DataFrame:
    return df.withColumn("bucket", bucket_of(F.col(key), bounds))


def sort_into_buckets(df: DataFrame, key: str, bounds: Sequence[str], path: str, cols: Sequence[str] = (),
                      n_partitions: int | None = None) -> None:
    """Write one folder per fixed key range (``bucket=i``), each in key order.

    Rows are range-partitioned on ``(bucket, key, ...)``, so a large bucket, or a hot key in it,
    spreads over several tasks whose files, in name order, continue the bucket's key order; the
    partitioned writer keeps the existing sort.
    """
    parts = n_partitions or max(len(bounds) + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    b = with_bucket(_with_row_id(df), key, bounds)
    ranged = b.repartitionByRange(parts, "bucket", key, *cols, "_rid").sortWithinPartitions("bucket", key, *cols)
    out = ranged.select("bucket", join_fields([key, *cols], "\t").alias("value"))
    out.write.mode("errorifexists").option("lineSep", "\n").partitionBy("bucket").text(path)


def bucket_head_tail(bucketed: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``(bucket, side, pos, key)``: the ``k`` smallest (head) and largest (tail) keys per bucket.

    ``row_number() <= k`` per bucket plans as a window group limit: each task keeps only its
    best ``k`` rows per bucket before the shuffle, so a huge bucket sends few rows.
    """
    asc = F.row_number().over(Window.partitionBy("bucket").orderBy(F.asc(key)))
    desc = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc(key)))
    head = bucketed.select("bucket", key, asc.alias("pos")).where(F.col("pos") <= k).withColumn("side", F.lit("head"))
    tail = bucketed.select("bucket", key, desc.alias("pos")).where(F.col("pos") <= k).withColumn("side", F.lit("tail"))
    both = head.unionByName(tail)
    return both.select(F.col("bucket").cast("int"), "side", F.col("pos").cast("int"), key)
