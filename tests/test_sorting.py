"""Range sorts: fixed bounds, written order, positions, split points and the head/tail audit."""

from __future__ import annotations

import glob
import os
from bisect import bisect_right

from pyspark.sql import functions as F

from tessera.functions.keys import bucket_of, keyspace_bounds
from tessera.operators import sorting as ops
from tessera.plans import sorting as plans

# The nine upper bounds of ten equal-width ranges of 15-character base-75 keys.
TEN_RANGE_BOUNDS = ["7UUUUUUUUUUUUUU", ">zzzzzzzzzzzzzz", "FUUUUUUUUUUUUUT", "Mzzzzzzzzzzzzzy", "UUUUUUUUUUUUUUS",
                    "\\zzzzzzzzzzzzzx", "dUUUUUUUUUUUUUR", "kzzzzzzzzzzzzzw", "sUUUUUUUUUUUUUQ"]


def test_bounds_rule():
    assert keyspace_bounds(10) == TEN_RANGE_BOUNDS


# First and last key recorded in each of the ten fixed-range partitions of an earlier sort run.
RECORDED_KEYS = [("0000PD9thXhXofi", 0), ("7UUUNZPVF1YWmug", 0), ("7UUUjuVSW6EZNNo", 1), ("9zzzuM9UptdEM4Y", 1),
                 ("A000S8pMlqK5UTU", 2), ("FUUUFLEI2xq8hdr", 2), ("FUUUhFVlbSALGFM", 3), ("MzzzizdYnA1qDmv", 3),
                 ("N000HCX3SKFrZAh", 4), ("UUUUJR8IU2JAmjH", 4), ("UUUVbFXCpeKiovk", 5), ("ZzzziBNJDiKkLH3", 5),
                 ("a0007PKJ1nCU1xx", 6), ("dUUUNeh0soMo0mn", 6), ("dUUUadQSEZYFbfg", 7), ("kzzzuX1RYGuFsJK", 7),
                 ("l000LspztGep77J", 8), ("sUUUTvIeQ2Yk0s1", 8), ("sUUUaGnThFud0be", 9), ("zzzzJXxBguTEdpM", 9)]


def test_recorded_keys_land_in_their_recorded_buckets(spark):
    df = spark.createDataFrame(RECORDED_KEYS, "k string, b int")
    got = [(r.k, r.x) for r in df.select("k", bucket_of(F.col("k"), TEN_RANGE_BOUNDS).alias("x")).collect()]
    assert got == RECORDED_KEYS


def test_bucket_edges(spark):
    keys = [("0000PD9thXhXofi", 0), ("7UUUUUUUUUUUUUU", 0), ("7UUUjuVSW6EZNNo", 1), ("\\zzzzzzzzzzzzzx", 5),
            ("sUUUaGnThFud0be", 9), ("zzzzJXxBguTEdpM", 9), ("-short", 0), ("~tilde", 9)]
    df = spark.createDataFrame(keys, "k string, b int")
    got = [(r.k, r.x) for r in df.select("k", bucket_of(F.col("k"), TEN_RANGE_BOUNDS).alias("x")).collect()]
    assert got == [(k, b) for k, b in keys]


def test_written_files_are_globally_sorted(spark, sf_mid, scratch_dir):
    df = spark.read.parquet(os.path.join(sf_mid, "sort_records.parquet"))
    out = os.path.join(scratch_dir, "sorted")
    ops.sort_into_ranges(df, "sort_key", out, 10, ["payload"])
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(files) == 10
    keys = []
    for f in files:
        with open(f, encoding="utf-8", newline="\n") as fh:
            keys += [line.rstrip("\n").split("\t")[0] for line in fh]
    assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)
    assert len(keys) == df.count()
    back = ops.read_sorted_files(spark, out, "sort_key", ["payload"])
    assert [r.sort_key for r in back.orderBy("pos").collect()] == keys


def test_bucket_folders_and_positions(spark, sf_mid):
    res = plans.keyspace_bucket_sort(spark, sf_mid)
    rows = res.orderBy("bucket", "pos").collect()
    by_bucket = {}
    for r in rows:
        by_bucket.setdefault(r.bucket, []).append(r)
    for b, rs in by_bucket.items():
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
        assert [r.sort_key for r in rs] == sorted(r.sort_key for r in rs)
    assert len(rows) == spark.read.parquet(os.path.join(sf_mid, "sort_records.parquet")).count()


def test_split_points_cut_even_ranges(spark, sf_mid):
    df = spark.read.parquet(os.path.join(sf_mid, "sort_records.parquet"))
    keys = sorted(r.sort_key for r in df.select("sort_key").collect())
    n = len(keys)
    points = [r.boundary for r in plans.key_split_points(spark, sf_mid).orderBy("i").collect()]
    assert len(points) == 9 and points == sorted(set(points))
    for i, b in enumerate(points, start=1):
        below = sum(1 for k in keys if k <= b)
        assert (i / 10 - 0.02) * n <= below <= (i / 10 + 0.02) * n


def test_split_points_from_a_sample(spark, sf_mid):
    df = spark.read.parquet(os.path.join(sf_mid, "sort_records.parquet"))
    keys = sorted(r.sort_key for r in df.select("sort_key").collect())
    points = [r.boundary for r in ops.key_split_points(df, "sort_key", 10, sample_target=3000).orderBy("i").collect()]
    assert len(points) == 9
    for i, b in enumerate(points, start=1):
        assert abs(sum(1 for k in keys if k <= b) / len(keys) - i / 10) <= 0.02


def test_split_points_next_to_a_frequent_key(spark):
    """A key with 3% of the rows across a boundary: the shares stay within 2%."""
    n = 100_000
    df = spark.range(n).selectExpr("if(id BETWEEN 9000 AND 11999, 'k09000', concat('k', lpad(id, 5, '0'))) AS sort_key")
    keys = [r.sort_key for r in df.orderBy("sort_key").collect()]
    points = {r.i: r.boundary for r in ops.key_split_points(df, "sort_key", 10, sample_target=20_000).collect()}
    assert sorted(points) == list(range(1, 10))
    for i, boundary in points.items():
        assert abs(bisect_right(keys, boundary) / n - i / 10) <= 0.02


def test_head_tail_small_bucket(spark):
    df = spark.createDataFrame([("b", 0), ("a", 0), ("a", 0), ("z", 1)], "sort_key string, bucket int")
    got = sorted(tuple(r) for r in ops.bucket_head_tail(df, "sort_key", 10).collect())
    assert got == [(0, "head", 1, "a"), (0, "head", 2, "a"), (0, "head", 3, "b"), (0, "tail", 1, "b"),
                   (0, "tail", 2, "a"), (0, "tail", 3, "a"), (1, "head", 1, "z"), (1, "tail", 1, "z")]


def test_hot_repeated_row_spreads_over_ranges(spark, scratch_dir):
    # A third of the rows are one repeated record; the sort must still cut ten non-empty ranges.
    rows = [("M" * 15, "p")] * 3000 + [(f"{i:015d}", "q") for i in range(3000)] + [(f"z{i:014d}", None) for i in range(3000)]
    df = spark.createDataFrame(rows, "sort_key string, payload string").repartition(7)
    out = os.path.join(scratch_dir, "hot")
    ops.sort_into_ranges(df, "sort_key", out, 10, ["payload"])
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    sizes = []
    keys = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            got = [line.rstrip("\n").split("\t")[0] for line in fh]
        sizes.append(len(got))
        keys += got
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert max(sizes) < 2000


def test_positions_follow_the_lines_of_the_files(spark, scratch_dir):
    for i, keys in enumerate(["cab", "ba"]):
        with open(os.path.join(scratch_dir, f"part-{i}"), "w") as f:
            f.write("".join(f"{k}\n" for k in keys))
    got = ops.read_sorted_files(spark, scratch_dir, "k").orderBy("pos").collect()
    assert [(r.pos, r.k) for r in got] == list(enumerate("cabba", start=1))
