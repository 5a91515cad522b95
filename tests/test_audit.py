"""The sort audit finds lines out of key order within and across files."""

from __future__ import annotations

import os

import pytest

from tessera.operators.audit import sort_order


@pytest.mark.parametrize("files,expected", [
    (["a\t1\na\t2\nb\n", "", "b\nc\t9\n"], (5, 0, 0)),
    (["b\na\nc\n", "b\nB\n", "C\n"], (6, 2, 1)),
    (["b\n", "a\n"], (2, 0, 1)),
])
def test_counts_of_small_files(spark, scratch_dir, files, expected):
    for i, content in enumerate(files):
        with open(os.path.join(scratch_dir, f"part-{i}"), "w") as f:
            f.write(content)
    assert tuple(sort_order(spark, scratch_dir).first()) == expected


def test_lines_split_over_tasks_and_batches(spark, scratch_dir):
    keys = [f"{i:06}" for i in range(60_000)]
    keys[29_999], keys[30_000] = keys[30_000], keys[29_999]
    with open(os.path.join(scratch_dir, "part-0"), "w") as f:
        f.write("".join(f"{k}\tpayload\n" for k in keys))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert tuple(sort_order(spark, scratch_dir).first()) == (60_000, 1, 0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
