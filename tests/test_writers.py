"""The text outputs the jobs write: part-file counts, sorted single files, line shapes."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from tessera.plans import netlogs, text


def read_parts(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8", newline="\n") as fh:
            out += [line.rstrip("\n") for line in fh]
    return out


def test_word_count_entry_point(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("b a b\n\n  c\n")
    out = os.path.join(scratch_dir, "out")
    text.write_word_count(spark, src, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 2
    assert sorted(read_parts(out)) == ["a\t1", "b\t2", "c\t1"]
    with pytest.raises(AnalysisException):
        text.write_word_count(spark, src, out)


def test_blocked_by_host_single_sorted_file(spark, sf_mid, scratch_dir):
    ranked = netlogs.blocked_by_host(spark, sf_mid)
    out = os.path.join(scratch_dir, "hosts")
    netlogs.write_blocked_by_host(ranked, out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    lines = read_parts(out)
    expected = [f"({r.src_host},{r.n})" for r in ranked.orderBy("pos").collect()]
    assert lines == expected


def test_ranked_pairs_lines(spark, scratch_dir):
    counts = spark.createDataFrame([("a", "b", 9), ("c", "d", 100)], "w1 string, w2 string, n bigint")
    out = os.path.join(scratch_dir, "pairs")
    text.write_ranked_pairs(counts, out, "text")
    assert read_parts(out) == ["9\t a b", "100\t c d"]


def test_ranked_endpoints_in_name_order(spark, scratch_dir):
    from tessera.plans.netlogs import write_blocked_by_endpoint

    ranked = spark.createDataFrame([(i, f"h{i:04}", 9_000 - i) for i in range(1, 3_000)], "pos long, src string, n long").repartition(8)
    path = os.path.join(scratch_dir, "ranked")
    write_blocked_by_endpoint(ranked, path)
    lines = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name)) as f:
            lines += f.read().splitlines()
    assert lines == [f"h{i:04}\t{9_000 - i}" for i in range(1, 3_000)]
