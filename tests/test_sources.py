"""Readers and sinks: odd lines, round trips, exact part-file counts, sequence files, checksums."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tessera.sources import seqfile, sinks


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_sinks_write_and_refuse_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([(1, "Blocked"), (2, None), (3, "Allowed")], "conn_id bigint, action string")
    path = os.path.join(scratch_dir, "tsv")
    sinks.write_tsv(df, path, n_files=2)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 2
    assert sorted(r.line for r in sinks.read_lines(spark, path).collect()) == ["1\tBlocked", "2\t", "3\tAllowed"]
    with pytest.raises(AnalysisException):
        sinks.write_tsv(df, path)
    tup = os.path.join(scratch_dir, "tuples")
    sinks.write_tuple_text(df, tup)
    assert sorted(r.line for r in sinks.read_lines(spark, tup).collect()) == ["(1,Blocked)", "(2,)", "(3,Allowed)"]


def test_detail_and_summary_law(spark, scratch_dir):
    detail = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "src string, x bigint")
    d, s = os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "s")
    summary = {r.src: r.n for r in sinks.write_detail_and_summary(detail, "src", d, s).collect()}
    assert summary == {"a": 2, "b": 1}
    assert sum(summary.values()) == sinks.read_lines(spark, d).count()


def test_sequence_file_round_trip(spark, scratch_dir):
    pairs = spark.createDataFrame([("k1", "v1"), ("k1", "v1"), ("k2", None), ("ké", "tab\there")], "key string, value string")
    path = os.path.join(scratch_dir, "seq")
    seqfile.write_sequence_file(pairs, path)
    got = sorted(map(tuple, seqfile.read_sequence_file(spark, path).collect()))
    assert got == [("k1", "v1"), ("k1", "v1"), ("k2", ""), ("ké", "tab\there")]
