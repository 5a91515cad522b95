"""Shared folder and intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tessera import session


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster)


def test_hand_over_returns_the_same_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    assert sorted(session.hand_over(df, "t").collect(), key=str) == sorted(df.collect(), key=str)
