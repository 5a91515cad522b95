"""Plan shapes: every job stays JVM-side and free of Cartesian products; results do not depend
on the number of shuffle partitions."""

from __future__ import annotations

import re

import pytest

from tessera.cli import table_jobs
from tessera.plans import netlogs, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_host_log_is_one_join(spark, sf_small):
    plan = plan_of(netlogs.firewall_log_hosts(spark, sf_small))
    assert len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan)) == 1


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_of(netlogs.firewall_log_rows(spark, sf_small))
    assert "EqualTo(action,Blocked)" in plan
    assert "ReadSchema: struct<line:string>" in plan_of(text.word_count(spark, sf_small))


@pytest.mark.parametrize("name", ["word_count", "vertex_degrees", "triangles_per_vertex", "host_traffic_summary",
                                  "citation_significance", "bucket_head_tail"])
def test_results_do_not_depend_on_partition_count(spark, sf_mid, name):
    job = table_jobs()[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, job(spark, sf_mid).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, job(spark, sf_mid).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
