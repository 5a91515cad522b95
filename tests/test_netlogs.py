"""Address rules, fan-out, firewall join multiplicities and the endpoint/host roll-up law."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.functions.hosts import cut_last_part, first_four_parts
from tessera.operators import netlogs as ops
from tessera.plans import netlogs as plans

TRACE = "time_of_day string, conn_id bigint, src string, dst string, proto string"


def test_address_rules(spark):
    df = spark.createDataFrame([("1.2.3.4.80:",), ("1.2.3.4",), ("1.2.3.4:",), ("nodot",)], "a string")
    got = [(r.x, r.y) for r in df.select(cut_last_part(F.col("a")).alias("x"), first_four_parts(F.col("a")).alias("y")).collect()]
    assert got == [("1.2.3.4", "1.2.3.4"), ("1.2.3", "1.2.3.4"), ("1.2.3", "1.2.3.4:"), (None, "nodot")]


def test_fanout_counts_hosts_not_packets(spark):
    rows = [("t", 1, "10.0.0.1.5000", "10.0.0.2.80:", "tcp"), ("t", 1, "10.0.0.1.5000", "10.0.0.2.443:", "tcp"),
            ("t", 2, "10.0.0.1.5001", "10.0.0.3.80:", "tcp"), ("t", 3, "10.0.0.1.5002", "10.0.0.4.53:", "UDP,"),
            ("t", 3, "10.0.0.1.5002", "10.0.0.5.53:", "TCP")]
    got = [tuple(r) for r in ops.top_tcp_fanout(spark.createDataFrame(rows, TRACE)).collect()]
    assert got == [(1, "10.0.0.1", 2)]


def test_join_multiplicities_and_rollup(spark):
    trace = spark.createDataFrame([
        ("t1", 7, "10.0.0.1.5000", "10.0.0.2.80:", "tcp"), ("t2", 7, "10.0.0.1.5000", "10.0.0.2.80:", "tcp"),
        ("t3", 8, "10.0.0.1.5001", "10.0.0.2.80:", "tcp"), ("t4", 9, "10.0.0.1", "10.0.0.2:", "ICMP"),
        ("t5", None, "10.0.0.9.1", None, None), ("t6", 10, "10.0.0.7.1", "10.0.0.2.80:", "tcp")], TRACE)
    verdicts = spark.createDataFrame(
        [(7, "Blocked"), (7, "Blocked"), (8, "Blocked"), (9, "Blocked"), (10, "blocked"), (10, None), (11, "Blocked")],
        "conn_id bigint, action string")
    log = ops.firewall_log(trace, verdicts)
    assert log.count() == 2 * 2 + 1 + 1
    by_endpoint = {r.src: r.n for r in ops.blocked_by_endpoint(log).collect()}
    assert by_endpoint == {"10.0.0.1.5000": 4, "10.0.0.1.5001": 1, "10.0.0.1": 1}
    by_host = [tuple(r) for r in ops.blocked_by_host(ops.firewall_log_hosts(trace, verdicts)).collect()]
    assert by_host == [(1, "10.0.0.1", 6)]
    summary = {r.src_host: tuple(r)[1:] for r in ops.host_traffic_summary(trace, verdicts).collect()}
    assert summary["10.0.0.1"] == (4, 2, 6) and summary["10.0.0.9"] == (1, 0, 0)


def test_rollup_law_on_tables(spark, sf_mid):
    endpoint = plans.blocked_by_endpoint(spark, sf_mid)
    rolled = endpoint.groupBy(first_four_parts(F.col("src")).alias("src_host")).agg(F.sum("n").alias("n"))
    hosts = plans.blocked_by_host(spark, sf_mid).select("src_host", "n")
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, hosts.collect()))
    assert hosts.agg(F.sum("n")).first()[0] == plans.firewall_log_rows(spark, sf_mid).count()


def test_positions_are_one_to_n(spark, sf_mid):
    ranked = plans.blocked_by_endpoint(spark, sf_mid)
    pos = sorted(r.pos for r in ranked.collect())
    assert pos == list(range(1, len(pos) + 1))


def test_approx_fanout_within_ten_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    exact = {r.src_host: r.n_dests for r in ops.tcp_fanout(spark.read.parquet(d + "/conn_trace.parquet")).collect()}
    est = {r.src_host: r.n_dests_est for r in plans.approx_tcp_fanout(spark, d).collect()}
    assert set(est) == set(exact)
    assert max(abs(est[h] - exact[h]) / exact[h] for h in exact) <= 0.10


def test_timeline_shows_blocked_among_conflicting_verdicts(spark):
    trace = spark.createDataFrame([("08:00:00", 1, "1.1.1.1.5", "2.2.2.2.80:")], "time_of_day string, conn_id long, src string, dst string")
    verdicts = spark.createDataFrame([(1, "Blocked"), (1, "Reset")], "conn_id long, action string")
    row = ops.connection_timeline(trace, verdicts).first()
    assert (row.n_verdicts, row.n_blocked) == (2, 1)
