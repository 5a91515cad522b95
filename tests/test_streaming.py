"""Streaming jobs count every input row once across stops and restarts."""

from __future__ import annotations

import os

import pytest

from tessera.streaming import jobs

LINES = "line_id bigint, book string, line_no int, line string"
TRACE = "time_of_day string, conn_id bigint, src string, dst string, proto string"


def test_word_counts_survive_restarts(spark, scratch_dir):
    source, table, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "table", "ckpt"))
    chunks = [[(1, "b", 1, "a b a"), (2, "b", 2, "")], [(3, "b", 3, "b c")], [(4, "b", 4, "a\tA")]]
    schema = spark.createDataFrame([], LINES).schema
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, LINES).write.parquet(os.path.join(source, f"c{i}"))
        jobs.run_word_count_stream(spark, source + "/*", schema, table, ckpt)
        jobs.run_word_count_stream(spark, source + "/*", schema, table, ckpt)
    got = {r.word: r.n for r in jobs.word_count_table(spark, table).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "A": 1}


def test_firewall_log_stream_is_exactly_once(spark, scratch_dir):
    source, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    verdicts = spark.createDataFrame([(1, "Blocked"), (1, "Blocked"), (2, "Allowed"), (3, "Blocked")],
                                     "conn_id bigint, action string")
    schema = spark.createDataFrame([], TRACE).schema
    chunks = [[("t1", 1, "h.1", "d.80:", "tcp"), ("t2", 2, "h.2", "d.80:", "tcp")], [("t3", 3, "h.3", None, None)]]
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, TRACE).write.parquet(os.path.join(source, f"c{i}"))
        jobs.run_firewall_log_stream(spark, source + "/*", schema, verdicts, out, ckpt)
        jobs.run_firewall_log_stream(spark, source + "/*", schema, verdicts, out, ckpt)
    got = sorted(tuple(r) for r in jobs.firewall_log_table(spark, out).select("time_of_day", "conn_id").collect())
    assert got == [("t1", 1), ("t1", 1), ("t3", 3)]
    jobs.run_blocked_by_host_stream(spark, source + "/*", schema, verdicts, os.path.join(scratch_dir, "hosts"),
                                    os.path.join(scratch_dir, "hosts-ckpt"))
    hosts = {r.src_host: r.n for r in jobs.blocked_by_host_table(spark, os.path.join(scratch_dir, "hosts")).collect()}
    assert hosts == {"h.1": 2, "h.3": 1}


def test_only_a_missing_table_reads_as_empty(spark, scratch_dir):
    from tessera.streaming.publish import current_counts

    assert current_counts(spark, os.path.join(scratch_dir, "none"), ["k"], ["n"], "k string, n long").isEmpty()
    broken = os.path.join(scratch_dir, "broken", "batch_id=0")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not a parquet file")
    with pytest.raises(Exception, match="parquet|FAILED_READ"):
        current_counts(spark, os.path.dirname(broken), ["k"], ["n"], "k string, n long").collect()


def test_traffic_windows_count_copies_once_and_set_late_packets_aside(spark, scratch_dir):
    source, table, late, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "table", "late", "ckpt"))
    columns = "packet_id bigint, captured_at string, arrived_at string, src_host string, action string"
    day = "2026-03-01 "
    chunks = [
        [(1, "10:00:00", "10:00:01", "h", "Blocked"), (2, "10:09:59", "10:10:02", "h", "blocked"), (2, "10:09:59", "10:10:02", "h", "blocked"),
         (3, "10:20:00", "10:15:00", "h", None), (4, "11:00:00", "11:00:00", "h", "Allowed")],
        # Packet 4 is delivered again after a restart; packet 5 is exactly one hour late, packet 6 longer.
        [(4, "11:00:00", "11:00:00", "h", "Allowed"), (5, "10:00:00", "11:00:00", "h", "Blocked"), (6, "10:00:00", "11:00:01", "h", "Blocked")],
        [(7, "13:00:00", "13:00:00", "g", "Blocked")],
    ]
    for i, rows in enumerate(chunks):
        packets = spark.createDataFrame([(p, day + c, day + a, h, x) for p, c, a, h, x in rows], columns).selectExpr(
            "packet_id", "timestamp(captured_at) captured_at", "timestamp(arrived_at) arrived_at", "src_host", "action")
        packets.write.parquet(os.path.join(source, f"c{i}"))
        for _ in range(2):
            jobs.run_traffic_window_stream(spark, source + "/*", packets.schema, table, late, ckpt)
    got = {(f"{r.window_start:%H:%M}", r.src_host): (r.n_packets, r.n_blocked) for r in jobs.traffic_window_table(spark, table).collect()}
    assert got == {("10:00", "h"): (3, 2), ("11:00", "h"): (1, 0), ("13:00", "g"): (1, 1)}
    assert sorted(r.packet_id for r in spark.read.parquet(late).collect()) == [3, 6]


def test_snapshots_replace_older_batches(spark, scratch_dir):
    from tessera.streaming.publish import changelog_writer, current_counts

    table = os.path.join(scratch_dir, "log")
    write = changelog_writer(table, ["k"])
    for batch in (0, 17, 18, 19, 19, 20):  # batch 19 is replayed
        rows = [(f"only{batch}", 1), ("all", batch)]
        write(spark.createDataFrame(rows, "k string, n bigint"), batch)
    expected = {"all": 20, **{f"only{b}": 1 for b in (0, 17, 18, 19, 20)}}

    def read(path):
        return {r.k: r.n for r in current_counts(spark, path, ["k"], ["n"], "k string, n bigint").collect()}

    assert read(table) == expected
    newer = os.path.join(scratch_dir, "newer")
    for batch in (19, 20):
        spark.read.parquet(f"{table}/batch_id={batch}").write.parquet(f"{newer}/batch_id={batch}")
    assert read(newer) == expected
