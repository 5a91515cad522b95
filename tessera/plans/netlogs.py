"""Packet-trace and firewall jobs over the ``conn_trace`` and ``verdicts`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import netlogs as ops
from tessera.operators import scans
from tessera.session import new_output_dir
from tessera.sources import readers, sinks
from tessera.sources.tables import load


def _trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "conn_trace")


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "verdicts")


def tcp_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tcp_host_pairs(_trace(spark, data_dir))


def top_tcp_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_tcp_fanout(_trace(spark, data_dir), 10)


def approx_tcp_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_tcp_fanout(_trace(spark, data_dir))


LOG_COLUMNS = ["time_of_day", "conn_id", "src", "dst", "action"]


def firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocked-packet log, written as tab-separated lines with its per-source counts.

    The join runs once: the log is written, the per-source summary is computed from the
    written log, and the log is returned as read back from its files.
    """
    log = ops.firewall_log(_trace(spark, data_dir), _verdicts(spark, data_dir))
    detail_dir = new_output_dir(spark, "firewall-log")
    sinks.write_detail_and_summary(log, "src", detail_dir, new_output_dir(spark, "blocked-by-endpoint"), LOG_COLUMNS)
    return readers.read_delimited(spark, detail_dir, readers.LOG_SCHEMA)


def firewall_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocked-packet log as a DataFrame, without writing it."""
    return ops.firewall_log(_trace(spark, data_dir), _verdicts(spark, data_dir))


def blocked_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.blocked_by_endpoint(firewall_log_rows(spark, data_dir))


def firewall_log_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.firewall_log_hosts(_trace(spark, data_dir), _verdicts(spark, data_dir))


def blocked_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.blocked_by_host(firewall_log_hosts(spark, data_dir))


def host_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_traffic_summary(_trace(spark, data_dir), _verdicts(spark, data_dir))


def connection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.connection_timeline(_trace(spark, data_dir), _verdicts(spark, data_dir))


def sink_detail_and_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocked-packet log and its per-source counts; return the counts as read back."""
    log = firewall_log_rows(spark, data_dir)
    return sinks.write_detail_and_summary(
        log, "src", new_output_dir(spark, "detail"), new_output_dir(spark, "summary"), LOG_COLUMNS)


def write_blocked_by_host(ranked: DataFrame, path: str) -> None:
    """``(src_host,n)`` lines in one sorted file."""
    sinks.write_sorted_single_file(ranked, path, sinks.tuple_text(["src_host", "n"]), [F.col("pos")])


def write_blocked_by_endpoint(ranked: DataFrame, path: str) -> None:
    """``src<TAB>n`` lines in rank order."""
    sinks.write_sorted_files(ranked, path, sinks.join_fields(["src", "n"], "\t"), [F.col("pos")])


_FIRST_FOUR = ("CASE WHEN length({c}) - length(replace({c}, '.', '')) >= 4 "
               "THEN array_to_string(string_split({c}, '.')[1:4], '.') ELSE {c} END")
_CUT_LAST = r"CASE WHEN strpos({c}, '.') > 0 THEN regexp_replace({c}, '\.[^.]*$', '') END"

_PAIRS = (f"SELECT DISTINCT {_CUT_LAST.format(c='src')} AS src_host, {_CUT_LAST.format(c='dst')} AS dst_host "
          "FROM conn_trace WHERE proto = 'tcp'")

TCP_HOST_PAIRS_SQL = _PAIRS

TOP_TCP_FANOUT_SQL = f"""
WITH p AS ({_PAIRS}),
c AS (SELECT src_host, count(DISTINCT dst_host)::BIGINT AS n_dests FROM p
      WHERE src_host IS NOT NULL AND dst_host IS NOT NULL GROUP BY src_host)
SELECT row_number() OVER (ORDER BY n_dests DESC, src_host)::INTEGER AS pos, src_host, n_dests
FROM c ORDER BY n_dests DESC, src_host LIMIT 10
"""

FIREWALL_LOG_SQL = """
SELECT t.time_of_day, t.conn_id, t.src, t.dst, v.action
FROM conn_trace t JOIN verdicts v ON t.conn_id = v.conn_id WHERE v.action = 'Blocked'
"""

BLOCKED_BY_ENDPOINT_SQL = f"""
WITH c AS (SELECT src, count(*)::BIGINT AS n FROM ({FIREWALL_LOG_SQL}) GROUP BY src)
SELECT row_number() OVER (ORDER BY n DESC, src)::BIGINT AS pos, src, n FROM c
"""

FIREWALL_LOG_HOSTS_SQL = f"""
SELECT time_of_day, conn_id, {_FIRST_FOUR.format(c='src')} AS src_host, {_FIRST_FOUR.format(c='dst')} AS dst_host, action
FROM ({FIREWALL_LOG_SQL})
"""

BLOCKED_BY_HOST_SQL = f"""
WITH c AS (SELECT src_host, count(*)::BIGINT AS n FROM ({FIREWALL_LOG_HOSTS_SQL}) GROUP BY src_host)
SELECT row_number() OVER (ORDER BY n DESC, src_host)::BIGINT AS pos, src_host, n FROM c
"""

HOST_TRAFFIC_SUMMARY_SQL = f"""
WITH t AS (SELECT {_FIRST_FOUR.format(c='src')} AS src_host, {_FIRST_FOUR.format(c='dst')} AS dst_host, conn_id
           FROM conn_trace),
b AS (SELECT conn_id, count(*) AS b FROM verdicts WHERE action = 'Blocked' GROUP BY conn_id)
SELECT src_host, count(*)::BIGINT AS n_packets, count(DISTINCT dst_host)::BIGINT AS n_dest_hosts,
       coalesce(sum(b.b), 0)::BIGINT AS n_blocked
FROM t LEFT JOIN b ON t.conn_id = b.conn_id GROUP BY src_host
"""

SINK_DETAIL_AND_SUMMARY_SQL = f"SELECT src, count(*)::BIGINT AS n FROM ({FIREWALL_LOG_SQL}) GROUP BY src"

CONNECTION_TIMELINE_SQL = """
WITH p AS (SELECT conn_id, count(*)::BIGINT AS n_packets, min(time_of_day) AS first_time, max(time_of_day) AS last_time,
                  min(src) AS src, min(dst) AS dst
           FROM conn_trace WHERE conn_id IS NOT NULL GROUP BY conn_id),
v AS (SELECT conn_id, count(*)::BIGINT AS n_verdicts, count(*) FILTER (action = 'Blocked') AS n_blocked
      FROM verdicts WHERE conn_id IS NOT NULL GROUP BY conn_id)
SELECT p.conn_id, n_packets, first_time, last_time, src, dst, coalesce(n_verdicts, 0)::BIGINT AS n_verdicts,
       coalesce(n_blocked, 0)::BIGINT AS n_blocked
FROM p LEFT JOIN v ON p.conn_id = v.conn_id
"""


def firewall_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections on which trace and firewall disagree."""
    return ops.reconcile(_trace(spark, data_dir), _verdicts(spark, data_dir))


FIREWALL_RECONCILIATION_SQL = """
WITH p AS (SELECT conn_id, count(*) AS n FROM conn_trace WHERE conn_id IS NOT NULL GROUP BY conn_id),
v AS (SELECT conn_id, list_sort(coalesce(list(DISTINCT action) FILTER (action IS NOT NULL), [])) AS actions
      FROM verdicts WHERE conn_id IS NOT NULL GROUP BY conn_id),
b AS (SELECT coalesce(p.conn_id, v.conn_id) AS conn_id, coalesce(n, 0) AS n_packets, coalesce(actions, []) AS actions
      FROM p FULL JOIN v ON p.conn_id = v.conn_id)
SELECT * FROM b WHERE n_packets = 0 OR len(actions) <> 1
"""


def blocked_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of blocked traffic per source host, split at pauses of more than 30 minutes."""
    return ops.blocked_sessions(load(spark, data_dir, "dated_trace"))


BLOCKED_SESSIONS_SQL = """
WITH b AS (SELECT DISTINCT packet_id, src_host, captured_at, dst_host FROM dated_trace WHERE action = 'Blocked'),
g AS (SELECT *, coalesce(captured_at - lag(captured_at) OVER w > INTERVAL 30 MINUTE, true) AS new FROM b
      WINDOW w AS (PARTITION BY src_host ORDER BY captured_at)),
s AS (SELECT *, sum(new::INTEGER) OVER (PARTITION BY src_host ORDER BY captured_at) AS session FROM g)
SELECT src_host, min(captured_at) AT TIME ZONE 'UTC' AS started_at, max(captured_at) AT TIME ZONE 'UTC' AS ended_at, count(*) AS n_packets, count(DISTINCT dst_host) AS n_dest_hosts
FROM s GROUP BY src_host, session
"""


def host_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten minutes in which each source host tried most ports: port scans stand out from busy clients."""
    return scans.most_ports_in_window(load(spark, data_dir, "dated_trace"))


HOST_SCAN_REPORT_SQL = """
WITH p AS (SELECT DISTINCT packet_id, src_host, captured_at, dst_port FROM dated_trace),
w AS (SELECT src_host, s AS window_start, count(DISTINCT dst_port) AS max_ports, count(*) AS n_packets
      FROM (SELECT DISTINCT src_host, captured_at AS s FROM p) JOIN p USING (src_host)
      WHERE captured_at >= s AND captured_at < s + INTERVAL 10 MINUTE GROUP BY ALL)
SELECT src_host, max_ports, window_start::TIMESTAMP AS window_start, n_packets FROM w
QUALIFY row_number() OVER (PARTITION BY src_host ORDER BY max_ports DESC, window_start) = 1
"""


def blocked_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The networks behind blocked traffic, beyond the hosts and subnets that stand out themselves."""
    return scans.standout_prefixes(firewall_log_hosts(spark, data_dir))


_LEVELS = "".join(f"""
r{k} AS (SELECT array_to_string(parts[1:{k}], '.') AS prefix, {k} AS n_parts, count(*) AS n, count(*) FILTER (free) AS n_rest
         FROM h{k} WHERE len(parts) >= {k} GROUP BY ALL HAVING n_rest * 100 >= (SELECT count(*) FROM h4)),
h{k - 1} AS (SELECT parts, free AND NOT (len(parts) >= {k} AND array_to_string(parts[1:{k}], '.') IN (SELECT prefix FROM r{k})) AS free FROM h{k}),"""
                  for k in (4, 3, 2, 1)).rstrip(",")

BLOCKED_PREFIXES_SQL = f"""
WITH h4 AS (SELECT string_split(src_host, '.') AS parts, true AS free FROM ({FIREWALL_LOG_HOSTS_SQL})),{_LEVELS}
FROM r4 UNION ALL FROM r3 UNION ALL FROM r2 UNION ALL FROM r1
"""
