"""Jobs from text lines to text lines, and the audit of their inputs."""

from __future__ import annotations

import os

from tessera.operators.line_audit import audit_lines


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_malformed_lines_are_counted_and_kept(spark, scratch_dir):
    texts = {
        "edge_list": "1\t2\n3\n3\nx 4\n", "repo_export": "a,C,,,,,,,,,,,7,\na,C\n", "sort_records": "0123456789abcde\tx\nshort\n",
        "packet_trace": "t 1 a > b tcp\nt - a >\n", "verdicts": "1 Blocked\n2 \nx Blocked\n", "gazetteer": "",
    }
    inputs = {}
    for name, text in texts.items():
        inputs[name] = os.path.join(scratch_dir, name)
        with open(inputs[name], "w", encoding="utf-8") as f:
            f.write(text)
    bad = os.path.join(scratch_dir, "bad")
    got = {r.input: (r.n_lines, r.n_bad) for r in audit_lines(spark, inputs, bad).collect()}
    assert got == {"edge_list": (4, 3), "repo_export": (2, 1), "sort_records": (2, 1), "packet_trace": (2, 1), "verdicts": (3, 2), "gazetteer": (0, 0)}
    kept = spark.read.text(bad).where("input = 'edge_list'")
    assert sorted(r.value for r in kept.collect()) == ["3", "3", "x 4"]
