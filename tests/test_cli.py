"""The command line lists the table jobs and runs one into a new Parquet folder."""

from __future__ import annotations

import os

from tessera import cli


def test_list_prints_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert "citation_significance" in capsys.readouterr().out.split()


def test_run_writes_parquet(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "deg")
    job = cli.table_jobs()["vertex_degrees"]
    job(spark, sf_small).write.mode("errorifexists").parquet(out)
    assert spark.read.parquet(out).count() == job(spark, sf_small).count()
