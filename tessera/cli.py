"""Command line: ``python -m tessera <command> ...``.

* ``word-count INPUT OUTPUT [--files N]``: count white-space tokens of the text files under
  INPUT and write ``word<TAB>n`` lines into N part files (default 2) under OUTPUT, which must
  not exist yet.
* ``reports INPUT OUTPUT``: read the text folders ``books``, ``trace``, ``verdicts``, ``citations`` and ``repos``
  under INPUT and write every text report to a folder of its own under OUTPUT.
* ``file-reports INPUT OUTPUT``: from the folders ``sort_records``, ``census_tracts``, ``citations``, ``book_lines``, ``repo_records``
  (text) and ``blob_files`` (binary) under INPUT, write the sorted records, the largest states, triangles per paper, ranked word
  pairs, one line per repository and block checksums, each to a folder of its own under OUTPUT.
* ``audit-lines INPUT QUARANTINE``: print how many lines each text folder under INPUT holds and how many are
  malformed (folders are named for their format, such as ``edge_list``); malformed lines are written to QUARANTINE.
* ``run JOB DATA_DIR OUTPUT``: run a table job (see ``list``) over the Parquet tables in DATA_DIR
  and write its result as Parquet to OUTPUT, which must not exist yet.
* ``list``: print the table jobs.

The session comes from ``spark-submit`` settings (master, ``spark.checkpoint.dir``); without a
master it runs locally on all cores.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tessera.operators.line_audit import audit_lines
from tessera.plans import files, graph, history, netlogs, reports, sketches, sorting, tables, text
from tessera.session import build_session
from tessera.sources.readers import WELL_FORMED
from tessera.sources.sinks import read_lines

PLAN_MODULES = [text, graph, history, netlogs, tables, sorting, files, sketches]


def table_jobs() -> dict[str, Callable]:
    """Every ``job(spark, data_dir)`` defined in the plan modules, by name."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--files", type=int, default=2)
    report = sub.add_parser("reports")
    report.add_argument("input")
    report.add_argument("output")
    file_report = sub.add_parser("file-reports")
    file_report.add_argument("input")
    file_report.add_argument("output")
    audit = sub.add_parser("audit-lines")
    audit.add_argument("input")
    audit.add_argument("quarantine")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(table_jobs())))
        return 0
    master = None
    try:
        from pyspark import SparkConf

        if not SparkConf().contains("spark.master"):
            master = "local[*]"
    except ImportError:
        master = "local[*]"
    spark = build_session(master=master)
    try:
        if args.command == "word-count":
            text.write_word_count(spark, args.input, args.output, n_files=args.files)
        elif args.command == "reports":
            folders = ("books", "trace", "verdicts", "citations", "repos")
            reports.write_reports(*(read_lines(spark, f"{args.input}/{name}") for name in folders), args.output)
        elif args.command == "file-reports":
            inputs = {name: f"{args.input}/{name}" for name, _ in reports.FILE_REPORTS.values()}
            reports.write_file_reports(spark, inputs, args.output)
        elif args.command == "audit-lines":
            audit_lines(spark, {name: f"{args.input}/{name}" for name in WELL_FORMED}, args.quarantine).show(truncate=False)
        else:
            jobs = table_jobs()
            if args.job not in jobs:
                parser.error(f"unknown job {args.job!r}; see 'list'")
            jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
