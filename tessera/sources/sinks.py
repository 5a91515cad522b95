"""Text sinks: tab-separated part files, bare lines, tuple-shaped lines, detail plus summary.

Sinks neither quote nor escape, write null fields as empty text (so the separators stay in
place), and refuse a folder that already exists. Lines are always ended by ``\\n`` and read back
with ``\\n`` as the only separator, so carriage returns inside a value survive a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _field(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def join_fields(cols: Sequence[str | Column], sep: str) -> Column:
    """Fields joined by ``sep``, nulls as empty text (``concat_ws`` alone would skip them)."""
    return F.concat_ws(sep, *[_field(c) for c in cols])


def tuple_text(cols: Sequence[str | Column]) -> Column:
    """``(a,b,...)`` as printed for a tuple."""
    return F.concat(F.lit("("), join_fields(cols, ","), F.lit(")"))


def write_lines(lines: DataFrame, path: str, n_files: int | None = None, line_col: str | None = None) -> None:
    """Write one text line per row; fails if ``path`` exists."""
    col = line_col or lines.columns[0]
    out = lines.select(F.col(col).alias("value"))
    if n_files is not None:
        out = out.repartition(n_files)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_tsv(df: DataFrame, path: str, cols: Sequence[str | Column] | None = None, n_files: int | None = None) -> None:
    """Tab-separated fields, no header, quoting or escaping."""
    write_lines(df.select(join_fields(cols or df.columns, "\t").alias("value")), path, n_files)


def write_space_separated(df: DataFrame, path: str, cols: Sequence[str | Column] | None = None,
                          n_files: int | None = None) -> None:
    """Space-separated fields, as bare records."""
    write_lines(df.select(join_fields(cols or df.columns, " ").alias("value")), path, n_files)


def write_tuple_text(df: DataFrame, path: str, cols: Sequence[str | Column] | None = None,
                     n_files: int | None = None) -> None:
    """Lines shaped like printed tuples, ``(a,b,...)``."""
    write_lines(df.select(tuple_text(cols or df.columns).alias("value")), path, n_files)


def write_sorted_files(df: DataFrame, path: str, line: Column, order: Sequence[Column]) -> None:
    """Range-sorted part files: read in name order, their lines are in ``order``."""
    df.orderBy(*order).select(line.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_sorted_single_file(df: DataFrame, path: str, line: Column, order: Sequence[Column]) -> None:
    """One sorted part file, for small ranked reports that are read as one listing.

    A single task sorts and writes the file; longer lists belong into ``write_sorted_files``.
    """
    df.orderBy(*order).select(line.alias("value")).coalesce(1).write.mode("errorifexists").option(
        "lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str | Sequence[str], with_file: bool = False) -> DataFrame:
    """``line`` rows of text files or folders, ``\\n`` the only line separator."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.option("lineSep", "\n").text(paths)
    if with_file:
        return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    return df.select(F.col("value").alias("line"))


def write_detail_and_summary(detail: DataFrame, key: str, detail_path: str, summary_path: str,
                             cols: Sequence[str] | None = None) -> DataFrame:
    """Write a relation and its per-key row counts, computing the relation once.

    The summary is computed from the written detail files rather than from a cache, so it
    neither recomputes the detail nor depends on executors that may be lost. Returns the
    summary as read back, ``(key, n)``.
    """
    cols = list(cols or detail.columns)
    write_tsv(detail, detail_path, cols)
    idx = cols.index(key)
    spark = detail.sparkSession
    written = read_lines(spark, detail_path)
    keyed = written.select(F.get(F.split("line", "\t"), idx).alias(key))
    summary = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    write_tsv(summary, summary_path, [key, "n"])
    back = read_lines(spark, summary_path).select(F.split("line", "\t", 2).alias("f"))
    return back.select(F.get("f", 0).alias(key), F.get("f", 1).cast("bigint").alias("n"))
