"""Combining one-row results without a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Place the columns of several one-row DataFrames (distinct names) into one row.

    The rows are stacked with missing columns as null and folded with ``max``, which skips the
    nulls: a union and a global aggregate instead of a Cartesian product.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), single_rows)
    cols = [c for df in single_rows for c in df.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
