"""Columns of a caller next to the helper columns of an operator."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def with_any_columns(step: Callable) -> Callable:
    """Let ``step(docs, ...)``, whose helper columns begin with ``_``, take tables that have such columns too.

    They have other names while it runs and get their own back in the result. Columns that an argument names are left alone.
    """
    @wraps(step)
    def run(docs: DataFrame, *args, **options):
        named = [a for a in (*args, *options.values()) if isinstance(a, str)]
        prefix = "kept"
        while any(c.lower().startswith(prefix) for c in docs.columns):
            prefix += "x"
        aside = {c: prefix + c for c in docs.columns if c.startswith("_") and c not in named}
        result = step(docs.withColumnsRenamed(aside), *args, **options)
        return result.withColumnsRenamed({new: c for c, new in aside.items()}) if isinstance(result, DataFrame) else result

    return run
