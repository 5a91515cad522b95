"""Fixed ranges of a key space of fixed-length strings.

A 15-character key over the 75 characters ``0`` .. ``z`` reads as a base-75 number (digit =
character code minus ``'0'``). Cutting that number range into ``n`` equal-width segments gives
``n - 1`` upper bounds. Because digits grow with character codes, comparing keys as strings
orders them as the numbers do, so the bounds are encoded once as strings and rows are routed
with plain string comparisons: no big-integer arithmetic per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 15
BASE = 75
ZERO = ord("0")


def keyspace_bounds(n: int, length: int = KEY_LENGTH, base: int = BASE, zero: int = ZERO) -> list[str]:
    """Upper bounds of buckets ``0 .. n-2`` of ``n`` equal-width ranges; a key equal to a bound
    belongs to the lower bucket."""
    seg = (base ** length - 1) // n
    bounds = []
    for i in range(1, n):
        x = seg * i
        digits = []
        for _ in range(length):
            x, d = divmod(x, base)
            digits.append(chr(zero + d))
        bounds.append("".join(reversed(digits)))
    return bounds


def bucket_of(key: Column, bounds: Sequence[str]) -> Column:
    """Number of bounds strictly below ``key`` (byte order): 0 .. len(bounds).

    Bounds enter as literals, never as SQL text (one of them starts with a backslash).
    """
    if not bounds:
        return F.lit(0)
    terms = [F.when(key > F.lit(b), 1).otherwise(0) for b in bounds]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")
