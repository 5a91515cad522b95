"""Address rules of the packet-trace jobs.

Trace addresses look like ``a.b.c.d.port`` (source) or ``a.b.c.d.port:`` (destination, with a
trailing colon); ICMP lines carry no port. The jobs reduce them to hosts in two ways.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_last_part(addr: Column) -> Column:
    """Drop the last '.' and what follows it; null without a dot.

    ``1.2.3.4.80:`` gives ``1.2.3.4``, but ``1.2.3.4:`` gives ``1.2.3``.
    """
    return F.when(F.instr(addr, ".") > 0, F.regexp_replace(addr, r"\.[^.]*\z", ""))


def first_four_parts(addr: Column) -> Column:
    """Everything before the fourth '.', or the whole value with fewer than four dots."""
    return F.substring_index(addr, ".", 4)
