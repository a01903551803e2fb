"""Nested stretches of a line: a way to join points with the intervals that hold them.

The shortest stretches are numbered from left to right; each longer one holds two of
the next shorter.  An interval is listed under the few stretches that cover it, and a
point looks under all that hold it, so they meet on equal keys, exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shift(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def covering_stretches(first: Column, last: Column) -> Column:
    """The fewest nested stretches that cover the shortest ones from ``first`` up to ``last``.

    An array of (level, place).  Each level gives at most two, one at either end, so
    a time of any length needs few.
    """
    def at_level(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = _shift(first + size - 1, level), _shift(last, level)
        inside = low < high
        return F.array(
            F.when(inside & (low.bitwiseAND(1) == 1), F.struct(level.alias("level"), low.alias("place"))),
            F.when(inside & (high.bitwiseAND(1) == 1),
                   F.struct(level.alias("level"), (high - 1).alias("place"))))

    longest = F.length(F.bin(last - first)) - 1
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), longest), at_level)))


def stretches_holding(place: Column, levels: int) -> Column:
    """The stretches of the lowest ``levels`` that hold the shortest one at ``place``."""
    return F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda level: F.struct(
        level.alias("level"), _shift(place, level).alias("place")))
