"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps
from inspect import signature

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.sources.sinks import write_and_read

#: A stored table may be broadcast up to this many bytes; beyond it the join shuffles.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back."""
    return write_and_read(df.sparkSession, df, name)


def sized(table: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A stored table, marked for broadcast only if its counted rows fit the limit."""
    return F.broadcast(table) if table.count() * row_bytes <= limit else table


def same(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition on column pairs; null equals null."""
    return reduce(lambda a, b: a & b, [left[x].eqNullSafe(right[y]) for x, y in pairs])


def beside_any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` add columns to its first argument whatever that one's columns are called.

    They go by other names while it works, so none clashes with its own.  A column
    named like one that it adds is replaced.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        call = signature(operator).bind(docs, *args, **options)
        call.apply_defaults()
        safe = {name: f"given_{i}" for i, name in enumerate(docs.columns)}
        for role in ("key", "text", "source"):
            if role in call.arguments:
                call.arguments[role] = safe[call.arguments[role]]
        call.arguments[next(iter(call.arguments))] = docs.toDF(*safe.values())
        found = operator(*call.args, **call.kwargs)
        added = [c for c in found.columns if c not in safe.values()]
        return found.select(*[F.col(new).alias(old) for old, new in safe.items() if old not in added],
                            *added)
    return run
