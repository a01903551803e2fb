"""Read-side operators: filters with document semantics, projections, top-k and paging.

Filters are plain Spark Columns so Catalyst can push them to the Parquet
scan.  Document semantics differ from SQL in a few places, which is why
these helpers exist: ``$ne`` keeps missing (null) fields, a scalar test on
an array means membership, and single-document operations pick the first
match by a stated order (``_id`` unless told otherwise).
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.ordering import with_position

#: Up to so many leading rows are kept and numbered in one task.
HEAD_ROWS = 100_000

_COMPARE = {
    "$gt": lambda c, v: c > v, "$gte": lambda c, v: c >= v,
    "$lt": lambda c, v: c < v, "$lte": lambda c, v: c <= v,
    "$eq": lambda c, v: c == v,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compare(field: Column | str, op: str, value) -> Column:
    """``$gt``/``$gte``/``$lt``/``$lte``/``$eq`` on a field or dotted path; null never matches."""
    if op == "$ne":
        return not_equal(field, value)
    return _COMPARE[op](_col(field), F.lit(value))


def not_equal(field: Column | str, value) -> Column:
    """``$ne``: true for every value other than ``value``, including a missing field."""
    return ~_col(field).eqNullSafe(F.lit(value))


def matches(pred: Column) -> Column:
    """A predicate with unknown (null) turned into false."""
    return F.coalesce(pred, F.lit(False))


def contains_value(array_field: Column | str, value) -> Column:
    """A scalar test on an array field: true when the array holds the value."""
    return matches(F.array_contains(_col(array_field), F.lit(value)))


def regex_match(field: Column | str, pattern: str, ignore_case: bool = True) -> Column:
    """Regular-expression match; ``ignore_case`` folds case for all Unicode letters."""
    flags = "(?iu)" if ignore_case else ""
    return matches(_col(field).rlike(flags + pattern))


def project_include(df: DataFrame, fields: Iterable[str], keep_id: bool = True,
                    id_field: str = "_id") -> DataFrame:
    """Keep the listed fields, plus the id unless switched off."""
    cols = list(fields)
    if keep_id and id_field not in cols and id_field in df.columns:
        cols = [id_field, *cols]
    return df.select(*cols)


def project_exclude(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Keep every field except the listed ones."""
    return df.drop(*fields)


def find_first(df: DataFrame, pred: Column | None = None,
               order: Sequence[Column] | None = None) -> DataFrame:
    """The first matching row by ``order`` (default ``_id``), or no row."""
    matched = df if pred is None else df.filter(matches(pred))
    return matched.orderBy(*(order or [F.col("_id").asc()])).limit(1)


def first_rows(df: DataFrame, n: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order``, which must be total, with their position from 1.

    A short head is a bounded top-k; beyond ``HEAD_ROWS`` all rows are numbered in parallel.
    """
    if n > HEAD_ROWS:
        return with_position(df, order, name).filter(F.col(name) <= n)
    return df.orderBy(*order).limit(n).withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def skip_rows(df: DataFrame, n: int, order: Sequence[Column], key: str = "_id") -> DataFrame:
    """Every row except the first ``n`` by ``order``; ``key`` must be unique."""
    if n > HEAD_ROWS:
        return with_position(df, order, "_position").filter(F.col("_position") > n) \
            .drop("_position")
    head = df.orderBy(*order).limit(n).select(key)
    return df.join(F.broadcast(head), key, "left_anti")


def page(df: DataFrame, skip: int, size: int, order: Sequence[Column],
         name: str = "position") -> DataFrame:
    """Rows ``skip+1 .. skip+size`` by ``order`` with their positions."""
    return first_rows(df, skip + size, order, name).filter(F.col(name) > skip)
