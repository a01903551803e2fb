"""Exact decimal arithmetic with explicit result types and rounding.

Money never passes through doubles.  ``round`` on decimals rounds half away
from zero, which is the rounding that integer and money assignments use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to ``decimal(18,2)``."""
    return _col(c).cast(MONEY)


def round_to_long(c: Column | str) -> Column:
    """Round half away from zero to a whole number and store it as ``bigint``."""
    return F.round(_col(c), 0).cast("bigint")


def add_step(c: Column | str, step: int | Column) -> Column:
    """Increment where a missing (null) value starts at the step."""
    step_col = step if isinstance(step, Column) else F.lit(step)
    return F.coalesce(_col(c), F.lit(0)) + step_col


def exact_quotient(a: Column | str, b: Column | str, scale: int = 6) -> Column:
    """``a / b`` rounded half away from zero to ``scale`` places; null when ``b`` is 0 or null.

    The dividend is widened first so the division keeps enough digits for a
    single, exact final rounding.
    """
    num, den = _col(a), _col(b)
    wide = num.cast(T.DecimalType(38, 18)) / den
    return F.when(den != 0, F.round(wide, scale)).cast(T.DecimalType(38, scale))


def four_operations(a: Column | str, b: Column | str) -> dict[str, Column]:
    """Sum, difference, product and quotient of two decimals (money and a rate)."""
    x, y = _col(a), _col(b)
    return {
        "total": (x + y).cast(T.DecimalType(20, 2)),
        "difference": (x - y).cast(T.DecimalType(20, 2)),
        "product": (x * y).cast(T.DecimalType(23, 4)),
        "quotient": exact_quotient(x, y, 6),
    }
