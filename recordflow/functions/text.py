"""Text expressions: report lines, derived emails, time formats and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search term is a maximal run of Unicode letters, combining marks and decimal digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str) -> Column:
    """A decimal as text without trailing zeros after the point, and no point when whole.

    ``4497.00`` prints ``4497`` and ``6438.80`` prints ``6438.8``.
    """
    text = _col(c).cast("string")
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def render_line(*parts: Column | str) -> Column:
    """Concatenate parts, printing null parts as empty text (never null)."""
    return F.concat_ws("", *[_col(p) for p in parts])


def derive_email(first_name: Column | str, last_name: Column | str) -> Column:
    """Upper case of the first character of the first name followed by the last name.

    Null parts count as empty; the result is null only when both parts are null.
    """
    first, last = _col(first_name), _col(last_name)
    email = F.upper(F.concat_ws("", F.substring(first, 1, 1), last))
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(email)


def long_time(ts: Column | str) -> Column:
    """``DD/MON/YYYY HH:MM:SS`` with the month as three upper-case English letters."""
    month = F.element_at(F.array(*map(F.lit, MONTHS)), F.month(_col(ts)))
    day = F.lpad(F.dayofmonth(_col(ts)).cast("string"), 2, "0")
    year = F.lpad(F.year(_col(ts)).cast("string"), 4, "0")
    return F.concat(day, F.lit("/"), month, F.lit("/"), year, F.lit(" "), short_time(ts))


def short_time(ts: Column | str) -> Column:
    """``HH:MM:SS`` on a 24-hour clock with leading zeros.

    A wall-clock time reads the same in every session zone.
    """
    parts = (F.lpad(part(_col(ts)).cast("string"), 2, "0") for part in (F.hour, F.minute, F.second))
    hour, minute, second = parts
    return F.concat(hour, F.lit(":"), minute, F.lit(":"), second)


def wall_seconds(ts: Column | str) -> Column:
    """Whole seconds from the start of 1970 to a wall-clock time, whatever the session zone."""
    days = F.datediff(F.to_date(_col(ts)), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(_col(ts)) * 3600 + F.minute(_col(ts)) * 60 + F.second(_col(ts))


def fold_case(text: Column | str) -> Column:
    """Lower case with the one-to-one Unicode mapping.

    Java's full mapping turns the dotted capital I into two code points (an
    ``i`` and a combining dot); mapping it to ``I`` first keeps one letter per
    letter, so ``İzmir`` gives the term ``izmir``.
    """
    return F.lower(F.translate(_col(text), "\u0130", "I"))


def text_terms(text: Column | str) -> Column:
    """Lower-cased search terms of a text, as an array (empty for null text)."""
    lowered = fold_case(text)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0),
                      F.array().cast("array<string>"))
