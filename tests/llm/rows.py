"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PLAIN = "the quick brown fox jumps over the lazy dog and runs into the dark wood again"


def documents(spark, extra=()):
    """Nulls in any column, empty, blank and very long texts, repeated rows and keys."""
    rows = [(1, PLAIN, "en", "a", 3), (1, PLAIN, "en", "a", 3), (2, PLAIN.upper(), "en", "b", 3),
            (3, "", "en", "a", 0), (4, " \n\t ", None, "b", 3), (5, None, "en", None, None),
            (None, "no key here but words", "en", "a", 1), (6, "one", None, None, 3),
            (7, "Ünïcode wörter 𝔘𝔫𝔦 " * 3000, "de", "b", 9), (7, "same key, other text", "en", "a", 2),
            (8, "123 456 ... 789", "en", "c", 5), *extra]
    return spark.createDataFrame(rows, SCHEMA)


def clashing(df, *names):
    """``df`` with extra columns that are called like an operator's own."""
    for name in names:
        df = df.selectExpr("*", f"'kept' AS `{name}`")
    return df


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
