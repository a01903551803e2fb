"""Whole-word text search over chosen fields, backed by a postings table.

A term is a maximal run of Unicode letters, combining marks and decimal
digits, lower-cased; there is no stemming, so ``Road`` finds ``road`` but
not ``Roads`` or ``Railroad``.  The index is an ordinary table of
``(term, id)`` pairs sorted by term;
a search filters the postings by term and semi-joins back to the
documents, so it reads only the postings of the query terms.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import text_terms


def split_terms(query: str) -> list[str]:
    """The terms of a query in order, by the same rule as the index (Python side)."""
    import regex
    folded = query.replace("\u0130", "I").lower()
    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", folded)


def query_terms(query: str, stop_words: Sequence[str] = ()) -> list[str]:
    """The distinct terms of a query, without those on the stop list."""
    return sorted(set(split_terms(query)) - set(stop_words))


def build_text_index(df: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """One row per ``(term, id)`` over the given text fields, sorted by term.

    Ids must be unique.  Written, the sorted postings let a search skip all row
    groups that don't hold its terms.
    """
    terms = reduce(F.array_union, [text_terms(f) for f in fields])
    exploded = df.select(F.col(id_col), F.explode(F.array_distinct(terms)).alias("term"))
    return exploded.select("term", id_col).repartitionByRange("term", id_col) \
        .sortWithinPartitions("term", id_col)


def has_any_term(fields: Sequence[str], terms: Sequence[str]) -> Column:
    """True when any field contains any of the terms as a whole word."""
    wanted = F.array(*[F.lit(t) for t in terms])
    checks = [F.arrays_overlap(text_terms(f), wanted) for f in fields]
    return F.coalesce(reduce(lambda a, b: a | b, checks), F.lit(False))


def text_search(df: DataFrame, postings: DataFrame, query: str, id_col: str,
                stop_words: Sequence[str] = ()) -> DataFrame:
    """Documents holding any query term (terms are ORed), through the postings table.

    Terms on the stop list are ignored; a query of nothing else finds nothing.
    """
    hits = postings.filter(F.col("term").isin(query_terms(query, stop_words))).select(id_col)
    return df.join(hits, id_col, "left_semi")


def scan_search(df: DataFrame, query: str, fields: Sequence[str]) -> DataFrame:
    """The same search without an index: a filter evaluated on each document."""
    return df.filter(has_any_term(fields, query_terms(query)))
