"""Ranked text search with phrases, and search that forgives a typing error.

The ranked index lists, for each term and document, how often and where the term
occurs, the term's weight there, and the document's length.  It is sorted by term
and falling weight, so a search reads the best entries of a term first, and those
too weak to matter not at all.

The misspelling index lists each term under its own hash and those of the term with
one letter left out.  Two terms that are one typing error apart always share an entry.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import text_terms
from recordflow.operators.search import query_terms, split_terms

STOP_WORDS = ("a", "an", "and", "of", "the")
#: How soon repeats of a term stop counting, and how much long documents are marked down.
REPEATS, LENGTH_SHARE = 1.2, 0.75
_DECIMALS = 6


def build_ranked_index(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """(term, id, tf, weight, places) by term and falling weight; ids must be unique.

    Places count on from field to field with a gap between, so no phrase spans two
    fields.  Weight is the share of a term's full score that a document gets.
    """
    parts = [text_terms(f) for f in fields]
    gap = F.array(F.lit(""))
    joined = F.concat(*[part for field in parts for part in (field, gap)])
    rows = docs.select(id_col, joined.alias("_terms"))
    length = F.size("_terms") - len(fields)
    mean = F.lit(float(rows.agg(F.avg(length)).first()[0] or 0))
    placed = rows.select(id_col, length.alias("_length"), F.posexplode("_terms").alias("_at", "term")) \
        .filter("term != ''").groupBy("term", id_col, "_length").agg(
        F.sort_array(F.collect_list("_at")).alias("places"))
    tf = F.size("places")
    weight = tf / (tf + F.lit(REPEATS) * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("_length") / mean))
    order = ["term", F.col("weight").desc(), id_col]
    return placed.select("term", id_col, tf.alias("tf"), weight.alias("weight"), "places",
                         (tf / weight - tf).alias("damping")).repartitionByRange(*order) \
        .sortWithinPartitions(*order)


def _phrase_hits(index: DataFrame, terms: Sequence[str], id_col: str) -> DataFrame:
    """(id, weight) of documents in which ``terms`` directly follow each other."""
    def starts(place: int) -> DataFrame:
        return index.filter(F.col("term") == terms[place]).select(
            id_col, "damping", F.transform("places", lambda p: p - place).alias(f"_s{place}"))

    found = starts(0)
    for place in range(1, len(terms)):
        found = found.join(starts(place).drop("damping"), id_col).withColumn(
            "_s0", F.array_intersect("_s0", f"_s{place}")).filter(F.size("_s0") > 0)
    tf = F.size("_s0")
    return found.select(id_col, (tf / (tf + F.col("damping"))).alias("weight"))


def ranked_search(index: DataFrame, n_docs: int, id_col: str, words: str, phrases: Sequence[str] = (),
                  limit: int = 10, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """(id, score) of the ``limit`` best documents, equal scores by lower id.

    Each word and phrase adds to a document's score, a rare one more than a frequent
    one.  The best entries of every word give a score that the result will reach at
    least.  An entry is read only if it could reach that with the most that all other
    words and phrases can add, and the scores of what is left are then completed.
    Stop words count in phrases only.
    """
    spark = index.sparkSession
    listed = index.select(id_col, "term", "weight")
    kept = [w for w in query_terms(words) if w not in stop_words]
    units = {("word", w): listed.filter(F.col("term") == w).select(id_col, "weight") for w in kept}
    for terms in filter(None, map(split_terms, phrases)):
        units["phrase", *terms] = _phrase_hits(index, terms, id_col).persist()
    facts = {u: hits.agg(F.count(F.lit(1)), F.max("weight")).first() for u, hits in units.items()}
    units = {u: hits for u, hits in units.items() if facts[u][0]}
    if not units:
        return spark.createDataFrame([], listed.select(id_col, F.col("weight").alias("score")).schema)

    def points(unit: tuple[str, ...]) -> Column:
        n = facts[unit][0]
        return F.log(F.lit(1 + (n_docs - n + 0.5) / (n + 0.5))) * (REPEATS + 1)

    def scores(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, parts).groupBy(id_col).agg(
            F.round(F.sum("_points"), _DECIMALS).alias("score"))

    scored = {u: hits.select(id_col, (F.col("weight") * points(u)).alias("_points"))
              for u, hits in units.items()}
    most = {u: spark.range(1).select(F.lit(facts[u][1]) * points(u)).first()[0] for u in units}
    first = scores([s.orderBy(F.col("_points").desc()).limit(limit) for s in scored.values()])
    reached = first.orderBy(F.col("score").desc()).limit(limit).agg(
        F.count(F.lit(1)), F.min("score")).first()
    # Rounding may lift a score by half of the last decimal.
    floor = reached[1] - 10 ** -_DECIMALS if reached[0] == limit else 0.0
    able = [s.filter(F.col("_points") >= floor - sum(most.values()) + most[u]).select(id_col)
            for u, s in scored.items()]
    able = reduce(DataFrame.unionAll, able).distinct()
    return scores([s.join(able, id_col, "left_semi") for s in scored.values()]).orderBy(
        F.col("score").desc(), id_col).limit(limit)


def _left_out(term: Column) -> Column:
    """Hashes of a term and of the term without each of its letters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(term)), lambda i: F.xxhash64(F.concat(
        F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(term)), shorter))


def build_misspelling_index(postings: DataFrame) -> DataFrame:
    """(variant, term) of every distinct term of a text index, sorted by variant."""
    terms = postings.select("term").distinct()
    return terms.select(F.explode(_left_out(F.col("term"))).alias("variant"), "term") \
        .repartitionByRange("variant").sortWithinPartitions("variant")


def one_error_apart(term: Column, wanted: Column) -> Column:
    """Equal, or one letter added, left out or replaced, or two neighbours swapped."""
    swapped = F.transform(F.sequence(F.lit(1), F.length(wanted)), lambda i: F.concat(
        F.substring(wanted, F.lit(1), i - 1), F.substring(wanted, i + 1, F.lit(1)),
        F.substring(wanted, i, F.lit(1)), F.substring(wanted, i + 2, F.length(wanted))))
    return (F.levenshtein(term, wanted, 1) >= 0) | F.array_contains(swapped, term)


def forgiving_search(postings: DataFrame, misspellings: DataFrame, query: str,
                     id_col: str) -> DataFrame:
    """(id, n_found, n_exact): documents holding a query term or one a typing error away.

    ``n_found`` counts the query terms with such a match, ``n_exact`` those found as typed.
    """
    spark = postings.sparkSession
    asked = spark.createDataFrame([(t,) for t in query_terms(query)], "wanted string")
    variants = asked.select("wanted", F.explode(_left_out(F.col("wanted"))).alias("variant"))
    terms = misspellings.join(F.broadcast(variants), "variant").select("term", "wanted").distinct() \
        .filter(one_error_apart(F.col("term"), F.col("wanted")))
    exact = F.when(F.col("term") == F.col("wanted"), F.col("wanted"))
    return postings.join(terms, "term").groupBy(id_col).agg(
        F.count_distinct("wanted").alias("n_found"), F.count_distinct(exact).alias("n_exact"))
