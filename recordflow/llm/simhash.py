"""Near-duplicates by SimHash: 64-bit fingerprints that differ in a few bits.

Fingerprints at most ``d`` bits apart share at least ``8 - d`` of their 8 bytes.
An inverted index lists each distinct fingerprint under every choice of ``7 - d`` byte
positions and the bytes there.  Pairs are counted over the lists they share; only those
with the guaranteed number go on to the comparison of bits.  Copies are merged before they
are indexed, so a list holds few values however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.common import beside_any_columns, stored
from recordflow.llm.components import connected
from recordflow.sources.tables import read_table

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLOCK = 1 << 16
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 of all word shingles, repeats included.

    Words are runs without ASCII white space, in lower case.  Fewer words than a
    shingle count as one; without words the fingerprint is 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    digest, join, n = xxhash.xxh64_intdigest, b" ".join, max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        part = words[at:at + _BLOCK + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([digest(join(gram), SEED) for gram in grams], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc, text_hash, fingerprint as a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(2)], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1),
                                   pa.array(marks.view(np.int64))],
                                  ["doc", "text_hash", "fingerprint"])

    rows = docs.select(docs[key].cast("long").alias("doc"), F.xxhash64(docs[text]).alias("text_hash"),
                       docs[text].cast("binary").alias("text"))
    return rows.mapInArrow(run, T.StructType([T.StructField(c, T.LongType()) for c in
                                              ("doc", "text_hash", "fingerprint")]))


def candidates(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values that share many lists of the index.

    ``lists`` is how many.  Pairs with ``8 - max_bits`` equal bytes or more are all there.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    matches = 8 - max_bits
    width = max(1, matches - 1)
    masks = [sum(0xFF << 8 * p for p in c) for c in combinations(range(8), width)]
    value = F.col("fingerprint")
    index = marks.select(value, F.posexplode(F.array(*[
        value.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])).alias("positions", "bytes"))
    a, b = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    # The index has up to 70 rows a fingerprint, which Spark's estimate of its size doesn't count:
    # without the hint it is taken for small and gathered in the driver's memory.
    return (a.join(b.hint("merge"), ["positions", "bytes"]).filter("a < b").groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("lists")).filter(F.col("lists") >= comb(matches, width)))


def links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``max_bits`` bits apart."""
    differ = F.col("a").bitwiseXOR(F.col("b"))
    return candidates(marks, max_bits).filter(F.bit_count(differ) <= max_bits).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc, text_hash, fingerprint, root, component) for every row of ``docs``.

    ``component`` is the smallest non-null key reachable over links; it is null
    if no row reached has a key.  ``root`` is the smallest fingerprint reachable.  Equal fingerprints, those of texts without
    words included, are linked.  Repeated rows stay, each with the same result.
    """
    # These tables grow with the documents but look small to the planner when stored: each join
    # has a hint, or else they are gathered in the driver's memory.
    marks = stored(fingerprints(docs, shingle, key, text), "simhash-fingerprints")
    nodes = stored(marks.groupBy("fingerprint").agg(F.min("doc").alias("first")), "simhash-nodes")
    groups = connected(stored(links(nodes, max_bits), "simhash-links"))
    rooted = nodes.join(groups.hint("merge"), nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = stored(rooted.join(smallest.hint("merge"), "root").select(F.col("fingerprint").alias("mark"),
                                                        "root", "component"), "simhash-components")
    return marks.join(named.hint("merge"), marks["fingerprint"] == named["mark"]).drop("mark")


@beside_any_columns
def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component: that with the smallest key.

    Of rows that share this key, one text stays, and of repeated rows one copy.
    """
    found = near_duplicates(docs, shingle, max_bits, key, text)
    first = F.min(F.struct(F.col("doc").isNull(), "doc", "text_hash", "fingerprint"))

    def names(doc: Column, text_hash: Column) -> list[Column]:
        return [F.coalesce(doc, F.lit(0)).alias("_doc"), doc.isNull().alias("_no_doc"),
                text_hash.alias("_text_hash")]

    kept = stored(found.groupBy("root").agg(first.alias("row")).select(
        *names(F.col("row.doc"), F.col("row.text_hash"))), "simhash-kept")
    # Texts are moved once: the join and the removal of copies share these columns.
    at = ["_doc", "_no_doc", "_text_hash"]
    rows = docs.select("*", *names(docs[key].cast("long"), F.xxhash64(docs[text])))
    return rows.join(kept.hint("merge"), at, "left_semi").dropDuplicates(at).select(*docs.columns)


def hex_digits(mark: Column) -> Column:
    return F.lpad(F.lower(F.hex(mark)), 16, "0")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"),
                        hex_digits(F.col("fingerprint")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
