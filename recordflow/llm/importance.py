"""Importance resampling: draw the documents that look most like a target collection.

Words and pairs of neighbouring words are hashed into buckets.  An array holds
each bucket's gain, the logarithm of how much more frequent it is in the target
than in the corpus, and a document weighs the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their importance.

Ranks come from sorting by regular samples.  Every task sorts its own run; rows
at regular distances in the runs give splitters, which cut the order into
segments of like size.  Each segment is gathered and merged on its own, and the
counts of the segments before it complete the ranks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import stored
from recordflow.sources.tables import read_table

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The part of a row's number that counts within its run.
_IN_RUN = (1 << 33) - 1


def feature_buckets(text: str | None, buckets: int) -> tuple[int, list[int]]:
    """Number of words of a text, and the bucket of every word and pair of neighbouring words.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII;
    only A to Z are lower-cased.  A null text has none.
    """
    words = _WORD.findall((text or "").encode().lower())
    hashes = [*map(crc32, words)]
    pairs = [crc32(b" " + word, before) for before, word in zip(hashes, words[1:])]
    return len(words), [h % buckets for h in hashes + pairs]


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = 10_000) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found = feature_buckets(value.as_py(), buckets)[1]
                counts += np.bincount(found, minlength=buckets) if found else 0
        filled = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    sums = docs.select(docs[text].alias("text")).mapInArrow(run, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source.

    Every bucket counts once more than it was seen, so none has share zero.
    """
    all_source, all_target = sum(source) + len(source), sum(target) + len(target)
    return [math.floor(1000 * math.log(float(t + 1) * all_source / (float(s + 1) * all_target)))
            for s, t in zip(source, target)]


def weigh(docs: DataFrame, gains: list[int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_features, weight): the floored mean gain of each document's features."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(shared.value, np.int64)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                n_words, found = feature_buckets(value.as_py(), len(gain))
                rows.append((n_words, len(found), int(gain[found].sum()) // max(len(found), 1)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)],
                                  ["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"key {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the key alone; a null key counts as ''."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def _passed(order: Column, splitters: Column, n: int) -> Column:
    """How many of ``n`` ascending splitters aren't above ``order``, found by halving."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(splitters, at + step - 1) <= order, at + step).otherwise(at))


def regular_sample_ranks(rows: DataFrame, order: list[Column], share: int = 100,
                         segments: int | None = None) -> DataFrame:
    """``rows`` with ``rank``, counted from 1 by ``order``, for the first ``share`` percent.

    The rest, and segments that lie wholly in it, aren't exchanged and have no rank.
    Nulls come first; rows equal in ``order`` are ranked by their place in the stored
    runs.  ``order`` may hold whole numbers and texts.  Columns of ``rows`` must not
    be called ``rank``, ``_by`` or ``_at``.
    """
    spark, names = rows.sparkSession, rows.columns
    parts = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(rows.withColumn("_by", F.struct(*order)).sortWithinPartitions("_by")
                  .withColumn("_at", F.monotonically_increasing_id()), "sorted-runs")
    n, n_runs = runs.agg(F.count(F.lit(1)), F.count_distinct(F.shiftright("_at", 33))).first()
    if not n:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    runs = runs.withColumn("_by", F.struct("_by", "_at"))

    # Each run gives so many samples that no segment gets over twice its share.
    distance = max(1, n // (parts * n_runs))
    samples = runs.filter(F.col("_at").bitwiseAND(_IN_RUN) % distance == 0).select("_by")
    every = max(1, samples.count() // parts)
    chosen = samples.withColumn("_place", F.row_number().over(Window.orderBy("_by"))) \
        .filter(F.col("_place") % every == 0)
    n_splitters, listed = chosen.agg(
        F.count(F.lit(1)), F.to_json(F.sort_array(F.collect_list("_by")))).first()
    splitters = F.from_json(F.lit(listed), f"array<{runs.schema['_by'].dataType.simpleString()}>")

    cut = runs.withColumn("_segment", _passed(F.col("_by"), splitters, n_splitters))
    sizes = dict(cut.groupBy("_segment").count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(n_splitters))]).tolist()
    start, wanted = F.get(F.lit(before), F.col("_segment")), n * share // 100
    rank = start + F.row_number().over(Window.partitionBy("_segment").orderBy("_by"))
    ranked = cut.filter(start < wanted).select(
        *names, F.when(rank <= wanted, rank).cast("long").alias("rank"))
    return ranked.unionAll(cut.filter(start >= wanted).select(*names, F.lit(None).cast("long")))


def importance_ranks(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20,
                     seed: int = 7, buckets: int = 10_000, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(key, n_features, weight, score, rank) of every document; those with a rank are drawn.

    ``share`` percent of the documents with at least ``least_words`` words are drawn,
    highest score first, ties to the smaller key.  ``target`` has its texts in
    ``text`` too.  Null and empty texts weigh 0 and are never drawn; an empty target
    makes rare features weigh more.  Repeated keys share their noise, and each row is
    ranked.  Other columns are left out, whatever their names.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    weighed = stored(weigh(docs, gains, key, text).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("key"), seed)), "document-weights")
    wide = F.col("n_words") >= least_words
    ranked = regular_sample_ranks(weighed.filter(wide), [-F.col("score"), F.col("key")], share)
    return ranked.unionAll(weighed.filter(~wide).withColumn("rank", F.lit(None).cast("long"))) \
        .drop("n_words")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of each document when a quarter is drawn to resemble the benchmark."""
    return importance_ranks(read_table(spark, data_dir, "documents"),
                            read_table(spark, data_dir, "benchmark")) \
        .withColumnRenamed("key", "doc_id")
