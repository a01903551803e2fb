import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from recordflow.llm.importance import importance_ranks, regular_sample_ranks
from tests.llm.rows import clashing, documents, empty

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(f.encode()) % 10_000
                   for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_ranks(docs, target, share, least):
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000))))
            for a, b in zip(s, t)]
    rows, wide = [], []
    for key, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(found), weight, score, None])
        if len(words) >= least:
            wide.append((-score, key, rows[-1]))
    for rank, (_, _, row) in enumerate(sorted(wide, key=lambda r: r[:2])[:len(wide) * share // 100], 1):
        row[4] = rank
    return rows


def test_equals_a_plain_loop(spark):
    draw, words = random.Random(3), ["Wood", "fox", "é", "7", "dark", "and", "under_score", "a-b"]
    odd = [(r.doc_id, r.text) for r in documents(spark).collect() if r.doc_id != 1]
    docs = odd + [(100 + i, " ".join(draw.choices(words, k=draw.randrange(45)))) for i in range(300)]
    target = ["dark wood and dark FOX", None, "", "é é é"]
    df = clashing(spark.createDataFrame(docs, "doc_id long, text string"), "rank", "_by", "score", "key")
    got = importance_ranks(df, spark.createDataFrame([(t,) for t in target], "text string"), share=30)
    assert sorted(map(list, got.collect()), key=str) == sorted(plain_ranks(docs, target, 30, 20), key=str)


def test_empty_tables(spark):
    assert importance_ranks(empty(spark), empty(spark)).count() == 0
    rows = importance_ranks(documents(spark), empty(spark), share=100, least_words=1).collect()
    assert len(rows) == documents(spark).count()
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 1 + sum(r.n_features > 0 for r in rows)))


@pytest.mark.parametrize("distinct", [1, 7, 10_000])
def test_ranks_are_exact_however_values_are_spread(spark, distinct):
    """Many ties, one value only, nulls, and runs that are sorted already."""
    rows = spark.range(5000, numPartitions=6).select(
        F.when(F.col("id") % 50 != 0, F.col("id") * 7919 % distinct).alias("value"), "id")
    ranked = regular_sample_ranks(rows, [F.col("value")], share=60, segments=9).collect()
    drawn = sorted((r for r in ranked if r.rank), key=lambda r: r.rank)
    assert len(ranked) == 5000 and [r.rank for r in drawn] == list(range(1, 3001))
    low = [-1 if r.value is None else r.value for r in drawn]
    assert low == sorted(-1 if r.value is None else r.value for r in ranked)[:3000]
    assert len({r.id for r in ranked}) == 5000
