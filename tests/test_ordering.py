"""Bucket-split running operators equal plain per-key scans, across many buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators import ordering, query
from recordflow.operators.ordering import last_before, min_after, running_count, seq_bucket


def _rows(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.6 else rng.randint(0, 1000)
        rows.append((seq, key, value, rng.random() < 0.3))
    return rows


def _by_key(rows):
    keyed = {}
    for r in sorted(rows):
        keyed.setdefault(r[1], []).append(r)
    return keyed


def test_running_count_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, v long, f boolean")
    got = {r.seq: r.n for r in running_count(df, ["k"], [F.col("seq")], F.col("f"),
                                             seq_bucket("seq", 7), "n").collect()}
    want = {}
    for group in _by_key(rows).values():
        count = 0
        for seq, _, _, flag in group:
            want[seq] = count
            count += flag
    assert got == want


def test_last_before_and_min_after_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, v long, f boolean")
    last = {r.seq: r.last for r in last_before(df, ["k"], "seq", F.col("v"),
                                               seq_bucket("seq", 7), "last").collect()}
    low = {r.seq: r.low for r in min_after(df, ["k"], "seq", F.col("v"),
                                           seq_bucket("seq", 7), "low").collect()}
    want_last, want_low = {}, {}
    for group in _by_key(rows).values():
        seen = None
        for seq, _, v, _ in group:
            want_last[seq] = seen
            seen = v if v is not None else seen
        for i, (seq, _, _, _) in enumerate(group):
            later = [r[2] for r in group[i + 1:] if r[2] is not None]
            want_low[seq] = min(later) if later else None
    assert last == want_last
    assert low == want_low


@pytest.mark.parametrize("head_rows", [0, 1000])
def test_deep_pages_equal_shallow_ones(spark, monkeypatch, head_rows):
    monkeypatch.setattr(query, "HEAD_ROWS", head_rows)
    df = spark.range(1, 201).withColumnRenamed("id", "_id").repartition(5)
    order = [F.col("_id").desc()]
    first = query.first_rows(df, 3, order).collect()
    assert sorted(map(tuple, first)) == [(198, 3), (199, 2), (200, 1)]
    paged = query.page(df, 120, 2, order).collect()
    assert sorted(map(tuple, paged)) == [(79, 122), (80, 121)]
    assert sorted(r[0] for r in query.skip_rows(df, 195, order).collect()) == [1, 2, 3, 4, 5]


def test_chained_steps_with_one_place_shuffle_less(spark):
    rows = spark.range(300).selectExpr("IF(id % 7 = 0, NULL, id % 7) AS k", "id AS seq")
    bucket, odd = ordering.seq_bucket("seq", 50), F.col("seq") % 2 == 1

    def chain(df):
        last = ordering.last_before(df, ["k"], "seq", F.when(odd, F.col("seq")), bucket, "last")
        return ordering.running_count(last, ["k"], [F.col("seq")], odd, bucket, "n").select("k", "seq", "last", "n")

    apart, together = chain(rows), chain(ordering.with_place(rows, ["k"], bucket))
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                for df in (apart, together)]
    assert shuffles[1] < shuffles[0]
    assert {tuple(r) for r in together.collect()} == {tuple(r) for r in apart.collect()}
