"""Neighbours and scores equal those of all products, ties included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import inner_products
from recordflow.llm.inner_products import nearest_embeddings, quantized, top_products
from recordflow.sources.tables import read_table


def plain_top(vectors: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i)
                        for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_fiftieth(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = read_table(spark, path, "embeddings").select("vec_id", "embedding").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    expected = plain_top(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert sorted(map(tuple, nearest_embeddings(spark, path).collect())) == expected


@pytest.mark.parametrize("scale", [3, 1 << 27])
def test_ties_lengths_and_small_blocks(spark, scale):
    rng = np.random.default_rng(2)
    rows = {i: (rng.integers(-3, 4, 6) * scale * (1 + i % 3)).tolist() for i in range(900)}
    rows |= {900 + i: rows[7] for i in range(50)}
    rows[3] = rows[3][:2]
    table = spark.createDataFrame([*rows.items(), (None, [1]), (5000, None)],
                                  "vec_id long, vector array<long>")
    got = top_products(table, F.col("vec_id") % 20 == 0, k=4, query_block=16, slice_rows=200)
    full = {i: v + [0] * (6 - len(v)) for i, v in rows.items()}
    assert sorted(map(tuple, got.collect())) == plain_top(full, [i for i in full if i % 20 == 0], 4)


def test_few_or_no_rows(spark):
    schema = "vec_id long, vector array<long>"
    every = F.lit(True)
    assert top_products(spark.createDataFrame([], schema), every).count() == 0
    assert top_products(spark.createDataFrame([(1, [1, 2])], schema), every).count() == 0
    empty = spark.createDataFrame([(1, []), (2, [])], schema)
    assert sorted(map(tuple, top_products(empty, every).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]


def test_quantizing(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([math.nan],), ([math.inf],), (None,), ([8e6],), ([],)]
    got = spark.createDataFrame(rows, "v array<double>").select(quantized(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, [2_048_000_000], []]
    for large in (9e6, 1e30):
        with pytest.raises(Exception, match="too long"):
            spark.createDataFrame([([large],)], "v array<double>").select(quantized(F.col("v"))).collect()


def test_no_row_is_a_query(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert top_products(rows, F.lit(False)).count() == 0


def test_queries_skip_slices_of_short_vectors(spark, monkeypatch):
    """A few long vectors hold every best score, so nearly all slices are never offered."""
    rng, offered = np.random.default_rng(4), []
    rows = {i: (rng.integers(-99, 100, 8) * (1000 if i % 40 == 0 else 1)).tolist() for i in range(2000)}
    meet = inner_products._meet

    def counted(asked, slices, *rest):
        offered.append(slices.count())
        return meet(asked, slices, *rest)

    monkeypatch.setattr(inner_products, "_meet", counted)
    table = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    got = top_products(table, F.col("vec_id") % 50 == 1, k=3, query_block=10, slice_rows=50)
    assert sorted(map(tuple, got.collect())) == plain_top(rows, [i for i in rows if i % 50 == 1], 3)
    assert sum(offered) < 4 * len(rows) / 10
