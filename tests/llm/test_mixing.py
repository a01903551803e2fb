"""Targets follow the weights and the cap; draws land near them and agree between runs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from recordflow.llm.mixing import mix, mixed_documents, plan_mix, source_targets
from recordflow.sources.tables import read_table
from tests.llm.rows import documents, empty


def shares(sizes: list[int], weights=(1, 2, 3), most=3) -> list[float]:
    """Share out all words again and again until no target is above its cap."""
    total, capped = sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(most * sizes[i] for i in capped)
        by_weight = sum(weights[i % len(weights)] for i in free)
        out = [most * s if i in capped else left * weights[i % len(weights)] / by_weight
               for i, s in enumerate(sizes)]
        above = {i for i in free if out[i] > most * sizes[i]}
        if not above:
            return out
        capped |= above


@pytest.mark.parametrize("sizes", [[10, 20, 30], [1, 1, 1, 1000, 5], [0, 7, 0], [5], [100, 1, 2, 3, 4, 5, 6]])
def test_targets(spark, sizes):
    totals = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)],
                                   "source string, source_size long")
    got = source_targets(totals, (1, 2, 3), 1.0, 3).orderBy("source").collect()
    assert [r.target for r in got] == pytest.approx(shares(sizes))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_document(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = mixed_documents(spark, path).collect()
    texts = read_table(spark, path, "documents").select("doc_id", "text", "source").collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in texts]
    assert sorted((r.doc_id, r.size) for r in got) == sorted(
        (r.doc_id, n) for r, n in zip(texts, size))
    sources = sorted({r.source for r in texts}, key=lambda s: (s is None, s or ""))
    totals = [sum(n for r, n in zip(texts, size) if r.source == s) for s in sources]
    for source, total, target in zip(sources, totals, shares(totals)):
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {total}
        assert own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.1)
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)
    again = mixed_documents(spark, path).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)


def test_mix_repeats_whole_rows(spark):
    docs = documents(spark).withColumn("copies", F.lit("kept"))
    planned = {(r.doc_id, r.text): r["_mix_copies"] for r in plan_mix(docs).collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    counts = {(r.doc_id, r.text): r["count"] for r in mixed.groupBy("doc_id", "text").count().collect()}
    rows = {(r.doc_id, r.text): r["count"] for r in docs.groupBy("doc_id", "text").count().collect()}
    assert counts == {k: n * rows[k] for k, n in planned.items() if n}
    assert mix(empty(spark)).count() == 0
