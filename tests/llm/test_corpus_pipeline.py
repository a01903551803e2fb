"""Each stage acts on what the one before kept, and clean documents come through."""

from __future__ import annotations

import corpus_pipeline
from recordflow.sources.tables import read_table
from tests.llm.rows import documents, empty


def test_stages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0.7 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[3]


def test_odd_and_empty_tables(spark, sf0001):
    for table in (documents(spark), empty(spark)):
        docs = table
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf0001)
        assert {"doc_id", "text", "shard", "slot"} <= set(docs.columns)
        docs.collect()


def test_whole_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).filter("shard IS NULL OR slot IS NULL").count() == 0
