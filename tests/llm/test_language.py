"""Held-out accuracy, exact code lengths, and texts without letters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm.language import _START, document_languages, fit, identify, learn
from recordflow.sources.tables import read_table
from tests.llm.rows import clashing, documents, empty


def test_held_out_accuracy(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = document_languages(spark, sf001)
    rows = found.join(truth, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def grams(text: bytes) -> list[int]:
    return [int.from_bytes(text[i:i + 4], "big") for i in range(len(text) - 3)]


def test_code_lengths_are_exact():
    texts = {"x": b"abracadabra abracadabra", "y": b"banana bandana banal"}
    rows = [(lang, g) for lang, t in texts.items() for g in grams(_START + t)]
    model = fit(np.array([g for _, g in rows]), np.array([lang for lang, _ in rows]),
                np.ones(len(rows), np.int64), nodes=9)
    odds = np.exp2(-model.bits.astype(float)).reshape(-1, int(model.symbols.max()) + 1, 2)
    others = 256 - int((model.symbols > 0).sum())
    assert np.allclose(odds[:, 1:].sum(1) + others * odds[:, 0], 1, atol=1e-4)
    # Texts coded together cost what they cost alone, also across slices.
    many = [b"banana", b"", b"abra" * 400_000, b"dana"]
    data = np.frombuffer(b"".join(_START + t for t in many), np.uint8)
    starts = np.cumsum([0, *(len(t) + 3 for t in many[:-1])])
    alone = [model.code_lengths(np.frombuffer(_START + t, np.uint8), np.array([0]))[0] for t in many]
    assert np.allclose(model.code_lengths(data, starts), alone, rtol=1e-6)
    assert alone[0].argmin() == 1 and alone[2].argmin() == 0


def test_odd_rows(spark):
    docs = clashing(documents(spark), "score", "size")
    found = identify(docs, learn(docs))
    assert found.count() == docs.count()
    assert set(found.columns) == {*docs.columns, "lang_pred", "bits_per_byte"}
    blank = found.filter("text IS NULL OR NOT text RLIKE '[\\\\p{L}]'")
    assert {(r.lang_pred, r.score) for r in blank.collect()} == {("und", 0.0)}
    assert found.filter("lang_pred = 'und'").count() == blank.count() == 4
    assert identify(docs, learn(empty(spark))).filter("lang_pred = 'und'").count() == docs.count()
    assert identify(empty(spark), learn(docs)).count() == 0


def test_sample_bound_holds_for_each_language(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = learn(docs, sample_bytes=200_000)
    rows = identify(docs.filter("lang IS NOT NULL"), model)
    assert rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
