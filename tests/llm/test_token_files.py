"""Ids read back equal those of the library; ranges of keys are read on their own."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm.token_files import document_tokens, read_tokens, write_tokens
from recordflow.sources.tables import read_table
from tests.llm.rows import documents, empty

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_document(spark, request, folder):
    path = request.getfixturevalue(folder)
    encoder, start, expected = Tokenizer.from_file(FILE), 0, []
    for r in sorted(read_table(spark, path, "documents").collect(), key=lambda r: r.doc_id):
        ids = np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, document_tokens(spark, path).collect())) == expected


def test_odd_texts_and_ranges(spark):
    texts = ["a\x1cb  c", " lead", "trail  ", "tab\t\t x\n\n y", "it's <|endoftext|> now", "a  b　c",
             "\n\n", "don't  stop\r\n  now", "x\x85 y", "1234 5,6"]
    docs = documents(spark, [(50 + i, t, None, None, None) for i, t in enumerate(texts)])
    path = write_tokens(docs, FILE, end_id=2)
    encoder = Tokenizer.from_file(FILE)
    rows = read_tokens(spark, path).orderBy("start").collect()
    assert sorted(tuple(r["ids"]) for r in rows) == sorted(
        (*encoder.encode(r.text or "", add_special_tokens=False).ids, 2) for r in docs.collect())
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.key for r in rows] == sorted((r.key for r in rows), key=lambda k: (k is not None, k or 0))
    part = read_tokens(spark, path, F.col("key") >= 55)
    assert part.count() == 5 and {tuple(r) for r in map(lambda r: (r.key, r.start), part.collect())} <= {
        (r.key, r.start) for r in rows}
    counts = part.select("key", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(key,55)" in counts and "ids:" not in counts
    assert read_tokens(spark, write_tokens(empty(spark), FILE, end_id=2)).count() == 0
