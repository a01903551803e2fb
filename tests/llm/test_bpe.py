import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm.bpe import (ByteLevelBpe, decode_ids, encode_texts, sufficient_lookahead)
from tests.llm.rows import clashing, documents, empty


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def own(file):
    with open(file, encoding="utf-8") as f:
        return ByteLevelBpe(f.read())


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


def library_ids(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_lookahead_follows_the_longest_chain_of_merges():
    assert sufficient_lookahead([]) == 0
    assert sufficient_lookahead([("a", "b")]) == 1
    # Whether a takes b depends on whether b is taken by c, and that on c and d.
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3


def test_random_texts_are_encoded_as_by_the_library(own, library):
    draw = random.Random(5)
    parts = ["es", "h", "k", " N", "ov", "ORE", " I", "T", "a", "-", "=", "'s", " ", "\n", "\t", "é",
             "中文", "\U0001F600", "<|endoftext|>", "<|endof", "1", "՘", "\x1c", "\x85", "　"]
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randrange(60)))
        assert own.encode(text).tolist() == library_ids(library, text), repr(text)


@pytest.mark.parametrize("letters", ["a", "=", "é", "ab", "abcdefghijklmnopqrstuvwxyz"])
def test_words_far_longer_than_the_window(own, library, letters):
    draw = random.Random(letters)
    word = "".join(draw.choices(letters, k=20_000))
    assert own.encode(word).tolist() == library_ids(library, word)


def test_any_ids_are_decoded_as_by_the_library(own, library):
    draw = random.Random(6)
    for _ in range(500):
        ids = draw.choices(range(50257), k=draw.randrange(40))
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_characters_may_span_blocks_of_ids(own, monkeypatch):
    monkeypatch.setattr("recordflow.llm.bpe._IDS_AT_ONCE", 1)
    text = "\U0001F9FF 中文 Ωμέγα"
    assert own.decode(own.encode(text)) == text


def test_full_memory_changes_nothing(file, library, monkeypatch):
    monkeypatch.setattr("recordflow.llm.bpe.REMEMBERED", 2)
    with open(file, encoding="utf-8") as f:
        own = ByteLevelBpe(f.read())
    text = "one two three two one, four"
    assert own.encode(text).tolist() == library_ids(library, text) and len(own) == 2


def test_other_definitions_are_refused(file):
    with open(file.replace("byte_bpe_50k", "word_bpe_49k"), encoding="utf-8") as f:
        with pytest.raises(ValueError, match="byte-level"):
            ByteLevelBpe(f.read())


def test_odd_rows_round_trip(spark, file, library):
    docs = clashing(documents(spark), "ids", "key")
    rows = decode_ids(encode_texts(docs, file), file).collect()
    want = sorted((str(r.doc_id), r.text or "") for r in docs.collect())
    assert sorted((str(r.key), r.text) for r in rows) == want
    assert all(r.ids == library_ids(library, r.text) for r in rows)
    assert decode_ids(encode_texts(empty(spark), file), file).count() == 0
