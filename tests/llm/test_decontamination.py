"""Words hit and items found equal those of a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from recordflow.llm.decontamination import contaminated_documents, find_benchmark
from recordflow.sources.tables import read_table
from tests.llm.rows import PLAIN, clashing, documents, empty


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, length=10):
    found: dict[tuple, set] = {}
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - length + 1)) if w and item is not None else ():
            found.setdefault(tuple(w[i:i + length]), set()).add(item)
    sizes, out = {len(k) for k in found}, []
    for text in texts:
        w, hit, ids = plain_words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if own := found.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    ids |= own
        out.append((len(w), len(hit), sorted(ids)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_document(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = read_table(spark, path, "documents").select("doc_id", "text").collect()
    items = [(r.item_id, r.text) for r in read_table(spark, path, "benchmark").collect()]
    expected = sorted(
        (d.doc_id, n, hit, len(ids), hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
         hit > 0) for d, (n, hit, ids) in zip(docs, plain_search([d.text for d in docs], items)))
    got = sorted(map(tuple, contaminated_documents(spark, path).collect()))
    assert got == expected and any(r[-1] for r in got)


@pytest.mark.parametrize("block", [1 << 18, 40])
def test_short_items_and_several_passes(spark, block):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "bb", "ccc", "é", "x1", "Zürich", "longerword"])
    texts = [" ".join(word() for _ in range(rng.randrange(0, 90))) for _ in range(60)]
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 2, 3, 5, 12])))) for i in range(12, 30)]
    items += [(1, PLAIN), (1, "one"), (2, None), (3, "..."), (None, "lazy dog"), (4, "Fox, JUMPS!")]
    docs = clashing(documents(spark, [(100 + i, t, "en", "a", 0) for i, t in enumerate(texts)]),
                    "hits", "_row")
    found = find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"),
                           length=4, block=block).collect()
    expected = plain_search([r.text for r in found], items, length=4)
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == expected
    assert len(found) == docs.count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in find_benchmark(documents(spark), none).collect()} == {0}
    assert find_benchmark(empty(spark), none).count() == 0
