"""Fingerprints, links and groups equal those of a plain loop over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from recordflow.llm.components import connected
from recordflow.llm.simhash import (candidates, drop_near_duplicates, links, near_duplicates,
                                    simhash_components)
from recordflow.sources.tables import read_table
from tests.llm.rows import PLAIN, clashing, documents, empty


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes: list[int], pairs: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_document(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = read_table(spark, path, "documents").select("doc_id", "text").collect()
    marks = [plain_fingerprint(r.text) for r in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    root = plain_roots(list(range(len(rows))), pairs)
    smallest: dict[int, int] = {}
    for i, r in enumerate(rows):
        smallest[root[i]] = min(smallest.get(root[i], r.doc_id), r.doc_id)
    expected = sorted((r.doc_id, f"{marks[i]:016x}", smallest[root[i]]) for i, r in enumerate(rows))
    assert sorted(map(tuple, simhash_components(spark, path).collect())) == expected


def test_links_lose_no_pair(spark):
    rng = random.Random(5)
    marks = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        marks |= {base, *(base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 2, 3))}
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    found = links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), 2).collect()
    expected = {(min(a, b), max(a, b)) for a in signed for b in signed
                if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_the_count_of_shared_lists_rejects_pairs(spark):
    """Of pairs with five, six and seven equal bytes, the first shares one list only and goes."""
    base = 0x0102030405060708
    marks = {n: base ^ sum(0xFF << 8 * p for p in range(8 - n)) for n in (5, 6, 7)}
    for equal, lists in ((5, None), (6, 6), (7, 21)):
        rows = [((m - (1 << 64)) if m >> 63 else m,) for m in (base, marks[equal])]
        found = candidates(spark.createDataFrame(rows, "fingerprint long"), 2).collect()
        assert [r.lists for r in found] == ([lists] if lists else [])
        assert links(spark.createDataFrame(rows, "fingerprint long"), 2).count() == 0
    assert links(spark.createDataFrame([(base,), (base ^ 0x81,)], "fingerprint long"), 7).count() == 1


def test_the_index_is_never_broadcast(spark):
    """Few fingerprints look small to the planner, though the index holds 56 rows of each."""
    plan = candidates(spark.range(9).withColumnRenamed("id", "fingerprint"))._jdf.queryExecution()
    assert "BroadcastExchange" not in plan.executedPlan().toString()


def test_tables_of_all_documents_are_never_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text number {i // 2}") for i in range(20)], "doc_id long, text string")
    for found in (near_duplicates(docs), drop_near_duplicates(docs)):
        assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(-5, -9), (-9, 159)]
    random.Random(1).shuffle(pairs)
    edges = spark.createDataFrame(pairs, "a long, b long")
    nodes = sorted({x for p in pairs for x in p})
    assert {r.node: r.root for r in connected(edges).collect()} == plain_roots(nodes, pairs)
    assert connected(edges.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = clashing(documents(spark, [(9, PLAIN + " ", "en", "a", 1)]), "component", "fingerprint")
    found = near_duplicates(docs)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == found.select("root").distinct().count()
    by_key = [r.doc_id for r in kept.select("doc_id").collect()]
    assert by_key.count(1) == 1 and 2 not in by_key and 9 not in by_key
    assert 3 in by_key and 4 not in by_key and 5 not in by_key
    assert by_key.count(None) == 1 and by_key.count(7) == 2
    assert drop_near_duplicates(empty(spark)).count() == 0
