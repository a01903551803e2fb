"""Shards are as even as consecutive groups allow; equal texts stay together."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import lru_cache

import pytest

from recordflow.llm.sharding import assign_shards, cut, document_shards, smallest_capacity
from tests.llm.rows import PLAIN, clashing, documents, empty


def plain_capacity(sizes: list[int], shards: int) -> int:
    @lru_cache(None)
    def best(first: int, left: int) -> int:
        if left == 1:
            return sum(sizes[first:])
        return min(max(sum(sizes[first:i]), best(i, left - 1)) for i in range(first, len(sizes) + 1))
    return best(0, shards)


def test_smallest_capacity_and_cut():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 5, 9, 40]) for _ in range(rng.randrange(1, 14))]
        shards = rng.randrange(1, 6)
        assert smallest_capacity(sizes, shards) == plain_capacity(sizes, shards)
        of = cut(sizes, shards)
        assert len(of) == len(sizes) and set(of) <= set(range(shards))
        totals = [sum(s for s, x in zip(sizes, of) if x == shard) for shard in range(shards)]
        assert max(totals) <= max(plain_capacity(sizes, shards), max(sizes))


def check(rows, shards, near):
    slots, sizes, of = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        of[r.text_crc32 if "text_crc32" in r else r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of.values()) and set(slots) <= set(range(shards))
    if near:
        mean = sum(sizes.values()) / shards
        assert len(sizes) == shards and max(sizes.values()) < 1.25 * mean and min(sizes.values()) > 0.6 * mean


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_document(spark, request, folder):
    rows = document_shards(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == 1000
    check(rows, 40, near=True)


def test_hot_group_and_odd_rows(spark):
    docs = clashing(documents(spark, [(100 + i, PLAIN, "en", "a", 1) for i in range(300)]), "lanes", "n")
    found = assign_shards(docs, 5)
    rows = found.collect()
    assert len(rows) == docs.count() and set(found.columns) == {*docs.columns, "size", "shard", "slot"}
    check(rows, 5, near=False)
    assert assign_shards(empty(spark), 5).count() == 0
