"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Texts become sequences of words, each between single spaces.  The patterns are
windows of consecutive benchmark words.  A table of shifts by 8-byte block says
how far the search may jump; where it may not, the block's hash bucket selects
patterns by their first and last bytes, and comparing the text decides.
Many stretches of text are searched side by side, one jump at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import beside_any_columns, stored
from recordflow.sources.tables import read_table

_WORD = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Lower-cases A-Z and turns every byte that is not part of a word into a space.
_TO_WORDS = bytes(b if b in _WORD else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
_SPACE, _BREAK = 0x20, b"\n"
_TABLE_BITS = 20
_LANES = 4096
_BATCH_BYTES = 4 << 20
ADDED = ("n_words", "n_hit", "items")


def words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of digits, a-z and non-ASCII characters; null has none."""
    return (text or b"").translate(_TO_WORDS).split()


def windows(text: bytes | None, length: int) -> list[bytes]:
    """All runs of ``length`` words, spaces around; a shorter text is one window."""
    w = words(text)
    return [b" " + b" ".join(w[i:i + length]) + b" " for i in range(max(1, len(w) - length + 1))
            ] if w else []


def _blocks(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` (1, 2, 4 or 8) bytes from each position, as integers."""
    return np.ndarray((len(data) - width + 1,), f"<u{width}", data, strides=(1,))


def _slots(blocks: np.ndarray) -> np.ndarray:
    mixed = blocks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


@dataclass
class Searcher:
    """Wu-Manber tables for patterns whose shortest has ``least`` bytes."""

    patterns: list[bytes]
    least: int = field(init=False)

    def __post_init__(self) -> None:
        self.least = min(map(len, self.patterns))
        self.width = next(w for w in (8, 4, 2, 1) if w <= max(1, self.least // 2))
        last = self.least - self.width
        heads = np.frombuffer(b"".join(p[:self.least] for p in self.patterns), np.uint8)
        at = np.arange(len(self.patterns)) * self.least
        blocks = _blocks(heads, self.width)
        self.shift = np.full(1 << _TABLE_BITS, last + 1, np.int64)
        for i in range(last + 1):
            np.minimum.at(self.shift, _slots(blocks[at + i]), last - i)
        self.buckets: dict[tuple[int, int], list[int]] = {}
        for i, (first, end) in enumerate(zip(blocks[at].tolist(), blocks[at + last].tolist())):
            self.buckets.setdefault((first, end), []).append(i)
        self.ends = np.unique(blocks[at + last])
        self.starts = np.unique(blocks[at])

    def find(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """(position, pattern number) of every occurrence in ``data``."""
        last = self.least - self.width
        if len(data) < self.least:
            return
        blocks = _blocks(data, self.width)
        lane = max(last + 1, -(-len(blocks) // _LANES))
        at = np.arange(last, len(blocks), lane)
        stop = np.minimum(at + lane, len(blocks))
        raw = None
        while len(at):
            step = self.shift[_slots(blocks[at])]
            ends = at[step == 0]
            ends = ends[_among(blocks[ends], self.ends)]
            ends = ends[_among(blocks[ends - last], self.starts)]
            if len(ends):
                raw = raw or data.tobytes()
                for end, pair in zip(ends.tolist(), zip(blocks[ends - last].tolist(),
                                                        blocks[ends].tolist())):
                    for i in self.buckets.get(pair, ()):
                        if raw.startswith(self.patterns[i], end - last):
                            yield end - last, i
            at = at + np.maximum(step, 1)
            live = at < stop
            at, stop = at[live], stop[live]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _tidy(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, single spaces around each word; and where each text begins."""
    joined = b"".join(b"\n " + (t or b"").translate(_TO_WORDS) + b" " for t in texts) + _BREAK
    data = np.frombuffer(joined, np.uint8)
    space = data == _SPACE
    data = data[~(space & np.append(False, space[:-1]))]
    return data, np.flatnonzero(data == _BREAK[0])


def scan(texts: list[bytes | None], searchers: list[Searcher], owners: list[list[list[int]]]
         ) -> tuple[np.ndarray, list[np.ndarray], list[set[int]]]:
    """Per text: its number of words, which of them lie in an occurrence, and the items found."""
    data, breaks = _tidy(texts)
    # A word begins where a space is followed by neither a space nor the end of the text.
    begins = np.append((data[:-1] == _SPACE) & (data[1:] != _BREAK[0]), False)
    number = np.cumsum(begins)
    change = np.zeros(number[-1] + 2, np.int64)
    items: list[set[int]] = [set() for _ in texts]
    for searcher, owner in zip(searchers, owners):
        for at, i in searcher.find(data):
            end = at + len(searcher.patterns[i]) - 1
            change[number[at]] += 1
            change[number[end - 1] + 1] -= 1
            items[int(np.searchsorted(breaks, at)) - 1].update(owner[i])
    upto = number[breaks]
    return np.diff(upto), np.split(np.cumsum(change)[1:-1] > 0, upto[1:-1]), items


def benchmark_windows(benchmark: DataFrame, length: int = 10, item: str = "item_id",
                      text: str = "text") -> DataFrame:
    """(window, items): each distinct window with the ids of the items that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, w) for i, t in zip(*(c.to_pylist() for c in batch.columns))
                    for w in set(windows(t, length))]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                                   pa.array([r[1] for r in rows], pa.binary())], ["item", "window"])

    return (benchmark.filter(F.col(item).isNotNull())
            .select(F.col(item).cast("long"), F.col(text).cast("binary"))
            .mapInArrow(run, "item long, window binary")
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _search(docs: DataFrame, patterns: list[tuple[bytes, list[int]]], text: str) -> DataFrame:
    """One pass over the documents; adds to what earlier passes have found."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Short patterns limit how far a search may jump, so they are searched apart.
        groups = [[p for p in shared.value if low <= len(p[0]) < high]
                  for low, high in ((0, 8), (8, 32), (32, 1 << 62))]
        groups = [g for g in groups if g]
        searchers = [Searcher([p for p, _ in g]) for g in groups]
        owners = [[items for _, items in g] for g in groups]
        for batch in batches:
            texts = batch.column(len(batch.columns) - 1)
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
            steps = np.arange(_BATCH_BYTES, size[-1] if len(size) else 0, _BATCH_BYTES)
            cuts = np.unique([0, *np.searchsorted(size, steps), len(texts)])
            for low, high in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(low, high - low)
                n_words, hits, found = scan(texts[low:high].to_pylist(), searchers, owners)
                items, before = (part.column(part.schema.get_field_index(c)).to_pylist()
                                 for c in ("items", "_hit_words"))
                hits = [h if b is None else
                        h | np.unpackbits(np.frombuffer(b, np.uint8), count=len(h)).astype(bool)
                        for h, b in zip(hits, before)]
                yield pa.record_batch(
                    [*part.columns[:-5], pa.array(n_words, pa.int64()),
                     pa.array([int(h.sum()) for h in hits], pa.int64()),
                     pa.array([sorted({*a, *b}) for a, b in zip(items, found)],
                              pa.list_(pa.int64())),
                     pa.array([np.packbits(h).tobytes() if h.any() else None for h in hits],
                              pa.binary())], part.schema.names[:-1])

    return docs.withColumn("_words_of", F.col(text).cast("binary")).mapInArrow(run, docs.schema)


@beside_any_columns
def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text",
                   block: int = 1 << 18) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items`` (sorted ids of the items found).

    A word is hit if it lies inside any occurrence of a window.  Null texts
    have no words.  Benchmark rows without id or words match nothing; rows that
    repeat an id add their windows to it.  Columns named like the added ones
    are replaced.  Tasks get about ``block`` windows at a time; for a larger
    benchmark the documents are searched several times, and the result is the same.
    """
    patterns = stored(benchmark_windows(benchmark, length), "benchmark-windows")
    passes = max(1, -(-patterns.count() // block))
    number = F.lit(None).cast("long")
    found = docs.drop(*ADDED).withColumns({
        "n_words": number, "n_hit": number, "items": F.array().cast("array<long>"),
        "_hit_words": F.lit(None).cast("binary")})
    for i in range(passes):
        part = patterns.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == i).collect()
        found = stored(found, "benchmark-pass") if i else found
        found = _search(found, [(bytes(r["window"]), r["items"]) for r in part], text)
    return found.drop("_hit_words")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many words of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
