"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts says how likely each next byte is.
A byte unseen after a context escapes to the next shorter one, down to equal
odds for all 256 bytes.  The counts are frozen after learning, so a text's
exact code length in each language is a sum of table entries; the language with
the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.common import beside_any_columns
from recordflow.sources.tables import read_table

UNDETERMINED = "und"
#: Bytes put before each text, so that its first letters have a context of their own.
_START = b"\n\n\n"
_SLICE = 1 << 18


@dataclass(frozen=True)
class PpmModel:
    """Code lengths in bits by context node, next symbol and language.

    Every pair of bytes is a node; triples that were frequent are nodes as
    well.  ``symbols`` numbers the bytes seen in learning, with 0 for all others.
    """

    languages: list[str]
    symbols: np.ndarray
    deeper: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits of each text in each language; text i begins at ``starts[i]`` with ``_START``."""
        total = np.zeros((len(starts), len(self.languages)))
        size = int(self.symbols.max()) + 1
        firsts = starts + len(_START)
        for at in range(len(_START), len(data), _SLICE):
            s = self.symbols[data[at - 3:at + _SLICE]]
            pair = s[1:-2] * size + s[2:-1]
            longer = self.deeper[s[:-3] * (size * size) + pair]
            cost = self.bits[np.where(longer >= 0, longer, pair) * size + s[3:]]
            # Texts that reach into this slice, and where they begin and end in it.
            low = max(0, int(np.searchsorted(starts, at, "right")) - 1)
            high = int(np.searchsorted(firsts, at + len(cost), "left"))
            if high <= low:
                continue
            run = np.zeros((len(cost) + 1, cost.shape[1]))
            np.cumsum(cost, axis=0, dtype=np.float64, out=run[1:])
            ends = np.append(starts[1:], len(data))[low:high]
            total[low:high] += (run[np.clip(ends - at, 0, len(cost))]
                                - run[np.clip(firsts[low:high] - at, 0, len(cost))])
        return total


def fit(grams: np.ndarray, langs: np.ndarray, counts: np.ndarray, nodes: int = 1 << 13) -> PpmModel:
    """A model from counted 4-byte grams (three bytes of context, then the byte).

    The ``nodes`` most frequent triples become contexts of their own.  An escape
    is as likely as the number of different bytes seen after the context, and
    its mass goes to the unseen bytes only, so all odds after a context add up
    to 1.
    """
    languages = sorted(set(langs.tolist()))
    parts = np.stack([(grams >> shift) & 255 for shift in (24, 16, 8, 0)])
    seen = np.unique(np.concatenate([parts.ravel(), np.frombuffer(_START, np.uint8)]))
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    c3, c2, c1, sym = symbols[parts]
    triple = (c3 * size + c2) * size + c1
    weight = np.bincount(triple, counts, size ** 3)
    kept = np.argsort(-weight, kind="stable")[:min(nodes, int((weight > 0).sum()))]
    deeper = np.full(size ** 3, -1, np.int32)
    deeper[kept] = size * size + np.arange(len(kept))
    bits = np.empty(((size * size + len(kept)) * size, len(languages)), np.float32)

    def level(n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Odds after each context (row), given the counts there and the odds one byte shorter."""
        kinds, total = (n > 0).sum(1, keepdims=True), n.sum(1, keepdims=True)
        unseen = np.where(n > 0, 0, shorter)
        rest = unseen.sum(1, keepdims=True)
        escape = np.where(rest > 0, kinds, 0)
        after = np.maximum(total + escape, 1)
        spread = np.divide(escape, after * rest, out=np.zeros_like(rest), where=rest > 0)
        return np.where(total > 0, n / after + unseen * spread, shorter)

    for i, language in enumerate(languages):
        own = langs == language
        n = counts[own].astype(np.float64)
        uniform = np.full((1, size), 1 / 256)
        uniform[0, 0] = (256 - len(seen)) / 256 or 1 / 256
        flat = level(np.bincount(sym[own], n, size)[None], uniform)
        one = level(np.bincount(c1[own] * size + sym[own], n, size ** 2).reshape(-1, size), flat)
        two = level(np.bincount((c2[own] * size + c1[own]) * size + sym[own], n,
                                size ** 3).reshape(-1, size), np.tile(one, (size, 1)))
        at = deeper[triple[own]]
        inner = at >= 0
        three = level(np.bincount((at[inner] - size * size) * size + sym[own][inner], n[inner],
                                  len(kept) * size).reshape(-1, size), two[kept % (size * size)])
        odds = np.concatenate([two, three])
        odds[:, 0] /= max(1, 256 - len(seen))
        bits[:, i] = -np.log2(odds).ravel()
    return PpmModel(languages, symbols, deeper, bits)


def _folded(text: Column) -> Column:
    return F.concat(F.lit(_START.decode()), F.lower(text)).cast("binary")


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang",
          sample_bytes: int = 8 << 20, nodes: int = 1 << 13) -> PpmModel:
    """Learn from rows with a text and a language.

    ``sample_bytes`` bounds what is learned from: whole texts, drawn by hash, of
    about this many bytes together, with equal shares for all languages.  Grams
    are counted by Spark; only the counts reach the driver.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r.lang: r.size for r in rows.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("size")).collect()}
    if not sizes:
        return PpmModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0)))
    shares = {k: min(1.0, sample_bytes / len(sizes) / max(n, 1)) for k, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * float(1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_value, data in zip(*(c.to_pylist() for c in batch.columns)):
                for at in range(0, len(data) - 3, _SLICE):
                    b = np.frombuffer(data[at:at + _SLICE + 3], np.uint8).astype(np.int64)
                    gram = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
                    values, n = np.unique(gram, return_counts=True)
                    yield pa.record_batch([pa.array([lang_value] * len(values)), pa.array(values),
                                           pa.array(n)], ["lang", "gram", "n"])

    counted = (sample.select("lang", _folded(F.col("text")).alias("text"))
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    counted = counted.sort_values(["lang", "gram"])
    if counted.empty:
        return PpmModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0)))
    return fit(counted["gram"].to_numpy(), counted["lang"].to_numpy(), counted["n"].to_numpy(),
               nodes)


@beside_any_columns
def identify(docs: DataFrame, model: PpmModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the odds of the language among all learned ones, given equal
    odds beforehand.  Null texts and texts without any letter are ``und`` with
    score 0, as is every text if nothing was learned.  Ties go to the language
    first in the alphabet.  Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "score", "bits_per_byte")
    kept = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ppm = shared.value
        names = np.array([*ppm.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts, known = batch.column(len(batch.columns) - 1), None
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[
                texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            known = np.diff(offsets) > 0
            best, score, rate = (np.full(len(texts), x) for x in (len(names) - 1, 0.0, 0.0))
            if known.any() and ppm.languages:
                starts = (offsets[:-1] - offsets[0])[known]
                length = ppm.code_lengths(data, starts)
                best[known] = length.argmin(1)
                least = length.min(1)
                score[known] = 1 / np.exp2(np.maximum(least[:, None] - length, -1000)).sum(1)
                rate[known] = least / np.maximum(np.diff(offsets)[known] - len(_START), 1)
            yield pa.record_batch([*batch.columns[:-1], pa.array(names[best], pa.string()),
                                   pa.array(score), pa.array(rate)],
                                  [*batch.schema.names[:-1], *added])

    letters = F.when(F.col(text).rlike(r"\p{L}"), _folded(F.col(text)))
    fields = [*kept.schema.fields, T.StructField(added[0], T.StringType()),
              *(T.StructField(c, T.DoubleType()) for c in added[1:])]
    return kept.withColumn("_folded_text", F.coalesce(letters, F.lit(b""))).mapInArrow(
        run, T.StructType(fields))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = learn(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte")
