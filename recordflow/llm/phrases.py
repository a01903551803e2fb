"""Phrase mining: each language's best collocations of two to four words.

A phrase scores by how often it occurs against its two parts, at the cut that
suits it least.  Its first word and its own count bound the score of everything
that begins with it, and its last word that of everything that ends with it.  So
phrases grow best first: a word is added only where the bound reaches the score
that a language's list needs.  If too few of the phrases above that score
survive, the score is lowered and growth goes on.

Words are carried as 64-bit numbers that stand for a word in its language.
Growing passes over the texts drop most occurrences early, by bitmaps of limited
size.  A bitmap may let through a phrase too many, whose count is then exact too,
but never keeps one out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import stored
from recordflow.sources.tables import read_table

LONGEST = 4
#: Texts are worked on in blocks of about this many bytes, cut where a piece ends.
BLOCK_BYTES = 2 << 20
#: Bits of a bitmap: sixteen for each entry, up to 16 MB in all.
MOST_BITS = 1 << 27
#: Lower case for A to Z, one sign between pieces (line feed) and one between words (blank).
_FOLD = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
              for b in range(256))
#: Odd numbers to hash by; the next is tried if two words share a number.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_SCALE = 2_000_000


def _blocks(texts: Iterable[str]) -> Iterator[bytes]:
    """The folded bytes of many texts; a text's end also ends a piece."""
    data, at = "\n".join(texts).encode().translate(_FOLD), 0
    while at < len(data):
        end = data.find(b"\n", at + BLOCK_BYTES) + 1 or len(data)
        yield data[at:end]
        at = end


def _words(block: bytes, lang: str, multiplier: int) -> tuple[np.ndarray, ...]:
    """Number, start, end and piece of each word of a block."""
    data = np.frombuffer(block, np.uint8)
    letter = (data != 10) & (data != 32)
    starts, ends = np.flatnonzero(np.diff(letter, prepend=False, append=False)).reshape(-1, 2).T
    if not len(starts):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), multiplier, np.uint64))
    places = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    ids = np.add.reduceat((data[letter] + np.uint64(1)) * powers[places], first)
    # Mixing in the language tells its words from equal ones of other languages.
    for byte in lang.encode() + b"\xff":
        ids = (ids ^ (ids >> np.uint64(29)) ^ np.uint64(byte)) * np.uint64(multiplier)
    return ids ^ (ids >> np.uint64(32)), starts, ends, np.cumsum(data == 10, dtype=np.int32)[starts]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        langs, texts = batch.column(0), batch.column(1)
        for lang in langs.unique():
            for block in _blocks(t.as_py() for t in texts.filter(pa.compute.equal(langs, lang))):
                yield lang.as_py(), block


def _count_words(docs: DataFrame, multiplier: int) -> DataFrame:
    """(id, lang, word, n, clash) of each language's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _by_language(batches):
            ids, starts, ends, _ = _words(block, lang, multiplier)
            ids, at, n = np.unique(ids, return_index=True, return_counts=True)
            words = [block[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.record_batch([pa.array(ids.view(np.int64)), pa.array([lang] * len(ids), pa.string()),
                                   pa.array(words, pa.string()), pa.array(n)],
                                  ["id", "lang", "word", "n"])

    name = F.struct("lang", "word")
    return docs.mapInArrow(run, "id long, lang string, word string, n long").groupBy("id").agg(
        F.min(name).alias("_least"), F.max(name).alias("_most"), F.sum("n").alias("n")).select(
        "id", "_least.*", "n", (F.col("_least") != F.col("_most")).alias("clash"))


def _joint(ids: list, left, right, xor):
    """One number for several words, from bit operations that Spark and numpy share."""
    turned = [w if i == 0 else xor(left(w, 21 * i), right(w, 64 - 21 * i))
              for i, w in enumerate(ids)]
    return reduce(xor, turned)


def _joint_column(columns: list[str]) -> Column:
    return _joint([F.col(c) for c in columns], F.shiftleft, F.shiftrightunsigned,
                  lambda a, b: a.bitwiseXOR(b))


def _joint_array(ids: list[np.ndarray]) -> np.ndarray:
    return _joint(ids, lambda a, n: a << np.uint64(n), lambda a, n: a >> np.uint64(n),
                  np.bitwise_xor)


def _bitmap(entries: DataFrame, columns: list[str]) -> np.ndarray:
    """A bitmap with the bit of every row's joint number set."""
    bits = min(MOST_BITS, 1 << max(16, (16 * entries.count()).bit_length()))
    slot = _joint_column(columns).bitwiseAND(bits - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    filled = entries.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(bits >> 6, np.uint64)
    bitmap[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bitmap


def _in_bitmap(bitmap: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of ``length`` words may be among a bitmap's entries."""
    joint = _joint_array([ids[i:len(ids) - length + 1 + i] for i in range(length)])
    slot = joint & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def _count_phrases(docs: DataFrame, length: int, multiplier: int, least: int, part: int,
                   frequent: np.ndarray, begins: np.ndarray | None = None,
                   ends: np.ndarray | None = None) -> DataFrame:
    """(w1, w2..., n) of phrases of ``length`` words that occur ``least`` times or more.

    Every ``part`` words in a row must be ``frequent``.  With ``begins`` and ``ends``,
    all words but the last must be among the one or all but the first among the other.
    """
    names = [f"w{i + 1}" for i in range(length)]
    shared = docs.sparkSession.sparkContext.broadcast((frequent, begins, ends))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, begins, ends = shared.value
        for lang, block in _by_language(batches):
            ids, _, _, piece = _words(block, lang, multiplier)
            if (n := len(ids) - length + 1) < 1:
                continue
            keep, known = piece[length - 1:] == piece[:n], _in_bitmap(frequent, ids, part)
            for i in range(length - part + 1):
                keep &= known[i:i + n]
            if begins is not None:
                keep &= (_in_bitmap(begins, ids[:-1], length - 1)
                         | _in_bitmap(ends, ids[1:], length - 1))
            at = np.flatnonzero(keep)
            yield pa.record_batch([pa.array(ids[at + i].view(np.int64)) for i in range(length)], names)

    return docs.mapInArrow(run, ", ".join(f"{w} long" for w in names)).groupBy(*names).agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def _score(n: str, left: str, right: str) -> Column:
    """Exact at any size: the product is a decimal."""
    return F.expr(f"CAST({n} AS DECIMAL(20,0)) * {_SCALE} DIV ({left} + {right})")


def _with_cut(phrases: DataFrame, *parts: tuple[str, str]) -> DataFrame:
    """Adds ``cut`` (score, k, l, r), the lowest-scoring way to part the phrase after k words."""
    return phrases.withColumn("cut", F.array_min(F.array(*[
        F.struct(_score("n", left, right).alias("score"), F.lit(k).alias("k"),
                 F.col(left).alias("l"), F.col(right).alias("r"))
        for k, (left, right) in enumerate(parts, 1)])))


def _renamed(df: DataFrame, **names: str) -> DataFrame:
    return df.select(*[F.col(old).alias(new) for new, old in names.items()])


def _uncovered(phrases: DataFrame, longer: DataFrame, length: int, covered: int) -> DataFrame:
    """Phrases without a phrase one word longer around them that occurs nearly as often."""
    names = [f"w{i + 1}" for i in range(length)]
    around = longer.select(*names, F.col("n").alias("_n")).unionAll(
        longer.select(*[f"w{i + 2}" for i in range(length)], "n"))
    most = around.groupBy(*names).agg(F.max("_n").alias("_most"))
    return phrases.join(most, names, "left").filter(
        F.col("_most").isNull() | (F.col("_most") * 100 < F.col("n") * covered))


def _survivors(docs: DataFrame, pairs: DataFrame, floors: DataFrame, frequent: np.ndarray,
               multiplier: int, least: int, covered: int) -> DataFrame:
    """All surviving phrases that score no less than their language's floor.

    Phrases that reach the floor have parts within its bounds, and so have the
    phrases around them, so whatever decides about them has been counted.
    """
    def within(phrases: DataFrame, end: str) -> DataFrame:
        return phrases.filter(_score("n", end, "n") >= F.col("floor"))

    pairs = pairs.join(floors, "lang")
    two, three = ["w1", "w2"], ["w1", "w2", "w3"]
    triples = _count_phrases(docs, 3, multiplier, least, 2, frequent, _bitmap(within(pairs, "n1"), two),
                             _bitmap(within(pairs, "n2"), two))
    left = _renamed(pairs, w1="w1", w2="w2", n12="n", n1="n1", lang="lang", floor="floor")
    triples = stored(_with_cut(
        triples.join(left, two).join(_renamed(pairs, w2="w1", w3="w2", n23="n", n3="n2"), ["w2", "w3"]),
        ("n1", "n23"), ("n12", "n3")), "triples")
    quads = _count_phrases(docs, 4, multiplier, least, 2, frequent,
                           _bitmap(within(triples, "n1"), three), _bitmap(within(triples, "n3"), three))
    quads = stored(_with_cut(
        quads.join(left, two).join(_renamed(pairs, w3="w1", w4="w2", n34="n", n4="n2"), ["w3", "w4"])
        .join(_renamed(triples, w1="w1", w2="w2", w3="w3", n123="n"), three, "left")
        .join(_renamed(triples, w2="w1", w3="w2", w4="w3", n234="n"), ["w2", "w3", "w4"], "left"),
        ("n1", "n234"), ("n12", "n34"), ("n123", "n4")), "quads")

    def best(phrases: DataFrame, length: int) -> DataFrame:
        return phrases.filter(F.col("cut.score") >= F.col("floor")).select(
            *[f"w{i + 1}" for i in range(length)], "lang", "n", "cut", "floor")

    found = [_uncovered(best(pairs, 2), triples, 2, covered),
             _uncovered(best(triples, 3), quads, 3, covered), best(quads, 4)]
    return reduce(DataFrame.unionAll, [
        f.select("lang", F.array(*[f"w{i + 2}" for i in range(-1, length - 1)]).alias("ids"), "n",
                 "cut", "floor") for length, f in enumerate(found, 2)])


def collocations(docs: DataFrame, limit: int = 2000, least: int = 30, covered: int = 80,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``limit`` best phrases of each language.

    A phrase lies within a piece of text between stops, occurs ``a`` times, ``least``
    or more, and its parts ``l`` and ``r`` times; ``n`` counts the language's words.
    Phrases inside a longer one that has ``covered`` percent of their occurrences are
    dropped.  Ties go to the more frequent, then the smaller phrase.  Null texts are
    empty and a null language is ``und``; repeated rows count each.  Other columns
    don't matter.  Memory grows with the longest piece, not with a text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"),
                       docs[text].alias("text")).filter("text IS NOT NULL")
    for multiplier in _MULTIPLIERS:
        words = stored(_count_words(docs, multiplier), "words")
        if not words.filter("clash").limit(1).count():
            break
    else:
        raise ValueError("two words share a number under every multiplier")
    frequent = words.filter(F.col("n") >= least)
    pairs = _count_phrases(docs, 2, multiplier, least, 1, _bitmap(frequent, ["id"]))
    pairs = stored(_with_cut(
        pairs.join(_renamed(frequent, w1="id", n1="n", lang="lang"), "w1")
        .join(_renamed(frequent, w2="id", n2="n"), "w2"), ("n1", "n2")), "pairs")
    frequent_pairs = _bitmap(pairs, ["w1", "w2"])

    by_score = Window.partitionBy("lang").orderBy(F.col("cut.score").desc())
    open_langs, reach, settled = pairs.select("lang").distinct(), 4 * limit, []
    while True:
        floors = (pairs.join(open_langs, "lang", "left_semi")
                  .withColumn("_place", F.row_number().over(by_score)).filter(F.col("_place") <= reach)
                  .groupBy("lang").agg(F.when(F.count(F.lit(1)) == reach, F.min("cut.score"))
                                       .otherwise(F.lit(0)).alias("floor")))
        found = stored(_survivors(docs, pairs, stored(floors, "floors"), frequent_pairs, multiplier,
                                  least, covered), "phrases")
        enough = found.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"), F.max("floor").alias("_f")) \
            .filter((F.col("_n") >= limit) | (F.col("_f") == 0))
        settled.append(found.join(enough, "lang", "left_semi"))
        open_langs = stored(floors.filter("floor > 0").join(enough, "lang", "left_anti")
                            .select("lang"), "open-languages")
        if not open_langs.count():
            break
        reach *= 8

    order = [F.col("cut.score").desc(), F.col("n").desc()]
    language = Window.partitionBy("lang")
    best = reduce(DataFrame.unionAll, settled).withColumn(
        "_place", F.rank().over(language.orderBy(*order))).filter(F.col("_place") <= limit)
    spelled = (best.select("lang", "ids", "n", "cut", F.posexplode("ids").alias("_at", "id"))
               .join(words.select("id", "word"), "id").groupBy("lang", "ids", "n", "cut")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_at", "word"))),
                                             lambda w: w["word"]), " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("_words"))
    rank = F.row_number().over(language.orderBy(*order, "phrase")).cast("long")
    return spelled.withColumn("rank", rank).filter(F.col("rank") <= limit).join(totals, "lang").select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("_words").alias("n"),
        "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
