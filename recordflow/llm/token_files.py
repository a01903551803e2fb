"""Token ids as Parquet: one list column per document, in ascending key order.

Integer columns are dictionary or delta encoded, and row groups and pages are
kept small enough that a range of keys, or the counts without the ids, can be
read without the rest of the files.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm.common import sized, stored
from recordflow.session import new_output_dir
from recordflow.sources.tables import read_table

#: Version 2 pages delta-encode integers whose dictionary would grow too large.
WRITER_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "true",
                  "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
                  "parquet.page.row.count.limit": "1000"}
#: Words up to a sign or white space, else all up to white space. Byte-level tokenizers never
#: join what this separates.
_CHUNKS = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\s.,;:!?]|\Z)|\s*\S+|\s+")
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: White space to Python, but not to Unicode's property; a text with one is encoded whole.
_UNSURE = re.compile(r"[\x1c-\x1f]")
_CACHED_WORDS = 1 << 19


def _byte_letters() -> str:
    """The character that stands for each byte: itself if it can be seen, else one from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in seen else next(hidden)) for b in range(256))


class Encoder(dict):
    """Encodes texts; remembers the ids of words where words are encoded on their own."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = t = Tokenizer.from_str(definition)
        self.special = [x.content for x in t.get_added_tokens_decoder().values()]
        self.letters, self.model = _byte_letters(), t.model
        level = str(t.pre_tokenizer)
        self.by_word = (level.startswith("ByteLevel(add_prefix_space=False")
                        and "use_regex=True" in level and t.normalizer is None
                        and t.post_processor is None)

    def __missing__(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            letters = word.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = np.array(ids, np.int32).tobytes()
        # Frequent words come early, so a full memory is kept as it is.
        if len(self) < _CACHED_WORDS:
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        if self.by_word and not _UNSURE.search(text) and not any(s in text for s in self.special):
            return np.frombuffer(b"".join(map(self.__getitem__, _CHUNKS.findall(text))), np.int32)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None,
                 key: str = "doc_id", text: str = "text", files: int | None = None) -> str:
    """Encode every text, end it with ``end_id`` and write the ids; returns the folder.

    Files hold the key, ``file`` (their rank), ``first`` (ids before the document
    in its file), ``n_tokens`` and ``ids``.  Null texts are empty; null keys come
    first; rows that share a key are ordered by a hash of their text.  The
    tokenizer's definition is read here and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rank, first = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids = [np.append(encoder.encode(t), np.int32(end_id))
                       for t in part.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = first + np.cumsum(sizes)
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                yield pa.record_batch(
                    [part.column(0), pa.array(np.full(len(ids), rank, np.int32)),
                     pa.array(ends - sizes), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                    ["key", "file", "first", "n_tokens", "ids"])
                first = int(ends[-1])

    mark = F.xxhash64("text")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(docs[key].cast("long").alias("key"),
                        F.coalesce(docs[text], F.lit("")).alias("text"))
            .repartitionByRange(n, "key", mark).sortWithinPartitions("key", mark))
    path = path or new_output_dir(spark, "tokens")
    (rows.mapInArrow(run, "key long, file int, first long, n_tokens long, ids array<int>")
     .write.options(**WRITER_OPTIONS).parquet(path))
    return path


def read_tokens(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """(key, start, n_tokens, ids); ``start`` counts the ids of all documents before.

    ``where``, a condition on ``key``, reaches the scan, which then skips row
    groups and pages.  The starts need the counts of all files, but no ids.
    """
    table = spark.read.parquet(path)
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored(table.groupBy(F.col("file").alias("_file")).agg(F.sum("n_tokens").alias("n"))
                   .select("_file", F.coalesce(F.sum("n").over(before), F.lit(0))
                           .alias("_before")), "token-files")
    rows = table if where is None else table.filter(where)
    return rows.join(sized(files, 32), rows["file"] == files["_file"]).select(
        "key", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids")


def ids_crc32(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids`` replaced by the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(batch.columns) - 1)
            at, flat = ids.offsets.to_pylist(), ids.values.to_numpy().astype("<u4")
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at, at[1:])],
                                               pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    others = [c for c in tokens.columns if c != "ids"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema.fields
                      if f.name != "ids")
    return tokens.select(*others, "ids").mapInArrow(run, f"{kinds}, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids begin in the written files, how many, and their checksum.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; the environment variable
    ``TOKENIZER_DIR`` names it if it isn't given.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = write_tokens(read_table(spark, data_dir, "documents"),
                        os.path.join(folder, "byte_bpe_50k.json"), end_id=2)
    return ids_crc32(read_tokens(spark, path)).withColumnRenamed("key", "doc_id")
