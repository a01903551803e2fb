"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

A byte-level tokenizer splits a text into words and applies its merges inside
each word, those of lowest rank first.  Whether a merge happens can depend on
letters far to the right, but only so far: the merge list itself gives the
number of letters that suffice.  A word is therefore encoded through a window.
Tokens that end that many letters before the window's end are final and leave
it, so a word of any length needs constant memory and time in proportion to its
length.

Ids turn back into text through a decoder that keeps the bytes of an unfinished
character between blocks of ids.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.sources.tables import read_table

#: Unicode's white space. No word goes on from other signs to white space.
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTERS = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"
#: A plain word up to a stop or white space, else everything up to the next white space.
_CHUNKS = re.compile(f"{_LETTERS}(?=[{_BLANK}.,;:!?]|\\Z)|[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_PLAIN = re.compile(_LETTERS)
#: Ids of so many chunks are remembered, if they have at most so many characters.
REMEMBERED, REMEMBERED_LENGTH = 1 << 19, 64
_IDS_AT_ONCE = 1 << 16
#: Words up to this length are merged pair by pair, which is faster than a queue.
_SHORT = 24
_NO_MERGE = 1 << 31


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Letters beyond a token's end that decide whether it stays as it is.

    A token at hand can still be taken by a merge with its right neighbour.  That
    needs the neighbour, which a merge of lower rank with its own neighbour may
    take first, and so on; ranks fall along such a chain, so it ends.  Going
    through the merges by rank gives each token the reach of its longest chain.
    ``merges`` must list a token's own merge before those that use it.
    """
    formed, taken = defaultdict(int), defaultdict(int)
    for left, right in merges:
        beyond = max(formed[right], taken[right])
        taken[left] = max(taken[left], formed[left], len(right) + beyond)
        formed[left + right] = beyond
    return max([*taken.values(), *formed.values()], default=0)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {chr(b if b in seen else next(hidden)): b for b in range(256)}


class ByteLevelBpe(dict):
    """Encoder and decoder of one tokenizer definition; remembers the ids of short chunks.

    Reads byte-level definitions without a normalizer.  Truncation, padding and
    the template for special tokens aren't applied; strings of added tokens
    inside a text become their ids.
    """

    def __init__(self, definition: str):
        super().__init__()
        rules = json.loads(definition)
        model, split = rules["model"], rules["pre_tokenizer"] or {}
        added = rules["added_tokens"]
        if (model["type"], split.get("type")) != ("BPE", "ByteLevel") or rules["normalizer"] or any(
                model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix",
                                       "end_of_word_suffix")) or any(
                t[k] for t in added for k in ("single_word", "lstrip", "rstrip")) or split.get(
                "add_prefix_space"):
            raise ValueError("the definition isn't plain byte-level BPE")
        self.words = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.vocabulary = ids = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.lengths = {i: len(token) for token, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(self.lengths.values()))
        self.added = {t["content"]: t["id"] for t in added}
        self.added_in = re.compile("|".join(
            re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        byte = byte_letters()
        self.letters = "".join(sorted(byte, key=byte.get))
        self.bytes = {i: bytes(map(byte.__getitem__, token)) for token, i in ids.items()}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}

    def _merged(self, letters: str) -> list[int]:
        """Ids of ``letters`` with all merges applied by rank, those of one rank from left to right."""
        ids, rank = [*map(self.vocabulary.__getitem__, letters)], self.ranks.get
        found = [rank(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        if len(ids) > _SHORT:
            return self._merged_by_queue(ids, found)
        while found and (first := min(found)) < _NO_MERGE:
            at = found.index(first)
            ids[at:at + 2] = [self.merged[first]]
            del found[at]
            if at:
                found[at - 1] = rank((ids[at - 1], ids[at]), _NO_MERGE)
            if at < len(found):
                found[at] = rank((ids[at], ids[at + 1]), _NO_MERGE)
        return ids

    def _merged_by_queue(self, ids: list[int], found: list[int]) -> list[int]:
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        queue = [(rank, i) for i, rank in enumerate(found) if rank < _NO_MERGE]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            j = after[i]
            if j < 0 or self.ranks.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (new := self.ranks.get((ids[a], ids[b]))) is not None:
                    heappush(queue, (new, a))
        return [i for i in ids if i >= 0]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, given in byte letters; those of a long word are taken as they get final."""
        ids, at = [], 0
        while at + self.window < len(word):
            final = at + self.window - self.lookahead
            for token in self._merged(word[at:at + self.window]):
                if at + self.lengths[token] > final:
                    break
                at += self.lengths[token]
                ids.append(token)
        return ids + self._merged(word[at:])

    def __missing__(self, chunk: str) -> bytes:
        if _PLAIN.fullmatch(chunk):
            ids = self.word_ids(chunk.encode().decode("latin-1").translate(self.letters))
        else:
            ids = [i for word, _ in self.words(chunk) for i in self.word_ids(word)]
        packed = array("i", ids).tobytes()
        if len(self) < REMEMBERED and len(chunk) <= REMEMBERED_LENGTH:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        parts, at = [], 0
        for found in self.added_in.finditer(text):
            parts += [*map(self.__getitem__, _CHUNKS.findall(text[at:found.start()])),
                      np.int32(self.added[found.group()]).tobytes()]
            at = found.end()
        parts += map(self.__getitem__, _CHUNKS.findall(text[at:] if at else text))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD, unknown ids nothing."""
        machine, text = codecs.getincrementaldecoder("utf-8")("replace"), []
        for low in range(0, len(ids), _IDS_AT_ONCE):
            block = ids[low:low + _IDS_AT_ONCE].tolist()
            text.append(machine.decode(b"".join([self.bytes.get(i, b"") for i in block])))
        return "".join(text) + machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ByteLevelBpe:
    return ByteLevelBpe(definition)


def _definition(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(key, ids): the token ids of every whole text, one row per row of ``docs``.

    Null and empty texts have no ids; null and repeated keys stay as they are.
    Other columns are left out, whatever their names.  The tokenizer's definition
    is read here and sent to the tasks.
    """
    definition = _definition(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(definition.value)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(ids)))], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"key {kind}, ids array<int>")


def decode_ids(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """(key, ids, text): ``tokens`` with the text that each row's ids stand for; null ids give ''."""
    definition = _definition(tokens.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _tokenizer(definition.value)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = [decoder.decode(np.asarray(x.values)) if x.is_valid else ""
                         for x in part.column(1)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())],
                                      ["key", "ids", "text"])

    kind = tokens.schema["key"].dataType.simpleString()
    return tokens.select("key", "ids").mapInArrow(run, f"key {kind}, ids array<int>, text string")


def document_round_trips(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of tokens, with checksums of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; the environment variable
    ``TOKENIZER_DIR`` names it if it isn't given.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode_texts(read_table(spark, data_dir, "documents"), file)
    return decode_ids(tokens, file).select(
        F.col("key").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
