"""From raw documents to shards of a training mix.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import decontamination, language, mixing, sharding, simhash
from recordflow.llm.common import stored
from recordflow.sources.tables import read_table

SHARDS = 40
#: A text that no learned language codes in fewer bits per byte than this isn't language.
MOST_BITS = 8.0


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that no learned language describes."""
    found = language.identify(docs, language.learn(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") < MOST_BITS)
    return found.filter(known).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter("n_hit = 0").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to its share of the mix."""
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard and its slot there."""
    return sharding.assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", in_a_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
