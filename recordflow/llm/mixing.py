"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a target number of words.  Target over size is its rate:
every document is taken ``floor(rate)`` times, plus once more if a draw seeded
by its hash falls under the fraction.  Only one row per source is ever planned;
documents are never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import beside_any_columns, same, stored
from recordflow.sources.tables import read_table

PLAN = ("_mix_size", "_mix_source_size", "_mix_target", "_mix_copies")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: float) -> DataFrame:
    """Targets for rows of (source, source_size).

    Sources ordered by code point, null last, take the weights in turn and
    split ``share`` of all words.  No target passes ``max_repeats`` times its
    source's size; the rest of the sources split the excess by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = totals.withColumn(
        "weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ).withColumn("cap", F.col("source_size") * float(max_repeats))
    # In order of cap per weight, the capped sources come first. The level is the number of
    # words per unit of weight left for the source at hand and all after it.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    levelled = ranked.withColumn("level", left / F.sum("weight").over(rest))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.coalesce(F.max(open_level).over(everything), F.lit(float("inf")))
    return levelled.select("source", "source_size",
                           F.least("cap", level * F.col("weight")).alias("target"))


@beside_any_columns
def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
             max_repeats: float = 3, seeds: int = 16, key: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """``docs`` with size, source size, target and copies, in the columns of ``PLAN``.

    A document's draw depends on its key, its text and its source's seed, so
    reruns agree and repeated rows share one fate.  Of ``seeds`` candidate
    seeds, each source uses the one whose draws land nearest its target.
    Null texts have no words; a null source is a source of its own; sources
    without words have rate 0.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(docs[key], docs[text])
    rows = stored(docs.select(docs[source].alias("source"), word_count(docs[text]).alias("size"),
                              draw.alias("draw")), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(source_targets(totals, weights, share, max_repeats)
                     .withColumn("whole", F.floor(rate).cast("int"))
                     .withColumn("part", rate - F.floor(rate)), "mix-targets")

    def copies(seed: Column, drawn: Column) -> Column:
        uniform = F.pmod(F.xxhash64(drawn, seed), F.lit(1 << 40)) / float(1 << 40)
        return F.col("whole") + (uniform < F.col("part")).cast("int")

    taken = (rows.join(targets, same(rows, targets, [("source", "source")]))
             .groupBy(targets["source"], "source_size", "target", "whole", "part")
             .agg(*[F.sum(F.col("size") * copies(F.lit(i), F.col("draw"))).alias(f"taken_{i}")
                    for i in range(seeds)]))
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("off"), F.lit(i).alias("seed"))
        for i in range(seeds)]))
    plan = stored(taken.select(F.col("source").alias("_mix_source"),
                               F.col("source_size").alias("_mix_source_size"),
                               F.col("target").alias("_mix_target"), "whole", "part",
                               nearest["seed"].alias("seed")), "mix-plan")
    return (docs.join(plan, same(docs, plan, [(source, "_mix_source")]), "left")
            .select(*[docs[c] for c in docs.columns], word_count(docs[text]).alias("_mix_size"),
                    "_mix_source_size", "_mix_target",
                    copies(plan["seed"], draw).alias("_mix_copies")))


@beside_any_columns
def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        **options) -> DataFrame:
    """The mixed corpus: every document as many times as ``plan_mix`` takes it."""
    repeated = F.explode(F.array_repeat(F.lit(1), F.col("_mix_copies"))).alias("_mix_copy")
    return plan_mix(docs, key=key, text=text, source=source, **options).select("*", repeated).drop(*PLAN, "_mix_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document: weights 1, 2, 3 in turn, at most three times."""
    return plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("_mix_size").alias("size"), F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"),
        (F.col("_mix_size") * F.col("_mix_copies")).alias("taken"),
        "source", F.col("_mix_copies").alias("copies"))
