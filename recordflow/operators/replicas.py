"""Comparing and repairing replicas, and the history of their rows.

Two tables are compared through trees of hashes.  A leaf sums up the rows of a range of
keys, and a node those of two ranges.  Only below nodes that differ are the next
level's compared, and only rows in leaves that differ are read column by column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordering import last_before, min_after, running_count, seq_bucket, with_place
from recordflow.sources.sinks import write_and_read

#: Keys per leaf, and by how many bits the number of a leaf shrinks from level to level.
LEAF_KEYS, STEP_BITS, LEVELS = 256, 4, 4


def _leaf(key: str) -> Column:
    return F.floor(F.col(key) / LEAF_KEYS)


def hash_tree(table: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """(level, node, mark) of a table with unique whole-number keys; level 0 has the leaves.

    ``mark`` holds the number of rows and two hashes of them.  Stored beside a table,
    the tree spares reading the table for the next comparison.
    """
    parts = [part for c in cols for part in (F.col(c), F.col(c).isNull())]
    leaves = table.groupBy(_leaf(key).alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(key, *parts)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("second"), key, *parts)).alias("b"))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    nodes = leaves.select("*", level).withColumn("node", F.call_function(
        "shiftright", F.col("leaf"), F.col("level") * STEP_BITS))
    return nodes.groupBy("level", "node").agg(F.struct(
        F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).alias("mark"))


def differing_leaves(one: DataFrame, other: DataFrame) -> DataFrame:
    """(leaf): ranges of keys in which two tables differ, found from the top of their trees."""
    above = None
    for level in reversed(range(LEVELS)):
        sides = [tree.filter(F.col("level") == level).select("node", "mark") for tree in (one, other)]
        if above is not None:
            sides = [s.withColumn("_above", F.shiftright("node", STEP_BITS)).join(
                above, "_above", "left_semi") for s in sides]
        a, b = (s.select("node", F.col("mark").alias(m)) for s, m in zip(sides, ("_a", "_b")))
        above = a.join(b, "node", "full").filter(~F.col("_a").eqNullSafe(F.col("_b"))).select(
            F.col("node").alias("_above"))
    return above.withColumnRenamed("_above", "leaf")


def differences(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """(key, status, columns) of rows that differ: ``missing`` or ``extra`` in the replica, or ``different``.

    ``columns`` names the columns that differ, in the source's order.  Values compare
    exactly, nulls equal to nulls.  Keys are unique whole numbers.
    """
    spark, cols = source.sparkSession, [c for c in source.columns if c != key]
    trees = [write_and_read(spark, hash_tree(t, key, cols), "hash-tree") for t in (source, replica)]
    leaves = write_and_read(spark, differing_leaves(*trees), "differing-leaves")
    low, high = leaves.agg(F.min("leaf"), F.max("leaf")).first()
    if low is None:
        return spark.createDataFrame([], f"{key} long, status string, columns string")

    def read(table: DataFrame, name: str) -> DataFrame:
        # The bounds reach the scan, which then skips the rest of a table sorted by key.
        near = table.filter(F.col(key).between(low * LEAF_KEYS, (high + 1) * LEAF_KEYS - 1))
        return near.join(leaves, _leaf(key) == leaves["leaf"], "left_semi").select(
            F.col(key), F.struct(*cols).alias(name))

    both = read(source, "_s").join(read(replica, "_r"), key, "full")
    status = F.when(F.col("_r").isNull(), "missing").when(F.col("_s").isNull(), "extra") \
        .when(~F.col("_s").eqNullSafe(F.col("_r")), "different")
    names = F.concat_ws(",", *[F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(f"_r.{c}")), F.lit(c)) for c in cols])
    return both.withColumn("status", status).filter("status IS NOT NULL").select(
        key, "status", F.when(F.col("status") == "different", names).alias("columns"))


def repaired(source: DataFrame, replica: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The replica with the rows of ``found`` taken from the source, and extra ones gone."""
    wanted = found.filter("status != 'extra'").select(key)
    return replica.join(found.select(key), key, "left_anti").unionByName(
        source.join(wanted, key, "left_semi"))


def versions(start: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """One row per version of each key: number, time it began and ended, and its values.

    A version is a longest stretch in which a row stays present with equal values, so a
    change that alters nothing begins none.  A version there from the start has no
    beginning, the current one no end.  ``changes`` must be free of copies.  What was
    there before a change is looked up per range of ``seq``, so a key with a long
    history is spread over many tasks.
    """
    cols = [c for c in start.columns if c != key]
    image = F.struct(*[F.col(f"after.{c}").alias(c) for c in cols])
    state = F.struct((F.col("op") != "D").alias("present"), F.when(F.col("op") != "D", image).alias("row"))
    first = start.select(key, F.lit(-1).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"),
                         F.struct(F.lit(True).alias("present"), F.struct(*cols).alias("row")).alias("state"))
    steps = with_place(first.unionAll(changes.select(key, "seq", "ts", state.alias("state"))),
                       [key], seq_bucket("seq"))
    before = last_before(steps, [key], "seq", F.col("state"), seq_bucket("seq"), "_before")
    turns = before.filter(~F.col("state").eqNullSafe(F.col("_before"))
                          & (F.col("state.present") | F.col("_before").isNotNull()))
    numbered = running_count(turns, [key], [F.col("seq")], F.col("state.present"), seq_bucket("seq"),
                             "version", inclusive=True)
    # The next turn ends a version, whether it deletes the row or changes it.
    ended = min_after(numbered, [key], "seq", F.struct("seq", "ts"), seq_bucket("seq"), "_next")
    return ended.filter("state.present").select(
        key, "version", F.col("ts").alias("valid_from"), F.col("_next.ts").alias("valid_to"), "state.row.*")
