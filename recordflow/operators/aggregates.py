"""Aggregates with document-database semantics.

All are hash aggregates with a partial (map-side) step, so a hot group is
combined in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordering import with_position
from recordflow.sources.sinks import write_and_read


#: Rows that one task may have to tell apart in memory.
ROWS_A_TASK = 1 << 19


def count_rows(df: DataFrame, **conditions: Column) -> DataFrame:
    """One row: ``n`` counts every row, plus one count per named condition."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count(F.when(F.coalesce(c, F.lit(False)), F.lit(1))).alias(k)
             for k, c in conditions.items()]
    return df.agg(*aggs)


def average_of(df: DataFrame, field: str, name: str, count_name: str = "n_used") -> DataFrame:
    """Mean of the non-null values and their count; no row when there is none."""
    return (df.agg(F.avg(F.col(field)).cast("double").alias(name),
                   F.count(F.col(field)).alias(count_name))
            .filter(F.col(count_name) > 0))


def group_count_ranked(df: DataFrame, key: str, name: str = "count",
                       position: str = "position") -> DataFrame:
    """Count per key (null is a group) with a rank by count descending, then key.

    The ranking is distributed over the grouped result, one row per distinct key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return with_position(counts, [F.col(name).desc(), F.col(key).asc_nulls_first()], position)


def spread(df: DataFrame, key: str, n: int) -> DataFrame:
    """``df`` by ``key`` over so many tasks that each gets about ``ROWS_A_TASK`` of ``n`` rows."""
    return df.repartition(n // ROWS_A_TASK + 1, key)


def frequent_sets(pairs: DataFrame, basket: str, item: str, least: int) -> DataFrame:
    """(items, n): sets of two or more items that at least ``least`` baskets hold all of.

    ``pairs`` has a row for each item of a basket; repeats count once.  Rare items are
    dropped first.  Then each set grows by one later item at a time: baskets are kept as
    rows of a set and a basket that holds it, so neither a long basket nor a frequent
    set is ever gathered.  The number of tasks follows the rows they make, since each
    holds those in memory to count them.  Items are in ascending order.
    """
    spark = pairs.sparkSession
    rows = pairs.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    rows = write_and_read(spark, spread(rows, "basket", rows.count()).distinct(), "distinct-items")
    common = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    rows = write_and_read(spark, rows.join(common, "item", "left_semi"), "basket-items")
    sizes = rows.groupBy("basket").agg(F.count(F.lit(1)).alias("size"))
    held, found = rows.select("basket", F.array("item").alias("items")), []
    while True:
        n = held.join(sizes, "basket").agg(F.sum("size")).first()[0] or 0
        longer = spread(held, "basket", n).join(spread(rows, "basket", n), "basket").filter(F.col("item") > F.element_at("items", -1)).select(
            "basket", F.concat("items", F.array("item")).alias("items"))
        counts = write_and_read(spark, longer.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
                                .filter(F.col("n") >= least), "frequent-sets")
        found.append(counts)
        if not counts.limit(1).count():
            return reduce(DataFrame.unionAll, found)
        held = write_and_read(spark, longer.join(counts, "items", "left_semi"), "held-sets")
