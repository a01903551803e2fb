"""Set-based forms of per-row lookups.

A procedural ``SELECT ... INTO`` looks up one key and fails when there is no
row or more than one.  Here the keys come as a table and every key gets a
status, so a million lookups are one join.  Join strategy is left to
Catalyst and adaptive execution: a side is broadcast only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise the join
shuffles both sides on the key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = "ok"
NO_DATA_FOUND = "no_data_found"
TOO_MANY_ROWS = "too_many_rows"


def lookup_exactly_one(keys: DataFrame, table: DataFrame, on: str,
                       cols: Sequence[str]) -> DataFrame:
    """For each distinct key: ``status`` and the looked-up columns (null unless ``ok``).

    The table is pre-aggregated per key (row count and one row image), so a
    key repeated many times never travels as many rows.
    """
    per_key = table.groupBy(on).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"))
    wanted = keys.select(on).distinct()
    joined = wanted.join(per_key, on, "left")
    status = (F.when(F.col("_n").isNull(), F.lit(NO_DATA_FOUND))
              .when(F.col("_n") == 1, F.lit(OK)).otherwise(F.lit(TOO_MANY_ROWS)))
    out = joined.withColumn("status", status)
    for c in cols:
        out = out.withColumn(c, F.when(F.col("status") == OK, F.col("_row")[c]))
    return out.select(on, "status", *cols)


def flag_parent(df: DataFrame, parent: DataFrame, on: str, name: str = "has_parent") -> DataFrame:
    """Add ``name``: true when the row's key is non-null and present in ``parent``."""
    parent_keys = parent.select(F.col(on).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    joined = df.join(parent_keys, df[on] == parent_keys["_pk"], "left")
    return joined.withColumn(name, F.col("_pk").isNotNull()).drop("_pk")
