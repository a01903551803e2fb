"""Writing tables: plain Parquet targets, typed tables with length limits.

Spark cannot update Parquet in place, so every change produces a new
version of a table in a fresh folder; inputs are never overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import new_output_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as Parquet and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, name: str,
                   path: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the written table.

    Reading back the written table cuts the lineage, so later stages start
    from stored data instead of recomputing the plan.
    """
    target = path or new_output_dir(spark, name)
    write_table(df, target)
    return spark.read.schema(df.schema).parquet(target)


def fits_lengths(lengths: dict[str, int]) -> Column:
    """True when every non-null text column is within its declared length in characters."""
    checks = [F.col(c).isNull() | (F.char_length(F.col(c)) <= n) for c, n in lengths.items()]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def split_by_fit(df: DataFrame, lengths: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Rows that fit the declared lengths, and the refused rest."""
    fits = F.coalesce(fits_lengths(lengths), F.lit(False))
    return df.filter(fits), df.filter(~fits)


def ddl_for(df: DataFrame, lengths: dict[str, int]) -> str:
    """A table DDL string for ``df`` with ``varchar(n)`` for the declared text columns."""
    parts = []
    for field in df.schema.fields:
        if field.name in lengths:
            parts.append(f"`{field.name}` VARCHAR({lengths[field.name]})")
        else:
            parts.append(f"`{field.name}` {field.dataType.simpleString().upper()}")
    return ", ".join(parts)
