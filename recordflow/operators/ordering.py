"""Ordering operators that stay distributed.

* ``with_position`` numbers rows 1..n by a total order without pulling all
  rows into one partition: rows are range-partitioned and sorted, numbered
  inside each partition, and shifted by the counts of earlier partitions.
* ``running_sum`` and ``running_count`` add up the rows before each row within a key.  A
  plain window per key would put a hot key (a third of all rows) into one
  task; here the key is split into ordered buckets, bucket totals are
  prefix-summed on a small table, and each bucket is numbered on its own.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from recordflow.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based position by ``order``, which must be a total order (end with a unique key)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    # Materialise once so partition ids and in-partition ids cannot change between the
    # pass that counts partitions and the pass that numbers rows.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_r0"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: a proven small side.
    numbered = ranged.join(F.broadcast(offsets.select("_pid", "_off", "_r0")), "_pid")
    return numbered.withColumn(name, (F.col("_off") + F.col("_rid") - F.col("_r0") + 1)
                               .cast("bigint")).drop("_pid", "_rid", "_off", "_r0")


def running_count(df: DataFrame, by: Sequence[str], order: Sequence[Column], flag: Column,
                  bucket: Column, name: str, inclusive: bool = False) -> DataFrame:
    """Number of rows with ``flag`` true before each row of the same ``by`` key."""
    ones = F.coalesce(flag, F.lit(False)).cast("long")
    return running_sum(df, by, order, ones, bucket, name, inclusive)


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column,
                bucket: Column, name: str, inclusive: bool = False) -> DataFrame:
    """Sum of the whole number ``value`` over earlier rows of the same ``by`` key.

    ``bucket`` must not decrease along ``order`` within a key (an hour of the
    time stamp, a range of sequence numbers).  With ``inclusive`` the row
    itself counts too.
    """
    placed = with_place(df, by, bucket).withColumn("_flag", value)
    offsets = placed.groupBy("_place").agg(F.sum("_flag").alias("_total")).select(
        "_place", F.coalesce(F.sum("_total").over(_earlier_places(by)), F.lit(0)).alias("_offset"))
    frame = Window.partitionBy("_place").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    counted = placed.withColumn("_inner", F.coalesce(F.sum("_flag").over(frame), F.lit(0)))
    return (_join_places(counted, offsets)
            .withColumn(name, (F.col("_offset") + F.col("_inner")).cast("bigint"))
            .drop("_flag", "_offset", "_inner", *_added_place(df)))


def with_place(df: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``_place``, the key and bucket of each row, unless it is there.

    Rows are shuffled by this column.  Where several operators of this module follow each
    other with the same key and buckets, add it first: it then stays, and the rows are
    shuffled once for all of them.  It is never null, so null keys join as well.
    """
    return df if "_place" in df.columns else df.withColumn("_place", F.struct(*by, bucket.alias("_bucket")))


def _added_place(df: DataFrame) -> list[str]:
    return [] if "_place" in df.columns else ["_place"]


def _earlier_places(by: Sequence[str], later: bool = False) -> WindowSpec:
    """The same key's buckets before each one, or else after it."""
    bucket = F.col("_place._bucket")
    return Window.partitionBy(*[F.col("_place").getField(k) for k in by]).orderBy(
        bucket.desc() if later else bucket).rowsBetween(Window.unboundedPreceding, -1)


def _join_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    other = places.withColumnRenamed("_place", "_other_place")
    return rows.join(other, F.col("_place") == F.col("_other_place")).drop("_other_place")


def seq_bucket(seq: Column | str, width: int = 1 << 16) -> Column:
    """Ranges of sequence numbers used to split long keys into ordered buckets."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(width)).cast("long")


def last_before(df: DataFrame, by: Sequence[str], seq: str, value: Column, bucket: Column,
                name: str) -> DataFrame:
    """The last non-null ``value`` on an earlier row (by ``seq``) of the same key.

    Split like ``running_count``: the last value inside each bucket is an
    aggregate, earlier buckets are scanned on that small table, and the
    rows of one bucket are scanned on their own.
    """
    placed = with_place(df, by, bucket).withColumn("_v", value)
    carried = placed.groupBy("_place").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(seq))).alias("_last")).select(
        "_place", F.last("_last", ignorenulls=True).over(_earlier_places(by)).alias("_earlier"))
    inside = F.last("_v", ignorenulls=True).over(
        Window.partitionBy("_place").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1))
    return (_join_places(placed.withColumn("_inside", inside), carried)
            .withColumn(name, F.coalesce("_inside", "_earlier"))
            .drop("_v", "_inside", "_earlier", *_added_place(df)))


def min_after(df: DataFrame, by: Sequence[str], seq: str, value: Column, bucket: Column,
              name: str) -> DataFrame:
    """The smallest ``value`` over later rows (by ``seq``) of the same key, split by buckets."""
    placed = with_place(df, by, bucket).withColumn("_v", value)
    later = placed.groupBy("_place").agg(F.min("_v").alias("_min")).select(
        "_place", F.min("_min").over(_earlier_places(by, later=True)).alias("_later"))
    inside = F.min("_v").over(Window.partitionBy("_place").orderBy(F.col(seq).desc())
                              .rowsBetween(Window.unboundedPreceding, -1))
    return (_join_places(placed.withColumn("_inside", inside), later)
            .withColumn(name, F.least("_inside", "_later"))
            .drop("_v", "_inside", "_later", *_added_place(df)))
