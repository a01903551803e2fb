"""Split a corpus into shards of nearly equal size without separating equal texts.

Texts are ordered by hash.  The smallest capacity with which consecutive groups
fill the wanted number of shards is found by binary search, and the order is cut
accordingly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import beside_any_columns, sized, stored
from recordflow.sources.tables import read_table

#: Groups of texts whose hashes fall into one of so many ranges stay together.
RANGES = 1 << 16
_LANE_ROWS = 50_000


def _fits(ends: list[int], first: int, shards: int, capacity: int) -> bool:
    """Whether the groups from ``first`` on fill at most ``shards`` shards, filled greedily."""
    for _ in range(shards):
        if first >= len(ends):
            return True
        first = bisect_right(ends, (ends[first - 1] if first else 0) + capacity)
    return first >= len(ends)


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least size of the largest shard over all cuts of the order into ``shards`` parts."""
    ends, low = list(accumulate(sizes)), max(sizes)
    high = ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, 0, shards, middle) else (middle + 1, high)
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group.

    A group larger than an even share of what is left gets a shard to itself;
    it would decide the capacity alone.  The others are cut in order.  Each cut
    comes as near an even share as the smallest capacity allows.
    """
    result, rest, shard = [0] * len(sizes), list(range(len(sizes))), 0
    while rest and shards - shard > 1:
        largest = max(rest, key=lambda i: sizes[i])
        if sizes[largest] * (shards - shard) <= sum(sizes[i] for i in rest):
            break
        result[largest], shard = shard, shard + 1
        rest.remove(largest)
    if not rest:
        return result
    kept = [sizes[i] for i in rest]
    capacity, ends, first = smallest_capacity(kept, shards - shard), list(accumulate(kept)), 0
    for left in range(shards - shard, 0, -1):
        done = ends[first - 1] if first else 0
        even = done + (ends[-1] - done) / left
        full = bisect_right(ends, done + capacity)
        near = bisect_left(ends, even)
        if near < len(ends) and (near == first or ends[near] - even <= even - ends[near - 1]):
            near += 1
        stop = min(near, full)
        if not _fits(ends, stop, left - 1, capacity):
            stop = full
        for i in rest[first:stop]:
            result[i] = shards - left
        first = stop
    return result


@beside_any_columns
def assign_shards(docs: DataFrame, shards: int, ranges: int = RANGES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (from 0 in each shard, no gaps).

    Size is the text's UTF-8 bytes plus 16; null texts have 16 and form a group.
    Equal texts share a shard.  The driver plans one number for each of
    ``ranges`` ranges of hashes, whatever the size of the table.  Slots follow
    the hash, then the key; a range with many rows, such as copies of one text,
    is numbered in several parts.  Columns named like the added ones are replaced.
    """
    spark = docs.sparkSession
    rows = docs.drop("size", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16,
        "_hash": F.xxhash64(text)}).withColumn("_range", F.pmod("_hash", F.lit(ranges)).cast("int"))
    totals = stored(rows.groupBy("_range").agg(F.sum("size").alias("bytes"),
                                               F.count(F.lit(1)).alias("n")), "shard-ranges")
    planned = totals.orderBy("_range").collect()
    of = cut([r.bytes for r in planned], shards) if planned else []
    lanes = sized(stored(spark.createDataFrame(
        [(r["_range"], shard, 1 + r.n // _LANE_ROWS) for r, shard in zip(planned, of)],
        "_range int, shard int, _lanes long"), "shard-plan"), 32)
    dealt = rows.join(lanes, "_range").withColumn(
        "_lane", F.pmod(F.xxhash64(key, F.lit("lane")), F.col("_lanes")))
    before = (Window.partitionBy("shard").orderBy("_range", "_lane")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(dealt.groupBy("shard", "_range", "_lane").agg(F.count(F.lit(1)).alias("n"))
                    .select("_range", "_lane", F.coalesce(F.sum("n").over(before), F.lit(0))
                            .alias("_start")), "shard-starts")
    inside = Window.partitionBy("_range", "_lane").orderBy("_hash", key, "size")
    return (dealt.join(sized(starts, 32), ["_range", "_lane"])
            .withColumn("slot", F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_range", "_lane", "_lanes", "_hash", "_start"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes over all documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
