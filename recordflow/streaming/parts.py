"""Tables that a stream changes batch by batch, each batch all at once or not at all.

A batch writes its rows as new parts, then a record that lists the parts of every
table.  Readers follow the latest record, so they never see a batch that failed halfway,
and its retry starts from the tables as they were before it.

Parts of equal rank are merged when they meet, like carries in a binary counter.  After
n batches a table has about log2(n) parts at most, and a row has been written anew that
often at most.  Nothing reads a part again once the latest record leaves it out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_RECORD = ("batch_id long, position long, "
           "parts array<struct<name string, rank int, folder string, ddl string>>")
#: Rank of what a table started from or was replaced by; no batch's part is merged into it.
_WHOLE = -1


class BatchTables:
    """The tables under ``root`` as of the latest finished batch.

    ``position`` is what that batch gave as its place in the stream.  The folder and the
    stream's checkpoint belong together: neither is of use without the other.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        records = spark.read.schema(_RECORD).parquet(f"{root}/records")
        last = records.agg(F.max_by(F.struct("*"), "batch_id")).first()[0]
        self.batch_id, self.position = (last.batch_id, last.position) if last else (None, None)
        self._parts = [tuple(part) for part in last.parts] if last else []

    def has(self, name: str) -> bool:
        return any(part[0] == name for part in self._parts)

    def _write(self, name: str, rank: int, rows: DataFrame) -> None:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._root}/{folder}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self._parts.append((name, rank, folder, ddl))

    def _read_part(self, part: tuple) -> DataFrame:
        return self._spark.read.schema(part[3]).parquet(f"{self._root}/{part[2]}")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let the table hold ``rows`` and nothing else."""
        old = [part for part in self._parts if part[0] == name]
        self._write(name, _WHOLE, rows)
        self._parts = [part for part in self._parts if part not in old]

    def add(self, name: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Add a batch's rows; ``merge`` reduces the rows of several parts to what they amount to."""
        rank, old = 0, [part for part in self._parts if part[0] == name]
        while old and old[-1][1] == rank:
            part = old.pop()
            rows = rows.unionByName(self._read_part(part))
            self._parts.remove(part)
            rank += 1
        self._write(name, rank, merge(rows))

    def read(self, name: str) -> DataFrame:
        """All rows of the table's parts."""
        first, *others = [self._read_part(part) for part in self._parts if part[0] == name]
        for other in others:
            first = first.unionByName(other)
        return first

    def finish(self, batch_id: int, position: int | None = None) -> None:
        """Make what the batch has written visible."""
        self.batch_id, self.position = batch_id, position
        record = self._spark.createDataFrame([(batch_id, position, self._parts)], _RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self._root}/records")


def run_batches(stream: DataFrame, work: Callable[[BatchTables, DataFrame], int | None],
                root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Let ``work`` bring every batch of ``stream`` into the tables under ``root``, once.

    It may return the batch's position.  A retried batch that was finished is passed over.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], _RECORD).write.mode("append").parquet(f"{root}/records")
    tables = BatchTables(spark, root)

    def run(batch: DataFrame, batch_id: int) -> None:
        if tables.batch_id is None or batch_id > tables.batch_id:
            tables.finish(batch_id, work(tables, batch))

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
