"""A replica kept in step with a change-feed stream.

Each micro-batch is reduced to the last change of every key and added to a table of
changes, whose parts are merged as they grow in number.  The replica at any moment is
the base table with those changes applied.  For every key the highest ``seq`` wins, so
copies that arrive in different batches collapse as well.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.changes import newest_changes, sync_replica
from recordflow.streaming.parts import BatchTables, run_batches


def start_replica_stream(changes: DataFrame, sink: str, checkpoint: str, key: str = "employee_id",
                         available_now: bool = True) -> StreamingQuery:
    """Keep the last change of every key, with its ``seq``, under ``sink``."""

    def add_changes(tables: BatchTables, batch: DataFrame) -> None:
        tables.add("changes", batch.select(key, "seq", "op", "after"), partial(newest_changes, key=key))

    return run_batches(changes, add_changes, sink, checkpoint, available_now)


def replica_view(spark: SparkSession, base: DataFrame, sink: str,
                 key: str = "employee_id") -> DataFrame:
    """The replica: base with every change applied that has arrived under ``sink``."""
    tables = BatchTables(spark, sink)
    return sync_replica(base, tables.read("changes"), key) if tables.has("changes") else base
