"""The staff table kept in step with a transaction log, one commit at a time.

A batch is resolved together with what earlier batches left unfinished: savepoints and
changes of transactions that have neither committed nor rolled back, however long ago
they began.  The batch job's own operator does it, so a busy session or a very long
transaction is spread over many tasks.  Committed changes go to a feed and, reduced to
the last one of every employee, to the staff table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.changes import newest_changes, sync_replica
from recordflow.operators.transactions import committed_and_waiting
from recordflow.streaming.parts import BatchTables, run_batches

_ORDER = ("commit_seq", "seq")


def start_transaction_stream(log: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the feed of committed changes and the last one of every employee under ``sink``.

    The log must arrive in ``seq`` order.  Rows no later than the last batch's are copies
    and count nothing.
    """

    def resolve(tables: BatchTables, batch: DataFrame) -> int | None:
        last = batch.agg(F.max("seq")).first()[0]
        if last is None:
            return tables.position
        came = batch.dropDuplicates(["seq"])
        if tables.position is not None:
            came = came.filter(F.col("seq") > tables.position).unionByName(tables.read("waiting"))
        committed, waiting = committed_and_waiting(came)
        tables.replace("waiting", waiting)
        feed = committed.select("seq", "session_id", "op", "emp_id", "name", "salary", "commit_seq")
        tables.add("committed", feed, lambda rows: rows.hint("rebalance"))
        tables.add("staff", feed.select("emp_id", *_ORDER, "op", F.struct("name", "salary").alias("after")),
                   partial(newest_changes, key="emp_id", order=_ORDER))
        return last

    return run_batches(log, resolve, sink, checkpoint, available_now)


def committed_feed(spark: SparkSession, sink: str) -> DataFrame:
    """Every change committed so far, each with ``commit_seq``."""
    return BatchTables(spark, sink).read("committed")


def staff_view(spark: SparkSession, base: DataFrame, sink: str) -> DataFrame:
    """The staff table ``base`` (emp_id, name, salary) with every commit so far applied."""
    tables = BatchTables(spark, sink)
    return sync_replica(base, tables.read("staff"), "emp_id", _ORDER) if tables.has("staff") else base
