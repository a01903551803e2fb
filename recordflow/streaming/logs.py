"""Log streams: audit rows, failed logins and DDL policy flags, each ``seq`` exactly once.

Rows may arrive any time late and more than once.  Each micro-batch drops
copies and rows already in the sink, then appends the rest.  A copy has its
original's time, so only the sink's rows for the dates of the batch are read.  A batch that is tried again finds what its first attempt wrote, so
nothing is lost or doubled after a failure.  The sink is kept by month, and rows are
gathered by month before they are written, so a batch adds one file to a month, or a
few to a busy one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators import changes as ch
from recordflow.operators import events as ev


def audit_rows(changes: DataFrame, field: str = "last_name") -> DataFrame:
    """Audit rows of a change feed with the date of the change."""
    return ch.audit_trail(changes, field).withColumn("log_date", F.to_date("changed_at"))


def failed_login_rows(events: DataFrame) -> DataFrame:
    """Logins that failed for a wrong password, with their date."""
    return ev.failed_logins(events).withColumn("log_date", F.to_date("attempt_time"))


def ddl_flag_rows(events: DataFrame) -> DataFrame:
    """DDL events that break the off-hours ALTER or protected DROP policy, with their date."""
    flagged = ev.ddl_policies(events.filter(ev.is_ddl()))
    return flagged.filter(~F.col("allowed")).select(
        "seq", "event", "actor", "obj_owner", "obj_name", "error_code",
        F.to_date("ts").alias("log_date"))


def start_log_stream(stream: DataFrame, rows: Callable[[DataFrame], DataFrame], sink: str,
                     checkpoint: str) -> StreamingQuery:
    """Write ``rows`` of everything that has arrived to ``sink``, by ``log_month``, and stop.

    Start it again with the same folders to go on with what has arrived since.
    """
    spark = stream.sparkSession
    month = F.date_format("log_date", "yyyy-MM").alias("log_month")
    schema = rows(stream).select("*", month).schema
    spark.createDataFrame([], schema).write.mode("append").parquet(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = rows(batch).dropDuplicates(["seq"]).select("*", month).persist()
        dates = found.select("log_month", "log_date").distinct().collect()
        known = spark.read.schema(schema).parquet(sink).filter(
            F.col("log_month").isNull() | F.col("log_month").isin([d.log_month for d in dates])).filter(
            F.col("log_date").isNull() | F.col("log_date").isin([d.log_date for d in dates])).select("seq")
        (found.join(known, "seq", "left_anti").select(*schema.names)
         .hint("rebalance", F.col("log_month")).write.mode("append").partitionBy("log_month").parquet(sink))
        found.unpersist()

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
