"""Continuous session pairing: logons closed by the actor's next logoff.

Events may arrive hours late, and a session's outcome depends on the order
of its actor's events by time.  Each micro-batch therefore settles only the
events older than the latest time seen less the allowed delay, and pairs them
with the batch job's own operator, which spreads a busy actor over many tasks.
What is left goes to a state table for the next batch: events still waiting,
open logons, and the latest time seen.

A batch that is tried again finds what its first attempt wrote, so a closed
session is written once and never changed.  Rows whose event is ``HEARTBEAT``
only advance the time seen (a quiet stream can send them so waiting events are
settled); they open nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.text import wall_seconds
from recordflow.operators.events import sessionize

#: How late an event may arrive and still be paired in its place.
DEFAULT_DELAY_HOURS = 7
HEARTBEAT = "HEARTBEAT"

SESSION_SCHEMA = ("logon_seq long, actor string, logon_time timestamp_ntz, "
                  "logoff_time timestamp_ntz, duration_minutes decimal(18,2)")
STATE_SCHEMA = "seq long, ts timestamp_ntz, actor string, event string"


def _latest(events: DataFrame) -> int | None:
    return events.agg(F.max(wall_seconds("ts"))).first()[0]


def _since(limit: int | None) -> F.Column:
    """Whether an event is no older than ``limit``; without a limit every event is."""
    return F.lit(True) if limit is None else wall_seconds("ts") >= limit


def start_session_stream(events: DataFrame, sink: str, state: str, checkpoint: str,
                         delay_hours: int = DEFAULT_DELAY_HOURS,
                         forget_after_days: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Write each session of an event-log stream to ``sink`` once it has closed.

    ``state`` is a folder for what later batches need; a batch reads only its
    predecessor's part.  A logoff clears all of an actor's open logons, so state
    only builds up for actors who stop logging off; ``forget_after_days`` drops
    logons open longer than that.  Copies of an event count once.  Events without
    time or actor close nothing and are left out, as are those later than the delay.
    """
    delay = delay_hours * 3600

    def pair(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(STATE_SCHEMA).parquet(f"{state}/batch_id={batch_id - 1}")
                  if batch_id else spark.createDataFrame([], STATE_SCHEMA))
        came = batch.select("seq", "ts", "actor", "event")
        seen = _latest(before.filter(F.col("event") == HEARTBEAT))
        settled = None if seen is None else seen - delay
        now = max((t for t in (seen, _latest(came)) if t is not None), default=None)

        timely = came.filter(_since(settled) & F.col("ts").isNotNull())
        known = (before.union(timely)
                 .filter(F.col("event").isin("LOGON", "LOGOFF") & F.col("actor").isNotNull())
                 .dropDuplicates(["seq"]).persist())
        waiting = _since(None if now is None else now - delay)
        log = sessionize(known.filter(~waiting)).persist()

        folder = f"{sink}/batch_id={batch_id}"
        spark.createDataFrame([], SESSION_SCHEMA).write.mode("append").parquet(folder)
        written = spark.read.schema(SESSION_SCHEMA).parquet(folder).select("logon_seq")
        (log.filter(F.col("logoff_time").isNotNull()).join(written, "logon_seq", "left_anti")
         .write.mode("append").parquet(folder))

        still_open = log.filter(F.col("logoff_time").isNull())
        if forget_after_days is not None and now is not None:
            oldest = now - delay - forget_after_days * 86_400
            still_open = still_open.filter(wall_seconds("logon_time") >= oldest)
        clock = before.union(came).agg(F.max("ts").alias("ts")).select(
            F.lit(None).cast("long"), "ts", F.lit(None).cast("string"), F.lit(HEARTBEAT))
        (known.filter(waiting)
         .union(still_open.select("logon_seq", "logon_time", "actor", F.lit("LOGON")))
         .union(clock).write.mode("append").parquet(f"{state}/batch_id={batch_id}"))
        log.unpersist()
        known.unpersist()

    writer = events.writeStream.foreachBatch(pair).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
