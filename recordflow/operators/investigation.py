"""Questions that follow an incident: who was logged on, and what did a guessed password allow?

Both join or scan one actor's or one moment's rows without gathering them: sessions
are found through nested stretches of time, and states that depend on everything an
actor did before are put together from stretches of an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import wall_seconds
from recordflow.operators.events import BAD_PASSWORD, minutes_between, time_bucket
from recordflow.operators.ordering import last_before, running_count, with_place
from recordflow.operators.stretches import covering_stretches, stretches_holding

#: The shortest stretch in seconds; each longer one holds two of the next shorter.
STRETCH_SECONDS = 900
_LEVELS = 24


def sessions_open_at(moments: DataFrame, session_log: DataFrame) -> DataFrame:
    """Each row of ``moments`` (with ``ts``) once for every session open at that time.

    Adds ``logon_seq``, ``session_actor`` and ``logon_time``; a moment without sessions
    isn't returned.  A session is open from its logon up to, but not at, its logoff,
    or for good without one.  It is listed under the few stretches of time that cover
    it, and a moment looks under all stretches that hold it, so the join is on equal
    keys whether sessions last for minutes or months.
    """
    begin, end = wall_seconds("logon_time"), wall_seconds("logoff_time")
    last = F.coalesce(F.floor(end / STRETCH_SECONDS) + 1, F.lit(1 << (_LEVELS - 1)).cast("long"))
    listed = session_log.filter(
        F.col("logoff_time").isNull() | (F.col("logon_time") < F.col("logoff_time"))).select(
        "logon_seq", F.col("actor").alias("session_actor"), "logon_time", "logoff_time",
        F.inline(covering_stretches(F.floor(begin / STRETCH_SECONDS), last)))
    place = F.floor(wall_seconds("ts") / STRETCH_SECONDS)
    looked_up = moments.select("*", F.inline(stretches_holding(place, _LEVELS)))
    still_open = (F.col("logon_time") <= F.col("ts")) & (
        F.col("logoff_time").isNull() | (F.col("ts") < F.col("logoff_time")))
    return looked_up.join(listed, ["level", "place"]).filter(still_open).drop(
        "level", "place", "logoff_time")


def sessions_at_breaches(policies: DataFrame, session_log: DataFrame) -> DataFrame:
    """Who was logged on at each event that broke a policy; one row with nulls if nobody was.

    ``policies`` holds ``seq``, ``ts``, ``actor``, ``allowed`` and ``error_code``.
    """
    breaches = policies.filter(~F.col("allowed")).select("seq", "ts", "actor", "error_code")
    found = sessions_open_at(breaches.select("seq", "ts"), session_log).select(
        "seq", "logon_seq", "session_actor", "logon_time")
    return breaches.join(found, "seq", "left").select(
        F.col("seq").alias("breach_seq"), "error_code", "logon_seq", "session_actor",
        F.coalesce(F.col("session_actor") == F.col("actor"), F.lit(False)).alias("same_actor"),
        minutes_between(F.col("logon_time"), F.col("ts")).alias("minutes_open"))


def drops_after_guesses(events: DataFrame, least: int = 3, code: int = BAD_PASSWORD) -> DataFrame:
    """Objects dropped in sessions that began right after ``least`` or more wrong passwords.

    A logon is suspicious if that many wrong passwords of its actor lie between it and
    the actor's previous logon.  Its session lasts until the actor's next logoff,
    whatever logons follow.  Events must be free of copies; they are taken by time,
    then ``seq``.

    Three states lead there: wrong passwords so far, their number at the last logon,
    and the last suspicious logon or logoff.  Each is summed up per hour and carried
    from hour to hour, so a busy actor is worked on by many tasks.
    """
    event, hour = F.col("event"), time_bucket("ts")
    wrong = (event == "SERVERERROR") & F.coalesce(F.col("error_code") == code, F.lit(False))
    steps = with_place(events.filter(event.isin("LOGON", "LOGOFF", "DROP") | wrong).select(
        "seq", "ts", "actor", "event", "error_code", "obj_owner", "obj_name",
        F.struct("ts", "seq").alias("at")), ["actor"], hour)
    counted = running_count(steps, ["actor"], [F.col("at")], wrong, hour, "n_wrong") \
        .filter(event != "SERVERERROR")
    logon = event == "LOGON"
    since = last_before(counted, ["actor"], "at", F.when(logon, F.col("n_wrong")), hour, "n_before")
    n_failed = F.col("n_wrong") - F.coalesce("n_before", F.lit(0))
    entered = F.when(logon & (n_failed >= least), F.struct(F.col("seq").alias("logon_seq"),
                                                           n_failed.alias("n_failed")))
    left = F.when(event == "LOGOFF", F.struct(F.lit(None).cast("long").alias("logon_seq"),
                                              F.lit(None).cast("long").alias("n_failed")))
    state = last_before(since, ["actor"], "at", F.coalesce(entered, left), hour, "session")
    return state.filter((event == "DROP") & F.col("session.logon_seq").isNotNull()).select(
        "seq", "actor", "ts", "obj_owner", "obj_name", "session.logon_seq", "session.n_failed")


def daily_online_time(session_log: DataFrame) -> DataFrame:
    """Minutes logged on per actor and day: of all sessions, and with at least one session open.

    Every closed session is measured by itself, from its own logon, and split at midnight.
    """
    day_seconds = 86_400
    begin, end = wall_seconds("logon_time"), wall_seconds("logoff_time")
    parts = session_log.filter(F.col("logon_time") < F.col("logoff_time")).select(
        "actor", begin.alias("_from"), end.alias("_to"), F.explode(F.sequence(
            F.floor(begin / day_seconds), F.floor((end - 1) / day_seconds))).alias("_day")).select(
        "actor", "_day", F.greatest("_from", F.col("_day") * day_seconds).alias("_from"),
        F.least("_to", (F.col("_day") + 1) * day_seconds).alias("_to"))
    # Sessions with the same times are added up first, so that the window sees each once.
    times = parts.groupBy("actor", "_day", "_from", "_to").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("actor", "_day").orderBy("_from", "_to").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.greatest("_from", F.coalesce(F.max("_to").over(earlier), F.col("_from")))
    spans = times.withColumn("_new", F.greatest(F.col("_to") - start, F.lit(0)))

    def minutes(seconds: Column, kind: str) -> Column:
        return F.round(seconds.cast("decimal(20,0)") / 60, 2).cast(kind)

    return spans.groupBy("actor", "_day").agg(
        minutes(F.sum((F.col("_to") - F.col("_from")) * F.col("_n")), "decimal(28,2)")
        .alias("session_minutes"), minutes(F.sum("_new"), "decimal(18,2)").alias("online_minutes")) \
        .select("actor", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int"))
                .alias("day"), "session_minutes", "online_minutes")
