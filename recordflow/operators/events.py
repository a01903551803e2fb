"""Schema, system and session triggers re-expressed over a database event log.

An event log row has ``seq`` (arrival order), ``ts`` (wall-clock event
time), ``actor``, ``event`` and, for DDL, the object's type, owner and
name; server errors carry ``error_code``.  Policies that a trigger would
enforce by raising are reported as data: ``allowed`` and ``error_code``.

Sessions pair each actor's logons with the next logoff.  The pairing needs
a running count per actor; since one actor may hold a large share of the
log, the count is computed per (actor, hour) and shifted by the totals of
earlier hours, so no actor is ever gathered into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import long_time, short_time, wall_seconds
from recordflow.operators.ordering import running_count

# Event names that count as DDL.
DDL_EVENTS = ["CREATE", "ALTER", "DROP", "TRUNCATE", "GRANT", "RENAME", "COMMENT"]

OFF_HOURS_ERROR = -20002
PROTECTED_DROP_ERROR = -20003
BAD_PASSWORD = 1017

# Declared lengths of the drop log's text columns.
DROP_LOG_LENGTHS = {"object_name": 50, "object_type": 30, "dropped_by": 30}


def is_ddl(event: Column | str = "event") -> Column:
    c = F.col(event) if isinstance(event, str) else event
    return c.isin(*DDL_EVENTS)


def ddl_audit(events: DataFrame, owner: str) -> DataFrame:
    """Every DDL event on objects of one schema (owner compared exactly)."""
    return events.filter(is_ddl() & (F.col("obj_owner") == owner)).select(
        "seq", F.col("ts").alias("ddl_time"), "actor", "obj_type", "obj_name", "event")


def table_creation_log(events: DataFrame) -> DataFrame:
    """Creations of tables (``obj_type`` exactly ``TABLE``) in any schema."""
    return events.filter((F.col("event") == "CREATE") & (F.col("obj_type") == "TABLE")).select(
        "seq", F.col("obj_name").alias("table_name"), F.col("actor").alias("created_by"),
        F.col("ts").alias("creation_time"))


def off_hours(ts: Column | str = "ts", start: int = 8, end: int = 18) -> Column:
    """True outside ``[start, end)`` on the wall clock."""
    h = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    return (h < start) | (h >= end)


def off_hours_alter(owner: str = "HR", name: str = "EMPLOYEES", start: int = 8,
                    end: int = 18) -> Column:
    """An ALTER of one object outside business hours."""
    return ((F.col("event") == "ALTER") & (F.col("obj_owner") == owner)
            & (F.col("obj_name") == name) & off_hours("ts", start, end))


def protected_drop(names: Sequence[str] = ("AUDIT_LOG",)) -> Column:
    """A DROP of a protected name, whatever its owner or type; names compare exactly."""
    return (F.col("event") == "DROP") & F.col("obj_name").isin(*names)


def flag_off_hours_alter(events: DataFrame, owner: str = "HR", name: str = "EMPLOYEES",
                         start: int = 8, end: int = 18) -> DataFrame:
    """ALTER events of one object, with the hour and whether the policy allows them."""
    alters = events.filter((F.col("event") == "ALTER") & (F.col("obj_owner") == owner)
                           & (F.col("obj_name") == name))
    bad = off_hours("ts", start, end)
    return alters.select("seq", "actor", "ts", F.hour("ts").alias("hour"),
                         (~bad).alias("allowed"),
                         F.when(bad, F.lit(OFF_HOURS_ERROR)).cast("int").alias("error_code"))


def flag_protected_drop(events: DataFrame, names: Sequence[str] = ("AUDIT_LOG",)) -> DataFrame:
    """DROP events, with whether the protected-name policy allows them."""
    drops = events.filter(F.col("event") == "DROP")
    bad = F.coalesce(F.col("obj_name").isin(*names), F.lit(False))
    return drops.select("seq", "obj_owner", "obj_name", (~bad).alias("allowed"),
                        F.when(bad, F.lit(PROTECTED_DROP_ERROR)).cast("int").alias("error_code"))


def ddl_policies(events: DataFrame) -> DataFrame:
    """Every DDL event with ``allowed`` and ``error_code`` under both policies."""
    alter_bad = F.coalesce(off_hours_alter(), F.lit(False))
    drop_bad = F.coalesce(protected_drop(), F.lit(False))
    code = F.when(alter_bad, F.lit(OFF_HOURS_ERROR)).when(drop_bad, F.lit(PROTECTED_DROP_ERROR))
    return events.filter(is_ddl()).select(
        "seq", "ts", "event", "actor", "obj_type", "obj_owner", "obj_name",
        (~(alter_bad | drop_bad)).alias("allowed"), code.cast("int").alias("error_code"))


def drop_log(events: DataFrame) -> DataFrame:
    """Every drop: name, type, user and time."""
    return events.filter(F.col("event") == "DROP").select(
        "seq", F.col("obj_name").alias("object_name"), F.col("obj_type").alias("object_type"),
        F.col("actor").alias("dropped_by"), F.col("ts").alias("dropped_on"))


def startup_audit(events: DataFrame) -> DataFrame:
    """Startups with date and time-of-day text."""
    return events.filter(F.col("event") == "STARTUP").select(
        "seq", "event", F.col("ts").alias("event_date"), short_time("ts").alias("event_time"))


def logon_audit(events: DataFrame, user: str) -> DataFrame:
    """One schema user's logons with date and time text; logoff columns stay empty."""
    return events.filter((F.col("event") == "LOGON") & (F.col("actor") == user)).select(
        "seq", "event", F.col("ts").alias("logon_date"), short_time("ts").alias("logon_time"),
        F.lit(None).cast("timestamp_ntz").alias("logoff_date"),
        F.lit(None).cast("string").alias("logoff_time"))


def failed_logins(events: DataFrame, code: int = BAD_PASSWORD) -> DataFrame:
    """Server errors with the given code (a wrong password by default)."""
    return events.filter((F.col("event") == "SERVERERROR") & (F.col("error_code") == code)) \
        .select("seq", F.col("actor").alias("username"), F.col("ts").alias("attempt_time"))


def event_times(events: DataFrame) -> DataFrame:
    """Report renderings of each event time."""
    return events.select("seq", long_time("ts").alias("long_time"),
                         short_time("ts").alias("short_time"))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole-second difference in minutes, rounded half away from zero to 2 places."""
    seconds = (wall_seconds(end) - wall_seconds(start)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(60), 2).cast("decimal(18,2)")


def time_bucket(ts: Column | str, seconds: int = 3600) -> Column:
    """Number of the fixed stretch of wall-clock time that holds ``ts``."""
    return F.floor(wall_seconds(ts) / F.lit(seconds)).cast("long")


def sessionize(events: DataFrame, duration: str = "shared") -> DataFrame:
    """The user activity log: one row per logon, closed by the actor's next logoff.

    Per actor, LOGON and LOGOFF events are taken in order of ``ts`` then
    ``seq``.  A logoff closes every open logon of its actor, all with the
    logoff time and the same duration, measured from the latest open logon; with
    ``duration="own"`` each is measured from its own logon.
    A logoff with nothing open is ignored; logons never closed keep null
    logoff time and duration.

    Logons between the k-th and (k+1)-th logoff of an actor form a group that
    logoff k+1 closes, so the job needs only a running count of logoffs (split
    by hour for hot actors), one aggregate per group and one equi-join.
    """
    ev = events.filter(F.col("event").isin("LOGON", "LOGOFF")).select("seq", "ts", "actor",
                                                                      "event")
    is_off = F.col("event") == "LOGOFF"
    counted = running_count(ev, ["actor"], [F.col("ts"), F.col("seq")], is_off, time_bucket("ts"),
                            "_grp")
    closed = (counted.groupBy("actor", "_grp")
              .agg(F.max(F.when(~is_off, F.col("ts"))).alias("_latest"),
                   F.max(F.when(is_off, F.col("ts"))).alias("logoff_time"))
              .filter("_latest IS NOT NULL AND logoff_time IS NOT NULL")
              .select("actor", "_grp", "logoff_time",
                      minutes_between(F.col("_latest"), F.col("logoff_time"))
                      .alias("duration_minutes")))
    if duration not in ("shared", "own"):
        raise ValueError("duration is 'shared' or 'own'")
    minutes = F.col("duration_minutes") if duration == "shared" else minutes_between(
        F.col("ts"), F.col("logoff_time"))
    return counted.filter(~is_off).join(closed, ["actor", "_grp"], "left").select(
        F.col("seq").alias("logon_seq"), "actor", F.col("ts").alias("logon_time"), "logoff_time",
        minutes.alias("duration_minutes"))


def open_sessions(session_log: DataFrame) -> DataFrame:
    """Logons that never saw a logoff."""
    return session_log.filter(F.col("logoff_time").isNull()).select(
        "logon_seq", "actor", "logon_time")


def latest_open_logon(session_log: DataFrame) -> DataFrame:
    """Per actor with open logons: the most recent one and how many are open."""
    return (open_sessions(session_log).groupBy("actor")
            .agg(F.max(F.struct("logon_time", "logon_seq")).alias("_l"),
                 F.count(F.lit(1)).alias("n_open"))
            .select("actor", F.col("_l.logon_seq").alias("logon_seq"),
                    F.col("_l.logon_time").alias("logon_time"), "n_open"))


def session_totals(session_log: DataFrame) -> DataFrame:
    """Per actor: logons, closed sessions and total minutes of closed sessions."""
    return session_log.groupBy("actor").agg(
        F.count(F.lit(1)).alias("n_logons"),
        F.count("logoff_time").alias("n_closed"),
        F.sum("duration_minutes").cast("decimal(28,2)").alias("total_minutes"))


def session_duration_quantiles(session_log: DataFrame, error: float = 0.01) -> DataFrame:
    """Per actor: closed sessions and estimated median, 90th and 99th percentile length.

    Lengths are counted in bands whose ends differ by the factor ``1 + error``,
    so an estimate is never off by more than that share of the exact value,
    however large the group or wide the gaps.  Zero has its own band.  An actor
    has at most a few thousand bands.
    """
    minutes = F.col("duration_minutes").cast("double")
    band = F.when(minutes > 0, F.floor(F.log(minutes) / F.log(F.lit(1 + error))))
    bands = (session_log.filter(minutes.isNotNull())
             .groupBy("actor", band.alias("_band"))
             .agg(F.count(F.lit(1)).alias("_n"), F.max(minutes).alias("_top")))
    actor = Window.partitionBy("actor")
    ranked = bands.select(
        "actor", "_top", F.sum("_n").over(actor).alias("_total"),
        F.sum("_n").over(actor.orderBy(F.col("_band").asc_nulls_first())).alias("_upto"))
    return ranked.groupBy("actor").agg(
        F.max("_total").alias("n_sessions"),
        *[F.min(F.when(F.col("_upto") * 100 >= F.col("_total") * p, F.col("_top"))).alias(f"p{p}")
          for p in (50, 90, 99)])


def daily_peak_sessions(session_log: DataFrame, last_time: DataFrame) -> DataFrame:
    """Per calendar day: the most sessions open at once and the first time they were.

    ``last_time`` holds the end of the log in one row and one column.  Openings
    and closings are netted per second, so a day has at most 86,400 rows to add
    up however many sessions it saw, and a session that ends as another begins
    doesn't overlap it.
    """
    steps = session_log.select(F.col("logon_time").alias("at"), F.lit(1).alias("step")).unionAll(
        session_log.filter(F.col("logoff_time").isNotNull())
        .select("logoff_time", F.lit(-1)))
    end = F.to_date(F.col(last_time.columns[0]))
    days = (session_log.agg(F.to_date(F.min("logon_time")).alias("_first"))
            .join(F.broadcast(last_time))
            .select(F.explode(F.sequence("_first", end)).alias("_day")))
    # Every day starts with a row at midnight, which holds the sessions begun before.
    midnights = days.select(F.col("_day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("step"))
    net = steps.unionAll(midnights).groupBy("at").agg(F.sum("step").alias("step")) \
        .withColumn("day", F.to_date("at"))
    carried = net.groupBy("day").agg(F.sum("step").alias("_net")).select(
        F.col("day").alias("_d"), (F.sum("_net").over(Window.orderBy("day")) - F.col("_net"))
        .alias("_before"))
    within = Window.partitionBy("day").orderBy("at")
    levels = net.withColumn("_inner", F.sum("step").over(within)) \
        .join(carried, F.col("day") == F.col("_d")) \
        .withColumn("_open", F.col("_before") + F.col("_inner"))
    return levels.groupBy("day").agg(
        F.max("_open").alias("peak_sessions"),
        F.min_by("at", F.struct(-F.col("_open"), F.col("at"))).alias("peak_at"))


def failed_login_bursts(failed: DataFrame, least: int = 5, window_seconds: int = 600) -> DataFrame:
    """Runs of failed logins in which ``least`` or more fall within one window of time.

    Two failures of one actor are linked when some stretch of ``window_seconds``,
    both ends included, holds them and at least ``least`` failures in all; a burst
    is everything linked, directly or through others.  Each stretch of ``least``
    failures in a row that is short enough links its members, so a look at the
    neighbours settles each failure.

    An actor's failures are split by fixed stretches of time.  Failures within one
    window of a stretch's ends are copied into the next one as context, so a
    guessing attack on one account spreads over many tasks.  Expects ``seq``,
    ``username`` and ``attempt_time``; ``least`` must be 2 or more.
    """
    if least < 2:
        raise ValueError("a burst needs two failures or more")
    width = max(3600, window_seconds)
    at = wall_seconds("attempt_time")
    home = F.floor(at / width)
    spread = failed.select(
        "seq", F.col("username").alias("actor"), "attempt_time", at.alias("_at"),
        home.alias("_home"),
        F.explode(F.sequence(F.floor((at - window_seconds) / width),
                             F.floor((at + window_seconds) / width))).alias("_part"))
    order = Window.partitionBy("actor", "_part").orderBy("_at", "seq")
    short = F.coalesce(F.lead("_at", least - 1).over(order) - F.col("_at") <= window_seconds,
                       F.lit(False))
    marked = (spread.withColumn("_short", short)
              .withColumn("_linked", F.coalesce(
                  F.max("_short").over(order.rowsBetween(1 - least, -1)), F.lit(False)))
              .filter(F.col("_part") == F.col("_home"))
              .filter(F.col("_short") | F.col("_linked")))
    numbered = running_count(marked, ["actor"], [F.col("_at"), F.col("seq")], ~F.col("_linked"),
                             F.col("_home"), "_burst", inclusive=True)
    return numbered.groupBy("actor", "_burst").agg(
        F.min("attempt_time").alias("started_at"), F.max("attempt_time").alias("ended_at"),
        F.count(F.lit(1)).alias("n_failed")).drop("_burst")


def approx_daily_distinct(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar day: an estimate of the number of distinct actors (HyperLogLog++)."""
    return events.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("actor", rsd).cast("double").alias("approx_actors"))
