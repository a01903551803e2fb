"""Jobs over the database event log: DDL policies, audits, failed logins and sessions.

Filters run before the removal of repeated deliveries, so the scan pushes
them down and only matching rows are shuffled by ``seq``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import events as ev
from recordflow.operators import investigation as inv
from recordflow.operators.changes import distinct_by_seq
from recordflow.session import new_output_dir
from recordflow.sources.sinks import (ddl_for, fits_lengths, split_by_fit, write_and_read,
                                      write_table)
from recordflow.sources.tables import read_table

EVENTS_SQL = "SELECT * FROM sys_events QUALIFY row_number() OVER (PARTITION BY seq) = 1"
DDL_LIST = ", ".join(f"'{e}'" for e in ev.DDL_EVENTS)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sys_events")


def _with_events(sql: str) -> str:
    return f"WITH e AS ({EVENTS_SQL})\n{sql}"


# ---------------------------------------------------------------- DDL policies and logs

def ddl_audit_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every DDL event on objects owned by schema HR."""
    return distinct_by_seq(ev.ddl_audit(_events(spark, data_dir), "HR"))


DDL_AUDIT_HR_SQL = _with_events(f"""
SELECT seq, ts AS ddl_time, actor, obj_type, obj_name, event FROM e
WHERE event IN ({DDL_LIST}) AND obj_owner = 'HR'
""")


def table_creation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every creation of a table, in any schema."""
    return distinct_by_seq(ev.table_creation_log(_events(spark, data_dir)))


TABLE_CREATION_LOG_SQL = _with_events("""
SELECT seq, obj_name AS table_name, actor AS created_by, ts AS creation_time FROM e
WHERE event = 'CREATE' AND obj_type = 'TABLE'
""")


def flag_off_hours_alter(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALTERs of HR.EMPLOYEES, flagged outside 8:00 to 18:00."""
    return distinct_by_seq(ev.flag_off_hours_alter(_events(spark, data_dir)))


FLAG_OFF_HOURS_ALTER_SQL = _with_events("""
SELECT seq, actor, ts, CAST(hour(ts) AS INTEGER) AS hour,
       NOT (hour(ts) < 8 OR hour(ts) >= 18) AS allowed,
       CASE WHEN hour(ts) < 8 OR hour(ts) >= 18 THEN -20002 END AS error_code
FROM e WHERE event = 'ALTER' AND obj_owner = 'HR' AND obj_name = 'EMPLOYEES'
""")


def drop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drop of any object."""
    return distinct_by_seq(ev.drop_log(_events(spark, data_dir)))


DROP_LOG_SQL = _with_events("""
SELECT seq, obj_name AS object_name, obj_type AS object_type, actor AS dropped_by,
       ts AS dropped_on
FROM e WHERE event = 'DROP'
""")


def flag_protected_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops flagged when they target the protected name AUDIT_LOG."""
    return distinct_by_seq(ev.flag_protected_drop(_events(spark, data_dir)))


FLAG_PROTECTED_DROP_SQL = _with_events("""
SELECT seq, obj_owner, obj_name, NOT coalesce(obj_name = 'AUDIT_LOG', false) AS allowed,
       CASE WHEN obj_name = 'AUDIT_LOG' THEN -20003 END AS error_code
FROM e WHERE event = 'DROP'
""")


def write_typed_table(spark: SparkSession, df: DataFrame, path: str,
                      lengths: dict[str, int]) -> None:
    """Write ``df`` into a new external table whose text columns are ``varchar(n)``.

    Spark enforces the declared lengths on insert, so the table refuses any
    value that does not fit; callers route such rows elsewhere first.
    """
    name = f"typed_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({ddl_for(df, lengths)}) USING parquet LOCATION '{path}'")
    try:
        df.write.insertInto(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def ddl_event_policies(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Apply both DDL policies and write the schema audit, table-creation and drop logs.

    The drop log takes allowed drops only, and refuses rows whose name or
    type exceed the declared lengths (written apart).
    """
    out = output or new_output_dir(spark, "ddl_event_policies")
    flagged = write_and_read(spark, distinct_by_seq(ev.ddl_policies(_events(spark, data_dir))),
                             "ddl_flags", f"{out}/flags")
    write_table(flagged.filter(F.col("obj_owner") == "HR").select(
        "ts", "actor", "obj_type", "obj_name", "event"), f"{out}/schema_audit")
    write_table(flagged.filter((F.col("event") == "CREATE") & (F.col("obj_type") == "TABLE"))
                .select("obj_name", "actor", "ts"), f"{out}/audit_log")
    drops = flagged.filter((F.col("event") == "DROP") & F.col("allowed")).select(
        F.col("obj_name").alias("object_name"), F.col("obj_type").alias("object_type"),
        F.col("actor").alias("dropped_by"), F.col("ts").alias("dropped_on"))
    lengths = {c: ev.DROP_LOG_LENGTHS[c] for c in ("object_name", "object_type")}
    fits, refused = split_by_fit(drops, lengths)
    write_typed_table(spark, fits, f"{out}/drop_log", lengths)
    write_table(refused, f"{out}/drop_log_refused")
    return flagged.select("seq", "event", "actor", "obj_owner", "obj_name", "allowed",
                          "error_code")


DDL_EVENT_POLICIES_SQL = _with_events(f"""
, f AS (SELECT seq, event, actor, obj_owner, obj_name,
          coalesce(event = 'ALTER' AND obj_owner = 'HR' AND obj_name = 'EMPLOYEES'
                   AND (hour(ts) < 8 OR hour(ts) >= 18), false) AS bad_alter,
          coalesce(event = 'DROP' AND obj_name = 'AUDIT_LOG', false) AS bad_drop
        FROM e WHERE event IN ({DDL_LIST}))
SELECT seq, event, actor, obj_owner, obj_name, NOT (bad_alter OR bad_drop) AS allowed,
       CASE WHEN bad_alter THEN -20002 WHEN bad_drop THEN -20003 END AS error_code
FROM f
""")


def write_declared_log_tables(spark: SparkSession, data_dir: str,
                              output: str | None = None) -> DataFrame:
    """Write the drop log with declared text lengths; rows that don't fit go apart."""
    drops = distinct_by_seq(ev.drop_log(_events(spark, data_dir)))
    checked = drops.withColumn("fits", fits_lengths(ev.DROP_LOG_LENGTHS))
    out = output or new_output_dir(spark, "declared_log_tables")
    stored = write_and_read(spark, checked, "drop_log_checked", f"{out}/checked")
    write_typed_table(spark, stored.filter("fits").drop("seq", "fits"), f"{out}/drop_log",
                      ev.DROP_LOG_LENGTHS)
    write_table(stored.filter(~F.col("fits")), f"{out}/refused")
    return stored.select("seq", "object_name", "object_type", "dropped_by", "dropped_on", "fits")


WRITE_DECLARED_LOG_TABLES_SQL = _with_events("""
SELECT seq, obj_name AS object_name, obj_type AS object_type, actor AS dropped_by,
       ts AS dropped_on,
       (obj_name IS NULL OR length(obj_name) <= 50) AND (obj_type IS NULL OR length(obj_type) <= 30)
       AND (actor IS NULL OR length(actor) <= 30) AS fits
FROM e WHERE event = 'DROP'
""")


# ---------------------------------------------------------------- system events

def startup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every startup with date and time-of-day text."""
    return distinct_by_seq(ev.startup_audit(_events(spark, data_dir)))


STARTUP_AUDIT_SQL = _with_events("""
SELECT seq, event, ts AS event_date, strftime(ts, '%H:%M:%S') AS event_time
FROM e WHERE event = 'STARTUP'
""")


def logon_audit_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logons of schema user HR; logoff columns stay empty."""
    return distinct_by_seq(ev.logon_audit(_events(spark, data_dir), "HR"))


LOGON_AUDIT_HR_SQL = _with_events("""
SELECT seq, event, ts AS logon_date, strftime(ts, '%H:%M:%S') AS logon_time,
       CAST(NULL AS TIMESTAMP) AS logoff_date, CAST(NULL AS VARCHAR) AS logoff_time
FROM e WHERE event = 'LOGON' AND actor = 'HR'
""")


def failed_login_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Failed logins caused by a wrong password, written to the failed-login table."""
    failed = distinct_by_seq(ev.failed_logins(_events(spark, data_dir)))
    return write_and_read(spark, failed, "failed_logins", output)


FAILED_LOGIN_LOG_SQL = _with_events("""
SELECT seq, actor AS username, ts AS attempt_time FROM e
WHERE event = 'SERVERERROR' AND error_code = 1017
""")


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's time as ``DD/MON/YYYY HH:MM:SS`` and ``HH:MM:SS``."""
    return distinct_by_seq(ev.event_times(_events(spark, data_dir)))


FORMAT_EVENT_TIMES_SQL = _with_events("""
SELECT seq, upper(strftime(ts, '%d/%b/%Y %H:%M:%S')) AS long_time,
       strftime(ts, '%H:%M:%S') AS short_time
FROM e
""")


def daily_failed_logins_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins with a wrong password per actor and day."""
    failed = distinct_by_seq(ev.failed_logins(_events(spark, data_dir)))
    return failed.groupBy(F.col("username").alias("actor"),
                          F.to_date("attempt_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_failed"))


DAILY_FAILED_LOGINS_BY_ACTOR_SQL = _with_events("""
SELECT actor, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_failed FROM e
WHERE event = 'SERVERERROR' AND error_code = 1017 GROUP BY actor, CAST(ts AS DATE)
""")


def approx_daily_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct actors per day (relative error about 1%)."""
    return ev.approx_daily_distinct(_events(spark, data_dir))


# ---------------------------------------------------------------- sessions

def _session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions from the logons and logoffs, which are read and freed of copies only once."""
    events = _events(spark, data_dir).filter(F.col("event").isin("LOGON", "LOGOFF")).select(
        "seq", "ts", "actor", "event")
    return ev.sessionize(write_and_read(spark, distinct_by_seq(events), "logons_and_logoffs"))


def user_session_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Pair logons with the next logoff and write the user activity log."""
    return write_and_read(spark, _session_log(spark, data_dir), "user_activity_log", output)


SESSION_LOG_SQL = """
WITH e AS (SELECT seq, ts, actor, event FROM sys_events WHERE event IN ('LOGON', 'LOGOFF')
           QUALIFY row_number() OVER (PARTITION BY seq) = 1),
c AS (SELECT *, coalesce(sum(CASE WHEN event = 'LOGOFF' THEN 1 ELSE 0 END) OVER (
          PARTITION BY actor ORDER BY ts, seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g
      FROM e),
lo AS (SELECT seq AS logon_seq, actor, ts AS logon_time, g FROM c WHERE event = 'LOGON'),
lf AS (SELECT actor, g, ts AS logoff_time FROM c WHERE event = 'LOGOFF'),
lt AS (SELECT actor, g, max(logon_time) AS latest FROM lo GROUP BY actor, g),
sessions AS (
  SELECT lo.logon_seq, lo.actor, lo.logon_time, lf.logoff_time,
         CAST(round(CAST(epoch(lf.logoff_time) - epoch(lt.latest) AS DECIMAL(20,0)) / 60, 2)
              AS DECIMAL(18,2)) AS duration_minutes
  FROM lo LEFT JOIN lf ON lo.actor = lf.actor AND lo.g = lf.g
          LEFT JOIN lt ON lo.actor = lt.actor AND lo.g = lt.g)
"""

USER_SESSION_LOG_SQL = SESSION_LOG_SQL + "SELECT * FROM sessions"


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logons that never saw a logoff."""
    return ev.open_sessions(_session_log(spark, data_dir))


OPEN_SESSIONS_SQL = SESSION_LOG_SQL + """
SELECT logon_seq, actor, logon_time FROM sessions WHERE logoff_time IS NULL
"""


def latest_open_logon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: the most recent logon still open at the end of the log."""
    return ev.latest_open_logon(_session_log(spark, data_dir))


LATEST_OPEN_LOGON_SQL = SESSION_LOG_SQL + """
SELECT actor, arg_max(logon_seq, (logon_time, logon_seq)) AS logon_seq,
       max(logon_time) AS logon_time, CAST(count(*) AS BIGINT) AS n_open
FROM sessions WHERE logoff_time IS NULL GROUP BY actor
"""


def session_totals_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: logons, closed sessions and minutes logged on."""
    return ev.session_totals(_session_log(spark, data_dir))


SESSION_TOTALS_PER_ACTOR_SQL = SESSION_LOG_SQL + """
SELECT actor, CAST(count(*) AS BIGINT) AS n_logons, CAST(count(logoff_time) AS BIGINT)
       AS n_closed, CAST(sum(duration_minutes) AS DECIMAL(28,2)) AS total_minutes
FROM sessions GROUP BY actor
"""


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: estimated median, 90th and 99th percentile session length."""
    return ev.session_duration_quantiles(_session_log(spark, data_dir))


# Exact quantiles, for tests that allow the estimate a relative error.
SESSION_DURATION_QUANTILES_EXACT_SQL = SESSION_LOG_SQL + """
SELECT actor, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(quantile_disc(duration_minutes, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(duration_minutes, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_disc(duration_minutes, 0.99) AS DOUBLE) AS p99
FROM sessions WHERE duration_minutes IS NOT NULL GROUP BY actor
"""

# Exact distinct actors per day, for tests of the estimate.
DAILY_DISTINCT_ACTORS_EXACT_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT actor) AS DOUBLE) AS approx_actors
FROM sys_events GROUP BY CAST(ts AS DATE)
"""


def daily_peak_sessions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per day: the most sessions open at once and when, to plan capacity and licences."""
    log = write_and_read(spark, _session_log(spark, data_dir), "user_activity_log", output)
    return ev.daily_peak_sessions(log, _events(spark, data_dir).agg(F.max("ts").alias("last_ts")))


DAILY_PEAK_SESSIONS_SQL = SESSION_LOG_SQL + """
, days AS (SELECT unnest(generate_series(
             date_trunc('day', (SELECT min(logon_time) FROM sessions)),
             (SELECT max(ts) FROM sys_events), INTERVAL 1 DAY)) AS moment),
steps AS (SELECT logon_time AS moment, 1 AS step FROM sessions
          UNION ALL SELECT logoff_time, -1 FROM sessions WHERE logoff_time IS NOT NULL
          UNION ALL SELECT moment, 0 FROM days),
net AS (SELECT moment, sum(step) AS step FROM steps GROUP BY moment),
levels AS (SELECT moment, sum(step) OVER (ORDER BY moment) AS n FROM net)
SELECT CAST(moment AS DATE) AS day, CAST(n AS BIGINT) AS peak_sessions, moment AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


def failed_login_bursts(spark: SparkSession, data_dir: str, least: int = 5,
                        window_minutes: int = 10) -> DataFrame:
    """Bursts of wrong passwords by one actor in the public database's log, for lock-outs."""
    failed = distinct_by_seq(ev.failed_logins(read_table(spark, data_dir, "login_events")))
    return ev.failed_login_bursts(failed, least, window_minutes * 60)


FAILED_LOGIN_BURSTS_SQL = """
WITH e AS (SELECT DISTINCT seq, actor, ts FROM login_events
           WHERE event = 'SERVERERROR' AND error_code = 1017),
s AS (SELECT *, coalesce(lead(ts, 4) OVER (PARTITION BY actor ORDER BY ts, seq)
                         <= ts + INTERVAL 10 MINUTE, false) AS short FROM e),
l AS (SELECT *, coalesce(bool_or(short) OVER (PARTITION BY actor ORDER BY ts, seq
                         ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), false) AS linked FROM s),
b AS (SELECT *, sum(CASE WHEN linked THEN 0 ELSE 1 END) OVER (
          PARTITION BY actor ORDER BY ts, seq) AS burst FROM l WHERE short OR linked)
SELECT actor, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS n_failed
FROM b GROUP BY actor, burst
"""


# ---------------------------------------------------------------- investigations

def sessions_at_policy_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was logged on at each breach of the DDL policies, for the investigation that follows."""
    policies = distinct_by_seq(ev.ddl_policies(_events(spark, data_dir)).filter(~F.col("allowed")))
    return inv.sessions_at_breaches(policies, user_session_log(spark, data_dir))


SESSIONS_AT_POLICY_BREACH_SQL = SESSION_LOG_SQL + """,
b AS (SELECT DISTINCT seq, ts, actor,
             CAST(CASE event WHEN 'ALTER' THEN -20002 ELSE -20003 END AS INTEGER) AS error_code
      FROM sys_events
      WHERE (event = 'ALTER' AND obj_owner = 'HR' AND obj_name = 'EMPLOYEES'
             AND (hour(ts) < 8 OR hour(ts) >= 18)) OR (event = 'DROP' AND obj_name = 'AUDIT_LOG'))
SELECT b.seq AS breach_seq, error_code, logon_seq, s.actor AS session_actor,
       coalesce(s.actor = b.actor, false) AS same_actor,
       CAST(round(CAST(epoch(b.ts) - epoch(logon_time) AS DECIMAL(20,0)) / 60, 2)
            AS DECIMAL(18,2)) AS minutes_open
FROM b LEFT JOIN sessions s
  ON logon_time <= b.ts AND (logoff_time IS NULL OR b.ts < logoff_time)
"""


def drops_after_guessed_password(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects dropped in a session that began after wrong passwords, a sign of a stolen account."""
    return inv.drops_after_guesses(distinct_by_seq(_events(spark, data_dir)))


DROPS_AFTER_GUESSED_PASSWORD_SQL = _with_events("""
, c AS (SELECT *, sum(CASE WHEN event = 'SERVERERROR' AND error_code = 1017 THEN 1 ELSE 0 END)
              OVER (PARTITION BY actor ORDER BY ts, seq) AS wrong FROM e),
l AS (SELECT *, wrong - coalesce(lag(wrong) OVER (PARTITION BY actor ORDER BY ts, seq), 0) AS n_failed
      FROM c WHERE event = 'LOGON'),
s AS (SELECT actor, ts, seq, n_failed FROM l WHERE n_failed >= 3
      UNION ALL SELECT actor, ts, seq, NULL FROM e WHERE event = 'LOGOFF')
SELECT d.seq, d.actor, d.ts, d.obj_owner, d.obj_name, logon_seq, n_failed
FROM (SELECT d.seq, d.actor, d.ts, d.obj_owner, d.obj_name, s.seq AS logon_seq,
             CAST(s.n_failed AS BIGINT) AS n_failed
      FROM e d JOIN s ON d.actor = s.actor AND (s.ts, s.seq) < (d.ts, d.seq) WHERE d.event = 'DROP'
      QUALIFY row_number() OVER (PARTITION BY d.seq ORDER BY s.ts DESC, s.seq DESC) = 1) d
WHERE n_failed IS NOT NULL
""".lstrip())


def daily_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each user was logged on each day, every session measured by itself, to bill usage."""
    return inv.daily_online_time(_session_log(spark, data_dir))
