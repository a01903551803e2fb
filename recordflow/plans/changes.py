"""Jobs over the employee change feed: audit, replica, bonuses, guards, archives, checks.

Every job first drops repeated deliveries (rows with equal ``seq``), then
filters, which Spark pushes to the scan.  Jobs with several outputs write
the deduplicated feed once and derive every output from that stored copy,
so no output recomputes the feed and all outputs agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import changes as ch
from recordflow.operators import replicas as rep
from recordflow.operators.staffing import monthly_staffing
from recordflow.session import new_output_dir
from recordflow.sources.sinks import write_and_read, write_table
from recordflow.sources.tables import read_table

IMAGE_COLS = ["first_name", "last_name", "salary", "commission_pct", "job_id", "department_id"]

DEDUPED_FEED_SQL = "SELECT * FROM emp_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_changes")


def _with_feed(sql: str) -> str:
    return f"WITH c AS ({DEDUPED_FEED_SQL})\n{sql}"


def audit_trail(spark: SparkSession, data_dir: str, field: str = "last_name") -> DataFrame:
    """Audit rows: new and old value of one field, user, time and operation name."""
    return ch.distinct_by_seq(ch.audit_trail(_feed(spark, data_dir), field))


AUDIT_TRAIL_SQL = _with_feed("""
SELECT seq, after.last_name AS new_value, before.last_name AS old_value, actor,
       ts AS changed_at,
       CASE op WHEN 'I' THEN 'Insert' WHEN 'U' THEN 'Update' WHEN 'D' THEN 'Delete' END
         AS operation
FROM c
""")


def replica_sync(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Apply the feed to a backup of the staff table and write the new replica."""
    replica = read_table(spark, data_dir, "employees").select("employee_id", *IMAGE_COLS)
    # The latest change of a key is the same with or without repeated deliveries.
    synced = ch.sync_replica(replica, _feed(spark, data_dir), "employee_id")
    return write_and_read(spark, synced, "employee_replica", output)


REPLICA_SYNC_SQL = _with_feed("""
, l AS (SELECT employee_id, op, after FROM c
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC) = 1)
SELECT employee_id, first_name, last_name, salary, commission_pct, job_id, department_id
FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM l)
UNION ALL
SELECT employee_id, after.first_name, after.last_name, after.salary, after.commission_pct,
       after.job_id, after.department_id
FROM l WHERE op <> 'D'
""")


def bonus_on_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dated bonus of ten percent of salary for every inserted employee."""
    return ch.distinct_by_seq(ch.bonus_on_insert(_feed(spark, data_dir)))


BONUS_ON_INSERT_SQL = _with_feed("""
SELECT seq, employee_id, CAST(round(after.salary * 0.10, 0) AS BIGINT) AS bonus,
       ts AS bonus_date
FROM c WHERE op = 'I'
""")


def guard_salary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update checked against the 10,000 salary cap."""
    return ch.distinct_by_seq(ch.guard_updates(_feed(spark, data_dir)))


GUARD_SALARY_UPDATES_SQL = _with_feed("""
SELECT seq, stmt_id, employee_id, NOT coalesce(after.salary > 10000, false) AS accepted,
       CASE WHEN after.salary > 10000 THEN -20001 END AS error_code
FROM c WHERE op = 'U'
""")


def archive_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, names, salary and job of every deleted employee, with who and when."""
    return ch.distinct_by_seq(ch.archive_deletes(_feed(spark, data_dir)))


ARCHIVE_DELETES_SQL = _with_feed("""
SELECT seq, employee_id, before.first_name AS first_name, before.last_name AS last_name,
       before.salary AS salary, before.job_id AS job_id, actor AS deleted_by, ts AS deleted_on
FROM c WHERE op = 'D'
""")


def statement_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed by each statement."""
    return ch.statement_row_counts(ch.distinct_by_seq(
        _feed(spark, data_dir).select("seq", "stmt_id", "actor", "ts"))).select(
        "stmt_id", "actor", "ts", "n_rows")


STATEMENT_ROW_COUNTS_SQL = _with_feed("""
SELECT stmt_id, min(actor) AS actor, min(ts) AS ts, CAST(count(*) AS BIGINT) AS n_rows
FROM c GROUP BY stmt_id
""")


def employee_change_triggers(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Run all row triggers over the feed, statement by statement.

    A statement with an update over the salary cap is refused whole.  From
    accepted statements the job writes bonus rows (inserts), the
    deleted-employee archive (deletes) and audit rows (all changes); rows of
    refused statements are written apart.  Returns one summary row per
    statement.
    """
    out = output or new_output_dir(spark, "employee_change_triggers")
    feed = write_and_read(spark, ch.distinct_by_seq(_feed(spark, data_dir)), "feed",
                          f"{out}/feed")
    refused = ch.refused_statements(feed)
    accepted = feed.join(refused, "stmt_id", "left_anti")
    write_table(ch.bonus_on_insert(accepted).drop("seq"), f"{out}/employee_bonus")
    write_table(ch.archive_deletes(accepted).drop("seq"), f"{out}/deleted_employees_log")
    write_table(accepted.select("seq", "before", "after", "actor", "ts",
                                ch.operation_name().alias("operation")), f"{out}/audit")
    write_table(feed.join(refused, "stmt_id", "left_semi"), f"{out}/refused")
    summary = ch.statement_summary(feed, refused)
    return summary.select("stmt_id", "n_rows", "n_inserts", "n_updates", "n_deletes", "accepted")


EMPLOYEE_CHANGE_TRIGGERS_SQL = _with_feed("""
SELECT stmt_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE op = 'I') AS BIGINT) AS n_inserts,
       CAST(count(*) FILTER (WHERE op = 'U') AS BIGINT) AS n_updates,
       CAST(count(*) FILTER (WHERE op = 'D') AS BIGINT) AS n_deletes,
       NOT coalesce(bool_or(op = 'U' AND after.salary > 10000), false) AS accepted
FROM c GROUP BY stmt_id
""")


def validate_change_feed(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Load the feed with its declared schema and quarantine invalid rows.

    Valid rows go to the clean feed, invalid ones with their reason to a
    quarantine table; the result lists the invalid rows.
    """
    out = output or new_output_dir(spark, "validate_change_feed")
    feed = ch.distinct_by_seq(_feed(spark, data_dir))
    checked = ch.validate_feed(feed, read_table(spark, data_dir, "employees"), "employee_id")
    stored = write_and_read(spark, checked, "checked", f"{out}/checked")
    write_table(stored.filter(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    write_table(stored.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return stored.filter(F.col("reason").isNotNull()).select("seq", "employee_id", "reason")


VALIDATE_CHANGE_FEED_SQL = _with_feed("""
, s AS (SELECT *,
          CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
               WHEN (op = 'I' AND (after IS NULL OR before IS NOT NULL))
                 OR (op = 'D' AND (before IS NULL OR after IS NOT NULL))
                 OR (op = 'U' AND (after IS NULL OR before IS NULL)) THEN 'bad_image'
          END AS shape
        FROM c),
h AS (SELECT *, last_value(CASE WHEN shape IS NULL AND op IN ('I', 'D') THEN op END
                           IGNORE NULLS) OVER (PARTITION BY employee_id ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_op
      FROM s),
p AS (SELECT *, CASE WHEN last_op IS NULL
                     THEN employee_id IN (SELECT employee_id FROM employees)
                     ELSE last_op = 'I' END AS present
      FROM h),
r AS (SELECT seq, employee_id,
             coalesce(shape, CASE WHEN (op = 'I' AND present)
                                    OR (op IN ('U', 'D') AND NOT present)
                                  THEN 'bad_history' END) AS reason
      FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
""")


def salary_history_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: salary changes, first old salary and last new salary."""
    updates = _feed(spark, data_dir).filter(F.col("op") == "U").select(
        "seq", "op", "employee_id", *[F.struct(F.col(f"{image}.salary").alias("salary")).alias(image)
                                      for image in ("before", "after")])
    return ch.salary_history(ch.distinct_by_seq(updates))


SALARY_HISTORY_PER_EMPLOYEE_SQL = _with_feed("""
, u AS (SELECT employee_id, seq, before.salary AS old_s, after.salary AS new_s FROM c
        WHERE op = 'U' AND after.salary IS DISTINCT FROM before.salary),
w AS (SELECT employee_id,
             count(*) OVER (PARTITION BY employee_id) AS n,
             first_value(old_s) OVER (PARTITION BY employee_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_salary,
             last_value(new_s) OVER (PARTITION BY employee_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_salary
      FROM u)
SELECT DISTINCT employee_id, CAST(n AS BIGINT) AS n_changes, first_salary, last_salary FROM w
""")


def insert_new_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every insert of the feed to the staff table; missing columns are null."""
    cols = ["first_name", "last_name", "salary", "job_id", "department_id"]
    existing = read_table(spark, data_dir, "employees").select(
        "employee_id", *cols, F.lit("existing").alias("origin"),
        F.lit(None).cast("bigint").alias("src_seq"))
    hires = _feed(spark, data_dir).filter(F.col("op") == "I").select(
        "employee_id", *[F.col(f"after.{c}").alias(c) for c in cols],
        F.lit("inserted").alias("origin"), F.col("seq").alias("src_seq"))
    return existing.unionByName(hires.dropDuplicates(["src_seq"]))


INSERT_NEW_HIRES_SQL = _with_feed("""
SELECT employee_id, first_name, last_name, salary, job_id, department_id,
       'existing' AS origin, CAST(NULL AS BIGINT) AS src_seq
FROM employees
UNION ALL
SELECT employee_id, after.first_name, after.last_name, after.salary, after.job_id,
       after.department_id, 'inserted', seq
FROM c WHERE op = 'I'
""")


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp each change with the current user and time where none was recorded.

    ``stamped`` tells which rows received a stamp; recorded values are kept.
    """
    feed = ch.distinct_by_seq(_feed(spark, data_dir)).select("seq", "employee_id", "op", "actor", "ts")
    return ch.stamp_audit(feed)


def emp_dept_view_insert(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Insert new hires through the employee-department view.

    Each insert of the feed is a view row.  A row without a department is
    rejected.  A department missing from ``departments`` is created by its
    first row (by ``seq``) as ``Dept <id>``; existing names never change.
    Every accepted row adds an employee with the derived email, job
    ``IT_PROG`` and hire date = change time.  Created departments, added
    employees and rejected rows are written.
    """
    rows = _feed(spark, data_dir).filter(F.col("op") == "I").select(
        "seq", "employee_id", F.col("after.first_name").alias("first_name"),
        F.col("after.last_name").alias("last_name"), F.col("after.salary").alias("salary"),
        F.col("after.department_id").alias("department_id"), "ts")
    rows = ch.distinct_by_seq(rows).withColumn("department_name",
                                               F.concat(F.lit("Dept "), F.col("department_id").cast("string")))
    accepted = rows.filter(F.col("department_id").isNotNull())
    depts = read_table(spark, data_dir, "departments").select("department_id")
    created = (accepted.join(depts, "department_id", "left_anti")
               .groupBy("department_id").agg(F.min("seq").alias("_first_seq")))
    email = F.upper(F.concat_ws("", F.substring("first_name", 1, 1), F.col("last_name")))
    decided = (rows.join(created, "department_id", "left")
               .withColumn("status", F.when(F.col("department_id").isNull(), F.lit("rejected"))
                           .otherwise(F.lit("ok")))
               .withColumn("email", F.when(F.col("status") == "ok", email))
               .withColumn("dept_created", F.coalesce(F.col("seq") == F.col("_first_seq"),
                                                      F.lit(False))))
    out = output or new_output_dir(spark, "emp_dept_view_insert")
    stored = write_and_read(spark, decided.drop("_first_seq"), "view_rows", f"{out}/view_rows")
    write_table(stored.filter("dept_created").select("department_id", "department_name"),
                f"{out}/departments_created")
    write_table(stored.filter(F.col("status") == "ok").select(
        "employee_id", "first_name", "last_name", "email", F.col("ts").alias("hire_date"),
        F.lit("IT_PROG").alias("job_id"), "salary", "department_id"), f"{out}/employees_added")
    write_table(stored.filter(F.col("status") == "rejected"), f"{out}/rejected")
    return stored.select("seq", "employee_id", "email", "dept_created", "status")


EMP_DEPT_VIEW_INSERT_SQL = _with_feed("""
, v AS (SELECT seq, employee_id, after.first_name AS fn, after.last_name AS ln,
               after.department_id AS did FROM c WHERE op = 'I'),
nd AS (SELECT did, min(seq) AS s FROM v
       WHERE did IS NOT NULL AND did NOT IN (SELECT department_id FROM departments)
       GROUP BY did)
SELECT v.seq, v.employee_id,
       CASE WHEN v.did IS NOT NULL
            THEN upper(coalesce(substr(v.fn, 1, 1), '') || coalesce(v.ln, '')) END AS email,
       coalesce(v.seq = nd.s, false) AS dept_created,
       CASE WHEN v.did IS NULL THEN 'rejected' ELSE 'ok' END AS status
FROM v LEFT JOIN nd ON v.did = nd.did
""")


def employee_history_as_of(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """The staff table as it was at a wall-clock time, to audit what a report saw then."""
    start = read_table(spark, data_dir, "employees").select("employee_id", *IMAGE_COLS)
    until = _feed(spark, data_dir).filter(F.col("ts") <= F.lit(as_of.isoformat(" "))
                                          .cast("timestamp_ntz"))
    return ch.sync_replica(start, until, "employee_id")


EMPLOYEE_HISTORY_AS_OF_SQL = """
WITH l AS (SELECT employee_id, op, after FROM emp_changes WHERE ts <= '2026-07-01'
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC) = 1)
SELECT employee_id, first_name, last_name, salary, commission_pct, job_id, department_id
FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM l)
UNION ALL
SELECT employee_id, after.first_name, after.last_name, after.salary, after.commission_pct,
       after.job_id, after.department_id
FROM l WHERE op <> 'D'
"""


def compact_employee_changes(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """One change per employee, written apart, so a replica catches up without the whole feed."""
    feed = ch.distinct_by_seq(_feed(spark, data_dir).select("seq", "op", "employee_id", "after"))
    compact = ch.compact_changes(feed, "employee_id").select(
        "employee_id", "op", "last_seq", "n_changes", *[F.col(f"after.{c}") for c in IMAGE_COLS])
    return write_and_read(spark, compact, "employee_changes_compacted", output)


COMPACT_EMPLOYEE_CHANGES_SQL = _with_feed("""
, g AS (SELECT employee_id, arg_min(op, seq) AS first_op, arg_max(op, seq) AS last_op,
               max(seq) AS last_seq, CAST(count(*) AS BIGINT) AS n_changes
        FROM c GROUP BY employee_id)
SELECT g.employee_id, CASE WHEN last_op = 'D' THEN 'D' WHEN first_op = 'I' THEN 'I' ELSE 'U' END
         AS op, last_seq, n_changes, after.first_name, after.last_name, after.salary,
       after.commission_pct, after.job_id, after.department_id
FROM g JOIN c ON c.seq = g.last_seq
""")


def replica_repair(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Where a staff replica that missed a month departs from its source; writes the repaired replica.

    The replica is the staff table as it was at the start of December.
    """
    source = replica_sync(spark, data_dir)
    replica = write_and_read(spark, employee_history_as_of(spark, data_dir, dt.datetime(2026, 12, 1)),
                             "stale_replica")
    found = write_and_read(spark, rep.differences(source, replica, "employee_id"), "replica_differences")
    write_and_read(spark, rep.repaired(source, replica, found, "employee_id"), "repaired_replica", output)
    return found


REPLICA_REPAIR_SQL = f"""
WITH source AS ({REPLICA_SYNC_SQL}),
replica AS ({EMPLOYEE_HISTORY_AS_OF_SQL.replace("2026-07-01", "2026-12-01")}),
d AS (SELECT coalesce(s.employee_id, r.employee_id) AS employee_id,
             CASE WHEN r.employee_id IS NULL THEN 'missing' WHEN s.employee_id IS NULL THEN 'extra'
                  ELSE 'different' END AS status,
             concat_ws(',', {", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM r.{c} THEN '{c}' END"
                                       for c in IMAGE_COLS)}) AS columns
      FROM source s FULL JOIN replica r ON s.employee_id = r.employee_id)
SELECT employee_id, status, CASE WHEN status = 'different' THEN columns END AS columns
FROM d WHERE status <> 'different' OR columns <> ''
"""


def employee_versions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The staff history, one row per version of an employee with the time it was valid."""
    start = read_table(spark, data_dir, "employees").select("employee_id", *IMAGE_COLS)
    versions = rep.versions(start, ch.distinct_by_seq(_feed(spark, data_dir)), "employee_id")
    return write_and_read(spark, versions, "employee_versions", output)


def monthly_department_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department's headcount, payroll, arrivals and departures per month, for month-end reports."""
    return monthly_staffing(read_table(spark, data_dir, "employees"), _feed(spark, data_dir), "employee_id")
