"""Headcount, payroll and highest salary of every department, kept current from a change feed.

Sums can take a leaver back, a maximum can't.  So the job counts how many employees of
each department earn each salary: a change takes one from the old salary's count and
adds one to the new one's, and the highest salary with a count left is the maximum.
The old salary is that of the employee's last change, not the feed's own before image.
A large department is many counts, never one group of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.streaming.parts import BatchTables, run_batches

_STATE = ("seq", "present", "department_id", "salary")


def _newest(staff: DataFrame) -> DataFrame:
    """The latest known state of every employee; what the table started from has no ``seq``."""
    return staff.groupBy("employee_id").agg(F.max(F.struct(*_STATE)).alias("state")).select(
        "employee_id", "state.*")


def _counts(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy("department_id", "salary").agg(F.sum("n").alias("n")).filter("n != 0")


def _totals(salaries: DataFrame) -> DataFrame:
    return _counts(salaries).groupBy("department_id").agg(
        F.sum("n").alias("n_employees"),
        F.sum(F.col("salary") * F.col("n").cast("decimal(19,0)")).cast("decimal(28,2)").alias("payroll"),
        F.max("salary").alias("top_salary"))


def start_payroll_stream(changes: DataFrame, staff: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Update the totals under ``sink`` with every batch of ``changes`` to ``staff``.

    ``staff`` is read by the first batch only.  Each batch looks up its employees' last
    state in one pass over four columns, so a large staff calls for large batches.
    """

    def update(tables: BatchTables, batch: DataFrame) -> None:
        if not tables.has("staff"):
            start = staff.select("employee_id", F.lit(None).cast("long").alias("seq"),
                                 F.lit(True).alias("present"), "department_id", "salary")
            tables.replace("staff", start)
            tables.replace("salaries", _counts(start.withColumn("n", F.lit(1).cast("long"))))
        came = _newest(batch.select("employee_id", "seq", (F.col("op") != "D").alias("present"),
                                    "after.department_id", "after.salary"))
        known = _newest(tables.read("staff").join(came.select("employee_id"), "employee_id", "left_semi"))
        moved = came.alias("new").join(known.alias("old"), "employee_id", "left").filter(
            "old.seq IS NULL OR new.seq > old.seq").persist()
        steps = moved.select(F.inline(F.array(*[
            F.struct(F.col(f"{side}.present").alias("counts"), F.col(f"{side}.department_id"),
                     F.col(f"{side}.salary"), F.lit(n).cast("long").alias("n"))
            for side, n in (("old", -1), ("new", 1))]))).filter("counts").drop("counts")
        tables.add("salaries", steps, _counts)
        tables.add("staff", moved.select("employee_id", "new.*").select("employee_id", *_STATE), _newest)
        tables.replace("totals", _totals(tables.read("salaries")))
        moved.unpersist()

    return run_batches(changes, update, sink, checkpoint, available_now)


def department_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals (department_id, n_employees, payroll, top_salary) as of the latest batch."""
    return BatchTables(spark, sink).read("totals")
