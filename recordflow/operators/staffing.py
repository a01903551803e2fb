"""Monthly headcount and payroll of departments, from a staff table and its changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_staffing(staff: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """One row per month and department with staff at the month's start or end.

    The staff at a month's end has every change whose time lies in that month or
    earlier, the one with the highest ``seq`` last.  ``n_joined`` and ``n_left`` compare
    it with the end of the month before, so who comes and goes within a month counts in
    neither.  Without changes there are no months.  Each employee's months are reduced to moves between departments, which are
    then added up over time.  Copies of a change don't matter.
    """
    def row(seq: Column, present: Column, dept: str, pay: str) -> Column:
        return F.struct(seq.alias("seq"), present.alias("present"), F.col(dept).alias("dept"),
                        F.col(pay).alias("pay"))

    months = changes.select(key, F.trunc("ts", "MM").alias("month"), row(
        F.col("seq"), F.col("op") != "D", "after.department_id", "after.salary").alias("state"))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    start = staff.select(key, F.lit(None).cast("date").alias("month"), row(
        F.lit(-1).cast("long"), F.lit(True), "department_id", "salary").alias("state"))
    by_month = Window.partitionBy(key).orderBy(F.col("month").asc_nulls_first())
    ends = start.unionAll(months).groupBy(key, "month").agg(F.max("state").alias("state")) \
        .withColumn("now", F.max("state").over(by_month)).withColumn("was", F.lag("now").over(by_month))

    here, before = F.col("now.present"), F.coalesce("was.present", F.lit(False))
    stayed = here & before & F.col("now.dept").eqNullSafe(F.col("was.dept"))

    def side(state: str, sign: int, counts: Column) -> Column:
        pay = F.col(f"{state}.pay")
        return F.when(counts, F.struct(
            F.col(f"{state}.dept").alias("department_id"), F.lit(sign).alias("n"), (pay * sign).alias("pay"),
            F.when(pay.isNotNull(), sign).otherwise(0).alias("paid"), (~stayed).cast("int").alias("moved")))

    moves = ends.select("month", F.inline(F.array_compact(F.array(side("now", 1, here), side("was", -1, before)))))
    net = moves.groupBy("month", "department_id").agg(
        F.sum("n").alias("n"), F.sum("pay").alias("pay"), F.sum("paid").alias("paid"),
        F.sum(F.when(F.col("n") > 0, F.col("moved"))).alias("joined"),
        F.sum(F.when(F.col("n") < 0, F.col("moved"))).alias("gone"))
    calendar = moves.select("department_id").distinct().select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"), "department_id")
    every = net.unionByName(calendar, allowMissingColumns=True).groupBy("month", "department_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "pay", "paid", "joined", "gone")])
    so_far = Window.partitionBy("department_id").orderBy(F.col("month").asc_nulls_first())
    totals = every.select("month", "department_id", "n", "joined", "gone", *[
        F.sum(c).over(so_far).alias(f"all_{c}") for c in ("n", "pay", "paid")])
    return totals.filter("month IS NOT NULL AND (all_n > 0 OR all_n - n > 0)").select(
        "month", "department_id", F.col("all_n").alias("n_employees"),
        F.when(F.col("all_paid") > 0, F.col("all_pay")).cast("decimal(28,2)").alias("payroll"),
        F.col("joined").cast("long").alias("n_joined"), F.col("gone").cast("long").alias("n_left"))
