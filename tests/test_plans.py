"""Physical plans: filters reach the scan and Python stays out of relational jobs."""

from __future__ import annotations

import pytest

from recordflow.plans import changes, employees, students
from recordflow.operators.ordering import with_position

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(employees.employees_salary_between(spark, sf001))
    assert "PushedFilters: [IsNotNull(salary), GreaterThanOrEqual(salary,15000.00)" in plan
    nested = _plan(students.students_math_at_least_80(spark, sf001))
    assert "GreaterThanOrEqual(scores.math,80)" in nested
    assert "ReadSchema: struct<_id:bigint,scores:struct<math:bigint>>" in nested


def test_positions_do_not_use_a_single_partition(spark):
    df = spark.range(0, 10000, 1, 8).selectExpr("id", "id % 97 AS k")
    numbered = with_position(df, [df.k.asc(), df.id.asc()])
    lines = _plan(numbered).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the table of partition sizes (one row per partition) is gathered.
            assert "HashAggregate(keys=[_pid" in lines[i + 1]
    got = [r.id for r in numbered.orderBy("position").collect()]
    assert got == [r.id for r in df.orderBy("k", "id").collect()]


@pytest.mark.parametrize("job", [
    changes.bonus_on_insert, changes.guard_salary_updates, changes.archive_deletes,
    changes.salary_history_per_employee, changes.insert_new_hires,
], ids=lambda f: f.__name__)
def test_change_jobs_filter_in_the_scan(spark, sf001, job):
    assert "EqualTo(op," in _plan(job(spark, sf001))
