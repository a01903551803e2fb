"""Jobs over the staff tables: lookups, report lines, salary rules and bulk changes.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
file per table, and returns its result DataFrame.  Jobs whose work is a
change to a table write the new version under the shared working folder
(``spark.checkpoint.dir``) and return what they report.  The ``*_SQL``
constants state each result as plain SQL over the same tables; the tests
compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import rules
from recordflow.functions.arithmetic import four_operations, money
from recordflow.functions.procedures import register_update_value
from recordflow.functions.text import derive_email, plain_number, render_line
from recordflow.operators import changes as ch
from recordflow.operators.joins import flag_parent, lookup_exactly_one
from recordflow.operators.mutations import (Statement, change_feed, run_statements,
                                            update_where)
from recordflow.sources.sinks import write_and_read, write_table
from recordflow.sources.tables import EMPLOYEE_IMAGE, read_table
from recordflow.session import new_output_dir


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


# ---------------------------------------------------------------- payroll after the tiered raise

def tiered_raise_payroll(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Everyone gets the three-tier raise; raises that break the 10,000 cap are refused.

    The raised staff table (with a ``rejected`` flag per row) is written to a
    new folder; the report then aggregates per department before joining the
    small department table, so only one row per department crosses the join.
    """
    emp = _employees(spark, data_dir)
    rule = rules.raise_three_tier("salary")
    raised = (emp.withColumn("_new", rule.value)
              .withColumn("rejected", rules.over_cap("_new"))
              .withColumn("salary", F.when(F.col("rejected"), F.col("salary"))
                          .otherwise(F.col("_new")))
              .drop("_new"))
    stored = write_and_read(spark, raised, "raised_employees", output)
    per_dept = stored.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.count(F.when(F.col("rejected"), F.lit(1))).alias("n_rejected"),
        F.sum("salary").alias("payroll"))
    depts = _departments(spark, data_dir).select("department_id", "department_name")
    return per_dept.join(depts, "department_id").select(
        "department_id", "department_name", "n_employees", "n_rejected",
        F.col("payroll").cast("decimal(28,2)").alias("payroll"))


TIERED_RAISE_PAYROLL_SQL = """
WITH raised AS (
  SELECT department_id, salary,
         CASE WHEN salary <= 10000 THEN salary + 500
              WHEN salary <= 20000 THEN salary + 300
              ELSE salary + 100 END AS new_salary
  FROM employees),
final AS (
  SELECT department_id,
         CASE WHEN new_salary > 10000 THEN 1 ELSE 0 END AS rejected,
         CASE WHEN new_salary > 10000 THEN salary ELSE new_salary END AS salary
  FROM raised)
SELECT d.department_id, d.department_name,
       CAST(count(*) AS BIGINT) AS n_employees,
       CAST(sum(f.rejected) AS BIGINT) AS n_rejected,
       CAST(sum(f.salary) AS DECIMAL(28,2)) AS payroll
FROM final f JOIN departments d ON f.department_id = d.department_id
GROUP BY d.department_id, d.department_name
"""


# ---------------------------------------------------------------- lookups and joins

def employee_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with the name of their department (inner join; unknown departments drop)."""
    emp = _employees(spark, data_dir).select(
        "employee_id", "first_name", "last_name", "salary", "department_id")
    depts = _departments(spark, data_dir).select("department_id", "department_name")
    return emp.join(depts, "department_id").select(
        "employee_id", "first_name", "last_name", "salary", "department_name")


EMPLOYEE_DEPARTMENT_NAMES_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.salary, d.department_name
FROM employees e JOIN departments d ON e.department_id = d.department_id
"""


def _requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_changes").select("employee_id").distinct()


def get_emp_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary lookup for every id named in the change feed, with a status per id.

    ``ok`` when exactly one staff row has the id, ``no_data_found`` when none,
    ``too_many_rows`` when several; the salary is null unless ``ok``.
    """
    return lookup_exactly_one(_requested_ids(spark, data_dir), _employees(spark, data_dir),
                              "employee_id", ["salary"])


GET_EMP_SALARY_SQL = """
WITH req AS (SELECT DISTINCT employee_id FROM emp_changes),
per_id AS (SELECT employee_id, count(*) AS n, min(salary) AS salary
           FROM employees GROUP BY employee_id)
SELECT r.employee_id,
       CASE WHEN p.n IS NULL THEN 'no_data_found' WHEN p.n = 1 THEN 'ok'
            ELSE 'too_many_rows' END AS status,
       CASE WHEN p.n = 1 THEN p.salary END AS salary
FROM req r LEFT JOIN per_id p ON r.employee_id = p.employee_id
"""


def show_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line ``Employee Name: <first name>`` for every requested id that exists."""
    found = _employees(spark, data_dir).join(_requested_ids(spark, data_dir), "employee_id",
                                             "left_semi")
    return found.select("employee_id",
                        render_line(F.lit("Employee Name: "), F.col("first_name")).alias("line"))


SHOW_EMPLOYEE_SQL = """
SELECT e.employee_id, 'Employee Name: ' || coalesce(e.first_name, '') AS line
FROM employees e
WHERE e.employee_id IN (SELECT employee_id FROM emp_changes)
"""


def split_by_department_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee once, flagged by whether its department exists."""
    emp = _employees(spark, data_dir).select("employee_id", "department_id")
    return flag_parent(emp, _departments(spark, data_dir), "department_id")


SPLIT_BY_DEPARTMENT_EXISTENCE_SQL = """
SELECT e.employee_id, e.department_id,
       e.department_id IS NOT NULL
       AND e.department_id IN (SELECT department_id FROM departments) AS has_parent
FROM employees e
"""


# ---------------------------------------------------------------- filters and report lines

def employees_salary_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose salary lies in 15,000..20,000, both ends included."""
    return (_employees(spark, data_dir).filter(F.col("salary").between(15000, 20000))
            .select("employee_id", "department_id", "salary"))


EMPLOYEES_SALARY_BETWEEN_SQL = """
SELECT employee_id, department_id, salary FROM employees
WHERE salary BETWEEN 15000 AND 20000
"""


def department_salary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Name: <first name> | Salary: <salary>`` for every employee of department 50."""
    emp = _employees(spark, data_dir).filter(F.col("department_id") == 50)
    line = render_line(F.lit("Name: "), F.col("first_name"), F.lit(" | Salary: "),
                       plain_number("salary"))
    return emp.select("employee_id", line.alias("line"))


DEPARTMENT_SALARY_LINES_SQL = r"""
SELECT employee_id,
       'Name: ' || coalesce(first_name, '') || ' | Salary: ' ||
       coalesce(regexp_replace(regexp_replace(CAST(salary AS VARCHAR), '(\.\d*?)0+$', '\1'),
                               '\.$', ''), '') AS line
FROM employees WHERE department_id = 50
"""


def derive_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The email each employee should have, and whether the stored one equals it."""
    emp = _employees(spark, data_dir)
    derived = derive_email("first_name", "last_name")
    return emp.select("employee_id", derived.alias("derived_email"),
                      F.coalesce(derived == F.col("email"), F.lit(False)).alias("matches"))


DERIVE_EMAILS_SQL = """
SELECT employee_id, derived_email, coalesce(derived_email = email, false) AS matches
FROM (SELECT employee_id, email,
             CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
                  ELSE upper(coalesce(substr(first_name, 1, 1), '') || coalesce(last_name, ''))
             END AS derived_email
      FROM employees)
"""


# ---------------------------------------------------------------- schema change and bulk changes

def add_column_backfill(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Widen the staff table with a nullable text column ``test_col`` and write it."""
    widened = _employees(spark, data_dir).withColumn("test_col", F.lit(None).cast("string"))
    return write_and_read(spark, widened, "employees_widened", output)


ADD_COLUMN_BACKFILL_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS test_col FROM employees
"""


def update_where_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """One set-based update: department 50 gets +1,000."""
    emp = _employees(spark, data_dir).withColumn("old_salary", F.col("salary"))
    mutation = update_where(emp, F.col("department_id") == 50,
                            {"salary": money(F.col("salary") + 1000)}, flag="updated")
    return mutation.table.select("employee_id", "old_salary",
                                 F.col("salary").alias("new_salary"), "updated")


UPDATE_WHERE_DEPARTMENT_SQL = """
SELECT employee_id, salary AS old_salary,
       CASE WHEN department_id = 50 THEN salary + 1000 ELSE salary END AS new_salary,
       coalesce(department_id = 50, false) AS updated
FROM employees
"""


def delete_where_low_salary(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Delete salaries below 3,000 in one statement; unknown (null) salaries stay.

    Writes the remaining table and the deleted rows as a change feed of
    ``D`` rows with the before image.
    """
    run = run_statements(_employees(spark, data_dir), [Statement(F.col("salary") < 3000)])
    out = output or new_output_dir(spark, "delete_where_low_salary")
    write_table(change_feed(run.changes, "employee_id", EMPLOYEE_IMAGE.names), f"{out}/changes")
    remaining = write_and_read(spark, run.table, "employees", f"{out}/table")
    return remaining.select("employee_id", "salary")


DELETE_WHERE_LOW_SALARY_SQL = """
SELECT employee_id, salary FROM employees WHERE NOT coalesce(salary < 3000, false)
"""


def bulk_changes_with_triggers(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """Run raises and deletes on the staff table and pass the changed rows to the triggers.

    An update that would lift any salary over the cap is refused whole.  Writes
    the new staff table, the change feed, audit rows, the archive of deleted
    employees and one row per statement with its outcome and its count.
    """
    department, salary = F.col("department_id"), F.col("salary")
    run = run_statements(_employees(spark, data_dir), [
        Statement(department == 80, {"salary": salary + 1000}),
        Statement((department == 50) & (salary <= 9000), {"salary": salary + 1000}),
        Statement(salary < 3000),
        Statement(department == 999),
    ], refuse=rules.over_cap("salary"))
    out = output or new_output_dir(spark, "bulk_changes")
    write_table(run.table, f"{out}/employees")
    feed = write_and_read(spark, change_feed(run.changes, "employee_id", EMPLOYEE_IMAGE.names),
                          "feed", f"{out}/changes")
    write_table(ch.audit_trail(feed, "salary"), f"{out}/audit")
    write_table(ch.archive_deletes(feed), f"{out}/deleted_employees_log")
    write_table(run.statements, f"{out}/statements")
    return feed.select("stmt_id", "op", "employee_id", F.col("before.salary").alias("old_salary"),
                       F.col("after.salary").alias("new_salary"))


BULK_CHANGES_WITH_TRIGGERS_SQL = """
WITH one AS (SELECT employee_id, department_id AS dept, salary AS old_salary,
                    coalesce(department_id = 80, false)
                    AND NOT coalesce(bool_or(department_id = 80 AND salary + 1000 > 10000) OVER (),
                                     false) AS hit
             FROM employees),
s1 AS (SELECT employee_id, dept, CASE WHEN hit THEN old_salary + 1000 ELSE old_salary END AS salary
       FROM one),
two AS (SELECT *, coalesce(dept = 50 AND salary <= 9000, false) AS hit FROM s1),
s2 AS (SELECT employee_id, dept, CASE WHEN hit THEN salary + 1000 ELSE salary END AS salary
       FROM two)
SELECT CAST(1 AS BIGINT) AS stmt_id, 'U' AS op, employee_id, old_salary,
       old_salary + 1000 AS new_salary FROM one WHERE hit
UNION ALL SELECT 2, 'U', employee_id, salary, salary + 1000 FROM two WHERE hit
UNION ALL SELECT 3, 'D', employee_id, salary, NULL FROM s2 WHERE salary < 3000
UNION ALL SELECT 4, 'D', employee_id, salary, NULL FROM s2
          WHERE dept = 999 AND NOT coalesce(salary < 3000, false)
"""


def salary_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, difference, product and exact quotient of salary and commission rate."""
    emp = _employees(spark, data_dir)
    ops = four_operations("salary", "commission_pct")
    return emp.select("employee_id", *[c.alias(n) for n, c in ops.items()])


SALARY_ARITHMETIC_SQL = """
SELECT employee_id,
       CAST(salary + commission_pct AS DECIMAL(20,2)) AS total,
       CAST(salary - commission_pct AS DECIMAL(20,2)) AS difference,
       CAST(salary * commission_pct AS DECIMAL(23,4)) AS product,
       CAST(CASE WHEN commission_pct <> 0
                 THEN round(CAST(salary AS DECIMAL(38,18)) / commission_pct, 6) END
            AS DECIMAL(38,6)) AS quotient
FROM employees
"""


def add_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-out parameter procedure (add 10) applied over the salary column."""
    return _employees(spark, data_dir).select("employee_id",
                                              rules.add_ten("salary").alias("value"))


ADD_TEN_SQL = """
SELECT employee_id, CAST(salary + 10 AS DECIMAL(18,2)) AS value FROM employees
"""


# ---------------------------------------------------------------- salary and bonus rules

def _apply_salary_rule(emp: DataFrame, result: rules.RuleResult, *extra: str) -> DataFrame:
    return emp.select("employee_id", *extra, F.col("salary").alias("old_salary"),
                      result.value.alias("new_salary"), result.matched.alias("updated"))


def raise_if_else(spark: SparkSession, data_dir: str) -> DataFrame:
    """Above 10,000: +500; the rest are reported as not updated."""
    return _apply_salary_rule(_employees(spark, data_dir), rules.raise_if_else())


RAISE_IF_ELSE_SQL = """
SELECT employee_id, salary AS old_salary,
       CASE WHEN salary > 10000 THEN salary + 500 ELSE salary END AS new_salary,
       coalesce(salary > 10000, false) AS updated
FROM employees
"""


def raise_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """At least 5,000: +1,000."""
    return _apply_salary_rule(_employees(spark, data_dir), rules.raise_if())


RAISE_IF_SQL = """
SELECT employee_id, salary AS old_salary,
       CASE WHEN salary >= 5000 THEN salary + 1000 ELSE salary END AS new_salary,
       coalesce(salary >= 5000, false) AS updated
FROM employees
"""


def raise_three_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 up to 10,000; 300 up to 20,000; 100 above."""
    return _apply_salary_rule(_employees(spark, data_dir), rules.raise_three_tier())


RAISE_THREE_TIER_SQL = """
SELECT employee_id, salary AS old_salary,
       CASE WHEN salary <= 10000 THEN salary + 500 WHEN salary <= 20000 THEN salary + 300
            ELSE salary + 100 END AS new_salary,
       true AS updated
FROM employees
"""


def raise_four_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """300 up to 15,000; 200 up to 20,000; 100 up to 25,000; 400 above."""
    return _apply_salary_rule(_employees(spark, data_dir), rules.raise_four_tier())


RAISE_FOUR_TIER_SQL = """
SELECT employee_id, salary AS old_salary,
       CASE WHEN salary <= 15000 THEN salary + 300 WHEN salary <= 20000 THEN salary + 200
            WHEN salary <= 25000 THEN salary + 100 ELSE salary + 400 END AS new_salary,
       true AS updated
FROM employees
"""


def raise_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department 80: +100, 50: +200, 40: +300; others unchanged."""
    return _apply_salary_rule(_employees(spark, data_dir), rules.raise_by_department(),
                              "department_id")


RAISE_BY_DEPARTMENT_SQL = """
SELECT employee_id, department_id, salary AS old_salary,
       CASE department_id WHEN 80 THEN salary + 100 WHEN 50 THEN salary + 200
            WHEN 40 THEN salary + 300 ELSE salary END AS new_salary,
       coalesce(department_id IN (80, 50, 40), false) AS updated
FROM employees
"""


def raise_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department 90 by band (+1,000 or +500), department 60 in 5,000..10,000 (+300)."""
    return _apply_salary_rule(_employees(spark, data_dir), rules.raise_nested())


RAISE_NESTED_SQL = """
SELECT employee_id, salary AS old_salary,
       CASE WHEN department_id = 90 AND salary BETWEEN 20000 AND 25000 THEN salary + 1000
            WHEN department_id = 90 AND salary BETWEEN 15000 AND 20000 THEN salary + 500
            WHEN department_id = 60 AND salary BETWEEN 5000 AND 10000 THEN salary + 300
            ELSE salary END AS new_salary,
       true AS updated
FROM employees
"""


def raise_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission applied by department and band, rounded to cents."""
    return _apply_salary_rule(_employees(spark, data_dir), rules.raise_commission())


RAISE_COMMISSION_SQL = """
WITH b AS (
  SELECT employee_id, salary, commission_pct AS c,
         CASE WHEN department_id = 90 AND salary BETWEEN 20000 AND 25000 THEN 1
              WHEN department_id = 90 AND salary BETWEEN 15000 AND 20000 THEN 2
              WHEN department_id = 40 AND salary BETWEEN 10000 AND 15000 THEN 1
              WHEN department_id = 40 AND salary BETWEEN 5000 AND 10000 THEN 2 END AS band
  FROM employees)
SELECT employee_id, salary AS old_salary,
       CAST(CASE band WHEN 1 THEN round(salary * (1 + c), 2)
                      WHEN 2 THEN round((salary + 20) * (1 + c), 2)
                      ELSE salary END AS DECIMAL(18,2)) AS new_salary,
       band IS NOT NULL AS updated
FROM b
"""


def bonus_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed bonus per department: 10, 20, 30 and 90 have their own, the rest get 500."""
    return _employees(spark, data_dir).select(
        "employee_id", "department_id", rules.bonus_by_department().alias("bonus"))


BONUS_BY_DEPARTMENT_SQL = """
SELECT employee_id, department_id,
       CAST(CASE department_id WHEN 10 THEN 1000 WHEN 20 THEN 1500 WHEN 30 THEN 2000
            WHEN 90 THEN 3000 ELSE 500 END AS BIGINT) AS bonus
FROM employees
"""


def department_bonus_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bonus payout per department id of the staff table (null is its own group).

    Bonuses are summed per department before the join, so the join sees one
    row per department.
    """
    per_dept = _employees(spark, data_dir).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.sum(rules.bonus_by_department()).cast("bigint").alias("total_bonus"))
    depts = _departments(spark, data_dir).select("department_id", "department_name")
    return per_dept.join(depts, "department_id", "left").select(
        "department_id", "department_name", "n_employees", "total_bonus")


DEPARTMENT_BONUS_BUDGET_SQL = """
WITH b AS (
  SELECT department_id, CASE department_id WHEN 10 THEN 1000 WHEN 20 THEN 1500
         WHEN 30 THEN 2000 WHEN 90 THEN 3000 ELSE 500 END AS bonus
  FROM employees)
SELECT b.department_id, d.department_name, CAST(count(*) AS BIGINT) AS n_employees,
       CAST(sum(b.bonus) AS BIGINT) AS total_bonus
FROM b LEFT JOIN departments d ON b.department_id = d.department_id
GROUP BY b.department_id, d.department_name
"""


def add_ten_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The add-10 procedure as a registered SQL function, applied over the salary column."""
    name = register_update_value(spark)
    return _employees(spark, data_dir).selectExpr("employee_id", f"{name}(salary) AS value")


ADD_TEN_SQL_FUNCTION_SQL = ADD_TEN_SQL
