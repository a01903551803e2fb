"""Stored procedures with parameters, registered as Spark SQL functions.

The in-out procedure that adds 10 becomes a scalar SQL function applied to
a whole column; the lookup procedure with an out parameter becomes a SQL
table function over a registered view, for callers that work in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_update_value(spark: SparkSession, name: str = "update_value") -> str:
    """``update_value(num)``: the number plus 10, as money."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(num DECIMAL(18,2)) "
              "RETURNS DECIMAL(18,2) RETURN CAST(num + 10 AS DECIMAL(18,2))")
    return name


def register_emp_salary(spark: SparkSession, employees: DataFrame,
                        name: str = "emp_salary") -> str:
    """``emp_salary(id)``: a table function returning the salary rows for one employee id."""
    view = f"{name}_employees"
    employees.createOrReplaceTempView(view)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_id BIGINT) "
              "RETURNS TABLE (salary DECIMAL(18,2)) "
              f"RETURN SELECT salary FROM {view} WHERE employee_id = p_id")
    return name
