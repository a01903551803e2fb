"""Declared schemas of the operational tables and readers for them.

Every table is read with its declared schema, so a job never depends on
what a file happens to infer and a missing field reads as null.  Money is
``decimal(18,2)`` and log times are ``timestamp_ntz`` (wall clock).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(4, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(
    ("department_id", T.LongType()), ("department_name", T.StringType()),
    ("location_id", T.LongType()), ("manager_id", T.LongType()))

EMPLOYEES = _schema(
    ("employee_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("email", T.StringType()), ("hire_date", TS), ("job_id", T.StringType()), ("salary", MONEY),
    ("commission_pct", RATE), ("department_id", T.LongType()), ("manager_id", T.LongType()))

LOCATIONS = _schema(
    ("location_id", T.LongType()), ("street_address", T.StringType()),
    ("postal_code", T.StringType()), ("city", T.StringType()),
    ("state_province", T.StringType()), ("country_id", T.StringType()))

LOCATION_REQUESTS = _schema(
    ("req_seq", T.LongType()), ("street_address", T.StringType()),
    ("postal_code", T.StringType()), ("city", T.StringType()),
    ("state_province", T.StringType()), ("country_id", T.StringType()), ("requested_at", TS))

# Row image carried by the employee change feed (before and after).
EMPLOYEE_IMAGE = _schema(
    ("first_name", T.StringType()), ("last_name", T.StringType()), ("salary", MONEY),
    ("commission_pct", RATE), ("job_id", T.StringType()), ("department_id", T.LongType()))

EMP_CHANGES = _schema(
    ("seq", T.LongType()), ("stmt_id", T.LongType()), ("op", T.StringType()),
    ("employee_id", T.LongType()), ("before", EMPLOYEE_IMAGE), ("after", EMPLOYEE_IMAGE),
    ("actor", T.StringType()), ("ts", TS))

SYS_EVENTS = _schema(
    ("seq", T.LongType()), ("ts", TS), ("actor", T.StringType()), ("event", T.StringType()),
    ("obj_type", T.StringType()), ("obj_owner", T.StringType()), ("obj_name", T.StringType()),
    ("error_code", T.IntegerType()), ("terminal", T.StringType()))

LOGIN_EVENTS = _schema(
    ("seq", T.LongType()), ("ts", TS), ("actor", T.StringType()), ("event", T.StringType()),
    ("error_code", T.IntegerType()), ("terminal", T.StringType()))

TXN_LOG = _schema(
    ("seq", T.LongType()), ("session_id", T.LongType()), ("ts", TS), ("kind", T.StringType()),
    ("savepoint", T.StringType()), ("autocommit", T.BooleanType()), ("op", T.StringType()),
    ("emp_id", T.LongType()), ("name", T.StringType()), ("salary", MONEY))

ACCOUNTS = _schema(("acc_id", T.LongType()), ("balance", MONEY), ("opened_on", TS))

TRANSFERS = _schema(
    ("seq", T.LongType()), ("src", T.LongType()), ("dst", T.LongType()),
    ("amount", MONEY), ("requested_at", TS))

SCORES = _schema(("math", T.LongType()), ("science", T.LongType()))

STUDENTS = _schema(
    ("_id", T.LongType()), ("name", T.StringType()), ("age", T.LongType()),
    ("scores", SCORES), ("status", T.StringType()))

COURSES = _schema(
    ("_id", T.LongType()), ("courseName", T.StringType()), ("instructor", T.StringType()),
    ("studentsEnrolled", T.ArrayType(T.LongType(), True)))

BOOKS = _schema(
    ("_id", T.LongType()), ("title", T.StringType()), ("author", T.StringType()),
    ("genre", T.StringType()), ("publication_year", T.LongType()), ("ISBN", T.StringType()),
    ("rating", T.LongType()))

SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS, "employees": EMPLOYEES, "locations": LOCATIONS,
    "location_requests": LOCATION_REQUESTS, "emp_changes": EMP_CHANGES,
    "sys_events": SYS_EVENTS, "login_events": LOGIN_EVENTS, "txn_log": TXN_LOG, "accounts": ACCOUNTS,
    "transfers": TRANSFERS, "students": STUDENTS, "courses": COURSES, "books": BOOKS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_collection(spark: SparkSession, path: str, schema: T.StructType,
                    fmt: str = "parquet") -> DataFrame:
    """Read a document collection (Parquet or JSON lines) with a declared nested schema."""
    return spark.read.schema(schema).format(fmt).load(path)
