"""Jobs over the ``students`` collection: nested-field filters and document updates.

Scores live in a nested document ``scores {math, science}``; filters read
the dotted path, so Parquet prunes the scan to the nested fields used.
A missing field and a null field are the same state, and a comparison on
a missing field never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.mutations import delete_one, inc_field, update_one, update_where
from recordflow.operators.query import find_first, matches, not_equal
from recordflow.session import new_output_dir
from recordflow.sources.sinks import write_and_read, write_table
from recordflow.sources.tables import SCORES, STUDENTS, read_collection, read_table, table_path


def _by_id() -> list[Column]:
    return [F.col("_id").asc()]


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def _name_param(students: DataFrame, name: str | None) -> Column:
    """The given name, or the name of the student with the smallest ``_id``."""
    if name is not None:
        return F.lit(name)
    return students.orderBy(*_by_id()).limit(1).select("name").scalar()


def _flat(df: DataFrame, *cols: str) -> DataFrame:
    exprs = {"math": F.col("scores.math").alias("math"),
             "science": F.col("scores.science").alias("science")}
    return df.select(*[exprs.get(c, F.col(c)) for c in cols])


# ---------------------------------------------------------------- filters

def students_by_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Students whose name equals the given one exactly."""
    students = _students(spark, data_dir)
    hits = students.filter(F.col("name") == _name_param(students, name))
    return _flat(hits, "_id", "name", "age", "math", "science", "status")


STUDENTS_BY_NAME_SQL = """
SELECT _id, name, age, scores.math AS math, scores.science AS science, status
FROM students WHERE name = (SELECT name FROM students ORDER BY _id LIMIT 1)
"""


def students_age_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four age comparisons of the exercises, for students that have an age."""
    age = F.col("age")
    return _students(spark, data_dir).filter(age.isNotNull()).select(
        "_id", "age", (age > 20).alias("gt_20"), (age >= 20).alias("gte_20"),
        (age < 22).alias("lt_22"), (age <= 22).alias("lte_22"))


STUDENTS_AGE_COMPARE_SQL = """
SELECT _id, age, age > 20 AS gt_20, age >= 20 AS gte_20, age < 22 AS lt_22, age <= 22 AS lte_22
FROM students WHERE age IS NOT NULL
"""


def students_age_not_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """``$ne`` on age: every student whose age is not 20, missing ages included."""
    return _students(spark, data_dir).filter(not_equal("age", 20)).select("_id", "age")


STUDENTS_AGE_NOT_20_SQL = """
SELECT _id, age FROM students WHERE age IS DISTINCT FROM 20
"""


def students_math_at_least_80(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math score of 80 or more, read from the nested scores document."""
    return _flat(_students(spark, data_dir).filter(F.col("scores.math") >= 80), "_id", "math")


STUDENTS_MATH_AT_LEAST_80_SQL = """
SELECT _id, scores.math AS math FROM students WHERE scores.math >= 80
"""


def students_math_and_science(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math at least 80 and science below 90."""
    pred = (F.col("scores.math") >= 80) & (F.col("scores.science") < 90)
    hits = _students(spark, data_dir).filter(pred)
    return _flat(hits, "_id", "math", "science")


STUDENTS_MATH_AND_SCIENCE_SQL = """
SELECT _id, scores.math AS math, scores.science AS science FROM students
WHERE scores.math >= 80 AND scores.science < 90
"""


def students_young_or_strong_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Younger than 23, or math at least 85; a null side does not match."""
    pred = matches(F.col("age") < 23) | matches(F.col("scores.math") >= 85)
    hits = _students(spark, data_dir).filter(pred)
    return _flat(hits, "_id", "age", "math")


STUDENTS_YOUNG_OR_STRONG_MATH_SQL = """
SELECT _id, age, scores.math AS math FROM students
WHERE coalesce(age < 23, false) OR coalesce(scores.math >= 85, false)
"""


def students_science_and_math_or_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Science at least 80 and either math below 75 or age above 22."""
    pred = matches(F.col("scores.science") >= 80) & (
        matches(F.col("scores.math") < 75) | matches(F.col("age") > 22))
    return _flat(_students(spark, data_dir).filter(pred), "_id", "age", "math", "science")


STUDENTS_SCIENCE_AND_MATH_OR_AGE_SQL = """
SELECT _id, age, scores.math AS math, scores.science AS science FROM students
WHERE coalesce(scores.science >= 80, false)
  AND (coalesce(scores.math < 75, false) OR coalesce(age > 22, false))
"""


def find_one_student(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """``findOne``: the first student (by ``_id``) with the name, or nothing."""
    students = _students(spark, data_dir)
    first = find_first(students, F.col("name") == _name_param(students, name), _by_id())
    return first.select("_id", "name", "age", "status")


FIND_ONE_STUDENT_SQL = """
SELECT _id, name, age, status FROM students
WHERE name = (SELECT name FROM students ORDER BY _id LIMIT 1)
ORDER BY _id LIMIT 1
"""


# ---------------------------------------------------------------- updates and deletes

def update_one_student_age(spark: SparkSession, data_dir: str,
                           name: str | None = None) -> DataFrame:
    """``updateOne`` ``$set`` age 25 on the first student with the name."""
    students = _students(spark, data_dir)
    mutation = update_one(students, F.col("name") == _name_param(students, name),
                          {"age": F.lit(25).cast("bigint")}, _by_id(), flag="changed")
    return mutation.table.select("_id", "age", "changed")


UPDATE_ONE_STUDENT_AGE_SQL = """
WITH t AS (SELECT min(_id) AS id FROM students
           WHERE name = (SELECT name FROM students ORDER BY _id LIMIT 1))
SELECT _id, CASE WHEN _id = (SELECT id FROM t) THEN 25 ELSE age END AS age,
       coalesce(_id = (SELECT id FROM t), false) AS changed
FROM students
"""


def increment_math_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """``updateMany`` ``$inc`` math by 5 where science < 80 and age > 22."""
    students = _students(spark, data_dir)
    mutation = update_where(students, (F.col("scores.science") < 80) & (F.col("age") > 22),
                            {"scores": inc_field("scores", "math", 5, SCORES)}, flag="changed")
    return _flat(mutation.table, "_id", "math", "changed")


INCREMENT_MATH_MANY_SQL = """
SELECT _id,
       CASE WHEN scores.science < 80 AND age > 22 THEN coalesce(scores.math, 0) + 5
            ELSE scores.math END AS math,
       coalesce(scores.science < 80 AND age > 22, false) AS changed
FROM students
"""


def delete_one_student(spark: SparkSession, data_dir: str, name: str | None = None,
                       output: str | None = None) -> DataFrame:
    """``deleteOne`` of the first student with the name and science below 80.

    The remaining collection is written to a new folder.
    """
    students = _students(spark, data_dir)
    pred = (F.col("name") == _name_param(students, name)) & (F.col("scores.science") < 80)
    mutation = delete_one(students, pred, _by_id())
    return write_and_read(spark, mutation.table, "students_remaining", output).select("_id")


DELETE_ONE_STUDENT_SQL = """
SELECT _id FROM students
WHERE _id IS DISTINCT FROM (
  SELECT min(_id) FROM students
  WHERE name = (SELECT name FROM students ORDER BY _id LIMIT 1) AND scores.science < 80)
"""


def student_document_updates(spark: SparkSession, data_dir: str,
                             name: str | None = None, output: str | None = None) -> DataFrame:
    """The four updates of the exercise, in order, each seeing the previous ones.

    1. first student with the name gets age 25;
    2. every student gets status ``active``;
    3. first student with the name and math >= 75 gets science + 5;
    4. every student with science < 80 and age > 22 gets math + 5.
    """
    students = _students(spark, data_dir)
    wanted = _name_param(students, name)
    step1 = update_one(students, F.col("name") == wanted,
                       {"age": F.lit(25).cast("bigint")}, _by_id()).table
    step2 = step1.withColumn("status", F.lit("active"))
    step3 = update_one(step2, (F.col("name") == wanted) & (F.col("scores.math") >= 75),
                       {"scores": inc_field("scores", "science", 5, SCORES)}, _by_id()).table
    step4 = update_where(step3, (F.col("scores.science") < 80) & (F.col("age") > 22),
                         {"scores": inc_field("scores", "math", 5, SCORES)}).table
    stored = write_and_read(spark, step4.select(*STUDENTS.fieldNames()), "students_updated", output)
    return _flat(stored, "_id", "name", "age", "math", "science", "status")


STUDENT_DOCUMENT_UPDATES_SQL = """
WITH p AS (SELECT name AS nm FROM students ORDER BY _id LIMIT 1),
s0 AS (SELECT _id, name, age, scores.math AS math, scores.science AS science FROM students),
f1 AS (SELECT min(_id) AS id FROM s0 WHERE name = (SELECT nm FROM p)),
s1 AS (SELECT _id, name, CASE WHEN _id = (SELECT id FROM f1) THEN 25 ELSE age END AS age,
              math, science FROM s0),
f3 AS (SELECT min(_id) AS id FROM s1 WHERE name = (SELECT nm FROM p) AND math >= 75),
s3 AS (SELECT _id, name, age, math,
              CASE WHEN _id = (SELECT id FROM f3) THEN coalesce(science, 0) + 5
                   ELSE science END AS science FROM s1)
SELECT _id, name, age,
       CASE WHEN science < 80 AND age > 22 THEN coalesce(math, 0) + 5 ELSE math END AS math,
       science, 'active' AS status
FROM s3
"""


# ---------------------------------------------------------------- loading with a declared schema

def load_student_collection(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Load students with the declared nested schema into a collection with unique ``_id``.

    Documents with a null ``_id``, or whose ``_id`` appeared earlier in file
    order, are refused and written apart.  The first occurrence per ``_id`` is
    found with an aggregate (partial per task), never by gathering a key's
    rows in one place.
    """
    raw = read_collection(spark, table_path(data_dir, "students"), STUDENTS)
    located = raw.select("*", F.struct(F.col("_metadata.file_path").alias("f"),
                                       F.col("_metadata.row_index").alias("r")).alias("_pos"))
    firsts = (located.filter(F.col("_id").isNotNull())
              .groupBy("_id").agg(F.min("_pos").alias("_first")))
    marked = located.join(firsts, "_id", "left").withColumn(
        "_keep", F.coalesce(F.col("_pos") == F.col("_first"), F.lit(False)))
    out = output or new_output_dir(spark, "student_collection")
    write_table(marked.filter(~F.col("_keep")).select(*STUDENTS.fieldNames()), f"{out}/refused")
    loaded = write_and_read(spark, marked.filter(F.col("_keep")).select(*STUDENTS.fieldNames()),
                            "student_collection", f"{out}/collection")
    return _flat(loaded, "_id", "name", "age", "math", "science", "status")


LOAD_STUDENT_COLLECTION_SQL = """
SELECT _id, name, age, scores.math AS math, scores.science AS science, status
FROM students WHERE _id IS NOT NULL
"""
