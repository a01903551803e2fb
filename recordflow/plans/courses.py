"""Jobs over the ``courses`` collection and its enrolment lists.

``studentsEnrolled`` lists are skewed (0 to a few hundred ids) and a few
students appear in very many courses.  Lists are exploded once, repeats
inside a list are removed before the explode, and per-student counts are
hash aggregates, so a popular student is pre-combined in every task.
Joins with ``students`` are left to adaptive execution, which splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.aggregates import frequent_sets
from recordflow.operators.mutations import delete_where, insert_documents, split_insert
from recordflow.operators.query import contains_value, find_first, matches
from recordflow.session import new_output_dir
from recordflow.sources.sinks import write_and_read, write_table
from recordflow.sources.tables import STUDENTS, read_table

def _by_id() -> list[Column]:
    return [F.col("_id").asc()]


def _courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "courses")


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def _instructor_param(courses: DataFrame, instructor: str | None,
                      non_null: bool = False) -> Column:
    if instructor is not None:
        return F.lit(instructor)
    pool = courses.filter(F.col("instructor").isNotNull()) if non_null else courses
    return pool.orderBy(*_by_id()).limit(1).select("instructor").scalar()


# ---------------------------------------------------------------- array membership

def courses_with_student(spark: SparkSession, data_dir: str, student: int = 3,
                         instructor: str | None = None) -> DataFrame:
    """Courses enrolling the student, flagging the first one taught by the instructor.

    The instructor defaults to that of the first matching course that has one.
    """
    hits = _courses(spark, data_dir).filter(contains_value(F.col("studentsEnrolled"), student)) \
        .select("_id", "courseName", "instructor")
    wanted = _instructor_param(hits, instructor, non_null=True)
    first = find_first(hits, F.col("instructor") == wanted, _by_id()).select(
        F.col("_id").alias("_first"))
    # One row at most: a proven small side.
    flagged = hits.join(F.broadcast(first), F.col("_id") == F.col("_first"), "left")
    return flagged.select("_id", "courseName", "instructor",
                          F.col("_first").isNotNull().alias("first_for_instructor"))


COURSES_WITH_STUDENT_SQL = """
WITH m AS (SELECT _id, courseName, instructor FROM courses
           WHERE list_contains(studentsEnrolled, 3)),
p AS (SELECT instructor AS ins FROM m WHERE instructor IS NOT NULL ORDER BY _id LIMIT 1),
f AS (SELECT min(_id) AS id FROM m WHERE instructor = (SELECT ins FROM p))
SELECT _id, courseName, instructor, coalesce(_id = (SELECT id FROM f), false)
       AS first_for_instructor
FROM m
"""


def delete_courses(spark: SparkSession, data_dir: str, student: int = 2,
                   instructor: str | None = None, output: str | None = None) -> DataFrame:
    """``deleteMany`` of courses enrolling the student or taught by the instructor.

    The instructor defaults to that of the course with the smallest ``_id``.
    The remaining collection is written to a new folder.
    """
    courses = _courses(spark, data_dir)
    pred = contains_value(F.col("studentsEnrolled"), student) | matches(
        F.col("instructor") == _instructor_param(courses, instructor))
    remaining = write_and_read(spark, delete_where(courses, pred).table, "courses_remaining",
                               output)
    return remaining.select("_id", "courseName", "instructor")


DELETE_COURSES_SQL = """
SELECT _id, courseName, instructor FROM courses
WHERE NOT coalesce(list_contains(studentsEnrolled, 2), false)
  AND NOT coalesce(instructor = (SELECT instructor FROM courses ORDER BY _id LIMIT 1), false)
"""


# ---------------------------------------------------------------- enrolment statistics

def _enrolments(courses: DataFrame) -> DataFrame:
    """Distinct ``(course_id, student_id)`` pairs; repeats inside one list count once."""
    ids = F.explode(F.array_distinct(F.col("studentsEnrolled"))).alias("student_id")
    return courses.select(F.col("_id").alias("course_id"), ids) \
        .filter(F.col("student_id").isNotNull())


def course_enrolment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: list length, enrolled students that exist, and their mean math score."""
    courses = _courses(spark, data_dir)
    enrolled = F.col("studentsEnrolled")
    n_listed = F.when(enrolled.isNull(), F.lit(0)).otherwise(F.size(enrolled))
    listed = courses.select("_id", n_listed.cast("bigint").alias("n_listed"))
    students = _students(spark, data_dir).select(F.col("_id").alias("student_id"),
                                                 F.col("scores.math").alias("math"))
    present = _enrolments(courses).join(students, "student_id")
    stats = present.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_students"),
                                              F.avg("math").alias("avg_math"))
    joined = listed.join(stats, listed["_id"] == stats["course_id"], "left")
    return joined.select("_id", "n_listed",
                         F.coalesce(F.col("n_students"), F.lit(0)).cast("bigint")
                         .alias("n_students"),
                         F.col("avg_math").cast("double").alias("avg_math"))


COURSE_ENROLMENT_STATS_SQL = """
WITH pairs AS (SELECT DISTINCT _id AS course_id, unnest(studentsEnrolled) AS student_id
               FROM courses),
present AS (SELECT p.course_id, s.scores.math AS math
            FROM pairs p JOIN students s ON p.student_id = s._id),
stats AS (SELECT course_id, count(*) AS n, avg(math) AS avg_math FROM present
          GROUP BY course_id)
SELECT c._id, CAST(coalesce(len(c.studentsEnrolled), 0) AS BIGINT) AS n_listed,
       CAST(coalesce(st.n, 0) AS BIGINT) AS n_students, st.avg_math
FROM courses c LEFT JOIN stats st ON c._id = st.course_id
"""


def student_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: the number of distinct courses listing them (0 when none)."""
    counts = _enrolments(_courses(spark, data_dir)).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_courses"))
    students = _students(spark, data_dir).select("_id")
    joined = students.join(counts, students["_id"] == counts["student_id"], "left")
    return joined.select("_id", F.coalesce(F.col("n_courses"), F.lit(0)).cast("bigint")
                         .alias("n_courses"))


STUDENT_COURSE_COUNTS_SQL = """
WITH pairs AS (SELECT DISTINCT _id AS course_id, unnest(studentsEnrolled) AS student_id
               FROM courses),
counts AS (SELECT student_id, count(*) AS n FROM pairs GROUP BY student_id)
SELECT s._id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_courses
FROM students s LEFT JOIN counts c ON s._id = c.student_id
"""


# ---------------------------------------------------------------- inserts

def _student_batch(courses: DataFrame) -> DataFrame:
    """One new student document per course with a non-empty list, in course ``_id`` order."""
    return courses.filter(F.size(F.col("studentsEnrolled")) > 0).select(
        F.try_element_at(F.col("studentsEnrolled"), F.lit(1)).alias("_id"),
        F.col("instructor").alias("name"),
        F.lit("new").alias("status"),
        F.col("_id").alias("course_id"))


def _insert_students(spark: SparkSession, data_dir: str, ordered: bool, name: str,
                     output: str | None = None) -> DataFrame:
    students = _students(spark, data_dir)
    batch = _student_batch(_courses(spark, data_dir))
    mutation = insert_documents(students, batch, order="course_id", key="_id", ordered=ordered)
    out = output or new_output_dir(spark, name)
    write_table(mutation.table.select(*STUDENTS.fieldNames()), f"{out}/collection")
    write_table(mutation.rejected, f"{out}/skipped")
    return mutation.changes.select("_id", "name", "course_id")


def insert_student_documents(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Unordered ``insertMany``: documents whose ``_id`` collides are skipped."""
    return _insert_students(spark, data_dir, ordered=False, name="students_inserted", output=output)


INSERT_STUDENT_DOCUMENTS_SQL = """
WITH b AS (SELECT studentsEnrolled[1] AS _id, instructor AS name, _id AS course_id
           FROM courses WHERE len(studentsEnrolled) > 0),
f AS (SELECT _id, min(course_id) AS first_cid FROM b GROUP BY _id)
SELECT b._id, b.name, b.course_id
FROM b JOIN f ON b._id = f._id AND b.course_id = f.first_cid
WHERE b._id NOT IN (SELECT _id FROM students)
"""


def insert_student_documents_ordered(spark: SparkSession, data_dir: str,
                                     output: str | None = None) -> DataFrame:
    """Ordered ``insertMany``: stops at the first document whose ``_id`` collides."""
    return _insert_students(spark, data_dir, ordered=True, name="students_inserted_ordered",
                            output=output)


INSERT_STUDENT_DOCUMENTS_ORDERED_SQL = """
WITH b AS (SELECT studentsEnrolled[1] AS _id, instructor AS name, _id AS course_id
           FROM courses WHERE len(studentsEnrolled) > 0),
f AS (SELECT _id, min(course_id) AS first_cid FROM b GROUP BY _id),
d AS (SELECT b.course_id FROM b JOIN f ON b._id = f._id
      WHERE b._id IN (SELECT _id FROM students) OR b.course_id > f.first_cid),
cut AS (SELECT min(course_id) AS c FROM d)
SELECT _id, name, course_id FROM b
WHERE (SELECT c FROM cut) IS NULL OR course_id < (SELECT c FROM cut)
"""


def view_insert_trainer_subject(spark: SparkSession, data_dir: str,
                                output: str | None = None) -> DataFrame:
    """Insert through a two-table view: instructor to ``trainer``, course name to ``subject``.

    Both tables are written; the result shows them as one, with the source course.
    """
    rows = _courses(spark, data_dir).select(F.col("instructor").alias("full_name"),
                                            F.col("courseName").alias("subject_name"),
                                            F.col("_id").alias("course_id"))
    tables = split_insert(rows, {"trainer": {"full_name": F.col("full_name")},
                                 "subject": {"subject_name": F.col("subject_name")}},
                          source_key="course_id")
    out = output or new_output_dir(spark, "view_insert")
    parts = []
    for target, df in tables.items():
        write_table(df, f"{out}/{target}")
        stored = spark.read.parquet(f"{out}/{target}")
        parts.append(stored.select(F.lit(target).alias("target"),
                                   F.col(stored.columns[0]).alias("value"), "course_id"))
    return parts[0].unionByName(parts[1])


VIEW_INSERT_TRAINER_SUBJECT_SQL = """
SELECT 'trainer' AS target, instructor AS value, _id AS course_id FROM courses
UNION ALL
SELECT 'subject' AS target, courseName AS value, _id AS course_id FROM courses
"""


# ---------------------------------------------------------------- enrolment clean-up

def course_enrolment_cleanup(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Free enrolment lists of unknown students and repeats; report what was removed.

    The whole cleaned collection is written.  A list keeps its order, and each
    student in it keeps the first place.
    """
    courses = _courses(spark, data_dir)
    entries = courses.select("_id", F.explode("studentsEnrolled").alias("student_id"))
    students = _students(spark, data_dir).select(F.col("_id").alias("student_id"))
    known = entries.join(students, "student_id", "left_semi").groupBy("_id").agg(
        F.count(F.lit(1)).alias("_n_known"), F.collect_set("student_id").alias("_known"))
    listed = F.col("studentsEnrolled")
    kept = F.when(listed.isNotNull(), F.array_intersect(
        listed, F.coalesce("_known", F.array().cast("array<bigint>"))))
    n_known = F.coalesce("_n_known", F.lit(0))
    checked = courses.join(known, "_id", "left").withColumn("_kept", kept).select(
        *[F.col("_kept").alias(c) if c == "studentsEnrolled" else c for c in courses.columns],
        (F.size(listed) - n_known).cast("bigint").alias("n_unknown"),
        (n_known - F.size("_kept")).cast("bigint").alias("n_repeated"),
        F.size("_kept").cast("bigint").alias("n_enrolled"))
    out = output or new_output_dir(spark, "course_enrolment_cleanup")
    stored = write_and_read(spark, checked, "courses_checked", f"{out}/checked")
    write_table(stored.select(*courses.columns), f"{out}/courses")
    return stored.filter(F.col("studentsEnrolled").isNotNull()
                         & (F.col("n_unknown") + F.col("n_repeated") > 0)).select(
        "_id", "n_unknown", "n_repeated", "n_enrolled")


COURSE_ENROLMENT_CLEANUP_SQL = """
WITH x AS (SELECT _id, unnest(studentsEnrolled) AS sid FROM courses),
k AS (SELECT x._id, x.sid, s._id IS NOT NULL AS known
      FROM x LEFT JOIN (SELECT DISTINCT _id FROM students) s ON x.sid = s._id),
n AS (SELECT _id, count(*) FILTER (WHERE NOT known) AS n_unknown,
             count(*) FILTER (WHERE known) AS n_known,
             count(DISTINCT sid) FILTER (WHERE known) AS n_enrolled
      FROM k GROUP BY _id)
SELECT _id, n_unknown, n_known - n_enrolled AS n_repeated, n_enrolled FROM n
WHERE n_unknown + n_known - n_enrolled > 0
"""


def courses_taken_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of courses that many students take together, to plan timetables and course bundles.

    A set counts if ten students take all of it, or two in every 100,000 if that is more.
    """
    students = read_table(spark, data_dir, "students")
    least = max(10, -(-2 * students.count() // 100_000))
    taken = read_table(spark, data_dir, "courses").select(
        F.col("_id").alias("course"), F.explode("studentsEnrolled").alias("_id")) \
        .join(students.select("_id"), "_id", "left_semi")
    return frequent_sets(taken, "_id", "course", least).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("courses"),
        F.size("items").cast("long").alias("n_courses"), F.col("n").alias("n_students"))
