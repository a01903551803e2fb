"""Document operators on the exercise's own four students and two courses."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.operators import query as q
from recordflow.operators.mutations import (delete_one, delete_where, find_one_and_delete,
                                            find_one_and_update, inc_field, insert_documents,
                                            update_one, update_where)
from recordflow.sources.tables import COURSES, SCORES, STUDENTS

STUDENT_ROWS = [
    (1, "Alice", 20, (85, 90), None),
    (2, "Bob", 22, (78, 82), None),
    (3, "Charlie", 21, (92, 88), None),
    (4, "Daisy", 23, (68, 74), None),
]
COURSE_ROWS = [(101, "Mathematics", "Dr. Smith", [1, 2, 3]),
               (102, "Science", "Dr. Adams", [2, 3, 4])]


def _students(spark):
    return spark.createDataFrame(STUDENT_ROWS, STUDENTS)


def _ids(df):
    return sorted(r._id for r in df.select("_id").collect())


def test_comparisons_and_not_equal(spark):
    s = _students(spark)
    assert _ids(s.filter(q.compare("age", "$gt", 20))) == [2, 3, 4]
    assert _ids(s.filter(q.compare("age", "$gte", 20))) == [1, 2, 3, 4]
    assert _ids(s.filter(q.compare("age", "$lt", 22))) == [1, 3]
    assert _ids(s.filter(q.compare("age", "$lte", 22))) == [1, 2, 3]
    assert _ids(s.filter(q.not_equal("age", 20))) == [2, 3, 4]
    missing_age = spark.createDataFrame([(9, "Eve", None, None, None)], STUDENTS)
    assert _ids(missing_age.filter(q.not_equal("age", 20))) == [9]
    assert _ids(missing_age.filter(q.matches(q.compare("age", "$gt", 20)))) == []


def test_nested_and_boolean_filters(spark):
    s = _students(spark)
    math, science = F.col("scores.math"), F.col("scores.science")
    assert _ids(s.filter(math >= 80)) == [1, 3]
    assert _ids(s.filter((math >= 80) & (science < 90))) == [3]
    assert _ids(s.filter(q.matches(F.col("age") < 23) | q.matches(math >= 85))) == [1, 2, 3]
    tree = q.matches(science >= 80) & (q.matches(math < 75) | q.matches(F.col("age") > 22))
    assert _ids(s.filter(tree)) == []


def test_array_membership_and_first_match(spark):
    c = spark.createDataFrame(COURSE_ROWS, COURSES)
    assert _ids(c.filter(q.contains_value("studentsEnrolled", 3))) == [101, 102]
    first = q.find_first(c, q.contains_value("studentsEnrolled", 3)
                         & (F.col("instructor") == "Dr. Adams"))
    assert _ids(first) == [102]
    remaining = delete_where(c, q.contains_value("studentsEnrolled", 2)
                             | (F.col("instructor") == "Dr. Smith")).table
    assert _ids(remaining) == []


def test_updates_in_exercise_order(spark):
    s = _students(spark)
    s = update_one(s, F.col("name") == "Bob", {"age": F.lit(25).cast("bigint")}).table
    s = s.withColumn("status", F.lit("active"))
    s = update_one(s, (F.col("name") == "Bob") & (F.col("scores.math") >= 75),
                   {"scores": inc_field("scores", "science", 5, SCORES)}).table
    s = update_where(s, (F.col("scores.science") < 80) & (F.col("age") > 22),
                     {"scores": inc_field("scores", "math", 5, SCORES)}).table
    rows = {r._id: (r.age, r.scores.math, r.scores.science, r.status) for r in s.collect()}
    assert rows == {1: (20, 85, 90, "active"), 2: (25, 78, 87, "active"),
                    3: (21, 92, 88, "active"), 4: (23, 73, 74, "active")}
    gone = delete_one(s, (F.col("name") == "Daisy") & (F.col("scores.science") < 80)).table
    assert _ids(gone) == [1, 2, 3]


def test_increment_of_missing_field_and_document(spark):
    s = spark.createDataFrame([(1, "A", None, None, None), (2, "B", None, (None, 70), None)],
                              STUDENTS)
    out = update_where(s, F.lit(True), {"scores": inc_field("scores", "math", 5, SCORES)}).table
    assert {r._id: tuple(r.scores) for r in out.collect()} == {1: (5, None), 2: (5, 70)}


def test_insert_many_ordered_stops_at_first_duplicate(spark):
    existing = spark.createDataFrame(STUDENT_ROWS[:1], STUDENTS)
    batch = spark.createDataFrame(STUDENT_ROWS, STUDENTS).withColumn("pos", F.col("_id"))
    ordered = insert_documents(existing, batch, "pos", ordered=True)
    assert _ids(ordered.changes) == []
    unordered = insert_documents(existing, batch, "pos", ordered=False)
    assert _ids(unordered.changes) == [2, 3, 4]
    assert _ids(unordered.table) == [1, 2, 3, 4]
    assert _ids(unordered.rejected) == [1]


def test_find_one_and_modify(spark):
    books = spark.createDataFrame(
        [(1, "1984", "Orwell", "Fiction", 1949), (2, "1984", "Orwell", "Fiction", 1950)],
        "_id long, title string, author string, genre string, publication_year long")
    _, doc = find_one_and_update(books, F.col("title") == "1984", {"genre": F.lit("Classic")})
    assert [(r._id, r.genre) for r in doc.collect()] == [(1, "Classic")]
    mutation, removed = find_one_and_delete(books, F.col("title") == "1984")
    assert _ids(removed) == [1] and _ids(mutation.table) == [2]
