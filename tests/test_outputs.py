"""Tables that jobs write beside their result, read back from the folder the caller names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from recordflow.functions.procedures import register_emp_salary
from recordflow.operators.search import scan_search
from recordflow.plans import books, changes, courses, employees, events
from recordflow.sources.tables import EMP_CHANGES, SYS_EVENTS

NOON = dt.datetime(2026, 5, 4, 12)


@pytest.fixture()
def written(spark, scratch):
    """Writes small tables as a data folder and reads what a job put under ``out``."""
    class Folder:
        data, out = f"{scratch}/data", f"{scratch}/out"

        def table(self, name, rows, schema):
            spark.createDataFrame(rows, schema).write.parquet(f"{self.data}/{name}.parquet")

        def read(self, name, *cols):
            return sorted(map(tuple, spark.read.parquet(f"{self.out}/{name}").select(*cols)
                              .collect()), key=repr)
    return Folder()


def _image(salary, department=10):
    return ("Ada", "Byron", Decimal(salary), None, "IT_PROG", department)


def test_triggers_write_bonus_archive_audit_and_refusals(spark, written):
    written.table("emp_changes", [
        (1, 1, "I", 7, None, _image(500), "HR", NOON), (1, 1, "I", 7, None, _image(500), "HR", NOON),
        (2, 2, "U", 7, _image(500), _image(10001), "HR", NOON),
        (3, 2, "U", 8, _image(500), _image(600), "HR", NOON),
        (4, 3, "D", 7, _image(500), None, "IT", NOON)], EMP_CHANGES)
    changes.employee_change_triggers(spark, written.data, written.out).collect()
    assert written.read("employee_bonus", "employee_id", "bonus") == [(7, 50)]
    assert written.read("deleted_employees_log", "employee_id", "last_name", "deleted_by") == [
        (7, "Byron", "IT")]
    assert written.read("audit", "seq", "operation") == [(1, "Insert"), (4, "Delete")]
    assert written.read("refused", "seq") == [(2,), (3,)]


def test_view_inserts_write_created_departments_and_rejected_rows(spark, written):
    written.table("departments", [(10, "A", None, None)],
                  "department_id long, department_name string, location_id long, manager_id long")
    written.table("emp_changes", [
        (seq, 1, "I", 6 + seq, None, _image(1, department), "HR", NOON)
        for seq, department in enumerate([10, 77, 77, None], 1)], EMP_CHANGES)
    changes.emp_dept_view_insert(spark, written.data, written.out).collect()
    assert written.read("departments_created", "*") == [(77, "Dept 77")]
    assert written.read("employees_added", "employee_id", "email", "job_id") == [
        (7, "ABYRON", "IT_PROG"), (8, "ABYRON", "IT_PROG"), (9, "ABYRON", "IT_PROG")]
    assert written.read("rejected", "employee_id") == [(10,)]


def test_policies_hold_at_the_edges_of_business_hours(spark, written):
    def event(seq, hour, minute, second, kind="ALTER", name="EMPLOYEES", obj_type="TABLE"):
        return (seq, NOON.replace(hour=hour, minute=minute, second=second), "U" * 40, kind,
                obj_type, "HR", name, None, None)
    written.table("sys_events", [
        event(1, 7, 59, 59), event(2, 8, 0, 0), event(3, 17, 59, 59), event(4, 18, 0, 0),
        event(5, 12, 0, 0, "DROP", "AUDIT_LOG"), event(6, 12, 0, 0, "DROP", "audit_log"),
        event(7, 12, 0, 0, "DROP", "N" * 50), event(8, 12, 0, 0, "DROP", "N" * 51),
        event(9, 12, 0, 0, "CREATE", "NEW")], SYS_EVENTS)
    flags = {r.seq: r.error_code
             for r in events.ddl_event_policies(spark, written.data, written.out).collect()}
    assert flags == {1: -20002, 2: None, 3: None, 4: -20002, 5: -20003, 6: None, 7: None, 8: None,
                     9: None}
    assert written.read("drop_log", "object_name") == [("N" * 50,), ("audit_log",)]
    assert written.read("drop_log_refused", "object_name") == [("N" * 51,)]
    assert written.read("audit_log", "obj_name") == [("NEW",)]


def test_a_search_uses_a_stored_index(spark, sf0001, scratch):
    books.book_text_index_build(spark, sf0001, f"{scratch}/index")
    found = books.book_text_search_indexed(spark, sf0001, "road BOLT", f"{scratch}/index")
    scanned = scan_search(spark.read.parquet(f"{sf0001}/books.parquet"), "road BOLT",
                          ["title", "author"]).select("_id", "title")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, scanned.collect())) != []


def test_cleaned_courses_need_no_second_clean_up(spark, written):
    written.table("students", [(1, "a"), (2, "b"), (3, "c")], "_id long, name string")
    written.table("courses", [(1, "x", "i", [3, 9, 1, None, 3]), (2, "y", "i", None), (3, "z", "i", []),
                              (4, "q", "i", [9]), (5, "r", "i", [2, 1])],
                  "_id long, courseName string, instructor string, studentsEnrolled array<long>")
    report = courses.course_enrolment_cleanup(spark, written.data, written.out)
    assert sorted(map(tuple, report.collect())) == [(1, 2, 1, 2), (4, 1, 0, 0)]
    assert [r[1] for r in written.read("courses", "_id", "studentsEnrolled")] == [
        [3, 1], None, [], [], [2, 1]]


def test_bulk_changes_write_each_table(spark, sf0001, scratch):
    result = employees.bulk_changes_with_triggers(spark, sf0001, scratch + "/out")
    read = {name: spark.read.parquet(f"{scratch}/out/{name}")
            for name in ("employees", "changes", "audit", "deleted_employees_log", "statements")}
    before = spark.read.parquet(f"{sf0001}/employees.parquet").count()
    deleted = read["deleted_employees_log"].count()
    assert read["employees"].count() == before - deleted and deleted > 0
    assert read["changes"].count() == read["audit"].count() == result.count()
    assert [r.accepted for r in read["statements"].orderBy("stmt_id").collect()][2:] == [True, True]


def test_salary_lookup_as_a_table_function(spark, sf0001):
    staff = spark.read.parquet(f"{sf0001}/employees.parquet")
    known = staff.filter("salary IS NOT NULL").first()
    name = register_emp_salary(spark, staff)
    assert [r.salary for r in spark.sql(f"SELECT * FROM {name}({known.employee_id})").collect()] \
        == [known.salary]
