"""Named jobs over a folder of made-up tables, against rows set by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from transcripta.operators import academic as ac
from transcripta.operators.governance_policy import register_policy_function
from transcripta.plans import academic, changes, reports
from transcripta.schemas import RAW_SCHEMAS

AT, EARLY, LATE = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1)


def student(key, first, last, email, phone=None, age=20, active=True, degree=1):
    return key, first, last, email, phone, age, active, degree, None, None, None, AT


TABLES = {
    "degrees": [(1, "Law"), (2, "Art")],
    "courses": [(10, "Data Basics", 5, None, None, 1), (11, "big DATA", 11, None, None, 2), (12, "Drawing", None, None, None, 7)],
    "degree_courses": [(10, 1), (10, 1), (11, 9), (12, None)],
    "prerequisites": [(1, None, 10, 0), (2, 10, 11, 5), (3, 99, 11, 0)],
    "students": [student(1, "Ana", "García", "ana@x.org", None), student(2, "Bo", "GARCÍA ", "Ana@X.org ", "555", age=None),
                 student(3, "Cy", "Garcia", None, active=False), student(4, "Di", "Roe", "di@x.org", "1", active=None, degree=8)],
    # Early requests, then a batch: a retake, a new course, a repeated delivery, a duplicate, and three with faults.
    "enrollments": [(1, 1, 10, "24S1", EARLY, "web"), (2, 2, 10, "24S1", EARLY, "web"), (3, 1, 10, "24s2 ", LATE, "web"), (4, 2, 11, "24S2", LATE, "api"),
                    (4, 2, 11, "24S2", LATE, "api"), (5, 2, 11, "24S2", LATE, "api"), (6, 1, None, "24S2", LATE, "api"), (7, 77, 10, "24S2", LATE, "api"),
                    (8, 1, 12, "99", LATE, "api")],
    "activities": [(1, "exam", None, None, AT, None, 1, 1, AT), (2, "exam", None, None, AT, None, 88, 88, AT)],
    "security_log": [(1, AT, "Eve ", "FAILED_DATABASE_AUTHENTICATION_GROUP", None, None, None, None, None, False, "h"),
                     (2, AT, "dba", "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP", "grant", "SELECT", "object", 5, None, True, "h"),
                     (2, AT, "dba", "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP", "grant", "SELECT", "object", 5, None, True, "h"),
                     (3, AT, "dba", "SCHEMA_PERMISSION_CHANGE_GROUP", "grant", "SELECT", "schema", 5, None, True, "h")],
    "db_objects": [(5, 50, "main", "a", "VIEW", None), (6, 50, "main", "b", "VIEW", [5]), (7, 51, "lab", "a", "USER_TABLE", None)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_appended_students_get_ids_and_defaults(spark, root):
    added = {r.student_id: r for r in changes.append_batch(spark, root).collect()}
    assert sorted(added) == [1, 2, 3, 4, 5]
    assert (added[5].first_name, added[5].email, added[5].active, added[5].age) == ("Bo", "Ana@X.org ", True, None)


def test_enrollment_batch_opens_grades_and_completions_once(spark, root, tmp_path):
    stored = lambda name, *columns: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").select(*columns).collect()))
    for _ in range(2):  # a rerun appends nothing twice
        academic.enroll_requests_job(spark, root, str(tmp_path))
        assert stored("enrollments", "enrollment_id") == [(1,), (2,), (3,), (4,)]
        assert stored("grades", "grade_id", "total") == [(3, 0), (4, 0)]  # the retake has a new grade
        assert stored("completions", "course_id", "student_id", "passed") == [(11, 2, False)]  # but keeps its completion
        assert stored("quarantine", "enrollment_id", "reason") == [(5, "duplicate"), (6, "course"), (7, "student"), (8, "term")]
        assert stored("course_counts", "course_id", "enrollments") == [(10, 3), (11, 1)]


def test_policy_function_returns_a_row_for_true_only(spark):
    register_policy_function(spark)
    flags = "VALUES (1, true), (2, false), (3, CAST(NULL AS BOOLEAN)) AS t(id, flag)"
    assert [tuple(r) for r in spark.sql(f"SELECT id, allowed FROM {flags}, LATERAL allow_active(flag)").collect()] == [(1, 1)]


def test_own_degree_lookups_form_no_ledger_rows_for_other_degrees(spark, tmp_path, monkeypatch):
    degrees = range(ac.FEW_DEGREES + 4)  # all of them list course 1
    tables = {
        "degrees": [(d, f"Degree {d}") for d in degrees],
        "courses": [(1, "Intro", 5, None, None, 0), (2, "Next", 3, None, None, 0)],
        "degree_courses": [(1, d) for d in degrees] + [(2, 0), (2, 0)],
        "prerequisites": [(1, None, 2, 6)],
        "students": [student(1, "Ana", "Roe", None, degree=0), student(1, "Ana", "Roe", None, degree=0), student(2, "Bo", "Roe", None, degree=3),
                     student(3, "Cy", "Roe", None, degree=None), student(4, "Di", "Roe", None, degree=99)],
        "enrollments": [(s, s, 1, "24S1", AT, "web") for s in (1, 2, 3, 4)] + [(10 + s, s, 2, "24S2", AT, "web") for s in (1, 2, 3)],
        "activities": [(g, "exam", None, Decimal("61.00"), AT, None, g, g, AT) for g in (1, 2, 3, 4, 11)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    ledgers, whole = [], ac.earned_credits
    monkeypatch.setattr(ac, "earned_credits", lambda *a, **k: ledgers.append(whole(*a, **k)) or ledgers[-1])

    progress = reports.student_credit_progress(spark, str(tmp_path))
    assert sorted(map(tuple, progress.collect())) == [(1, 0, 8, 8, 1.0), (1, 0, 8, 8, 1.0), (2, 3, 5, 5, 1.0),
                                                      (3, None, 0, None, None), (4, 99, 0, None, None)]
    short = academic.check_enrollment_credits_strict(spark, str(tmp_path))
    assert sorted(map(tuple, short.collect())) == [(12, 2, 2, 6, 5), (13, 3, 2, 6, 0)]
    for ledger in ledgers:
        assert sorted(map(tuple, ledger.collect())) == [(1, 0, 8, 2), (2, 3, 5, 1)]
    assert len(ledgers) == 2
