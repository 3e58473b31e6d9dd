"""The academic flow on small hand-built tables: gates, grades, passes, credits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from transcripta.operators import academic as ac
from transcripta.operators import history as hi
from transcripta.operators.aggregates import count_by, maintain_counts

NOW = dt.datetime(2027, 1, 10)
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def enrollments(spark, rows):
    return spark.createDataFrame(rows, "enrollment_id bigint, student_id bigint, course_id bigint, term string")


def scores(spark, rows):
    return spark.createDataFrame([(i, g, None if s is None else Decimal(s)) for i, g, s in rows],
                                 "activity_id bigint, grade_id bigint, score decimal(4,2)")


def ledger(spark, rows):
    return spark.createDataFrame(rows, "student_id bigint, degree_id bigint, total_credits bigint")


@pytest.fixture
def prereq(spark):
    return spark.createDataFrame([(1, None, 9, 10)], "prerequisite_id bigint, required_course_id bigint, "
                                                     "course_id bigint, required_credits smallint")


def test_credit_gate_uses_lowest_ledger_total(spark, prereq):
    batch = enrollments(spark, [(1, 1, 9, "24S1"), (2, 2, 9, "24S1"), (3, 3, 9, "24S1")])
    book = ledger(spark, [(1, 1, 10), (2, 1, 9)])
    flagged = ac.check_enrollment_credits(batch, prereq, book)
    assert [r.enrollment_id for r in flagged.collect()] == [2]
    students = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "student_id bigint, degree_id bigint")
    strict = ac.check_enrollment_credits(batch, prereq, book, strict=True, students=students)
    assert sorted(r.enrollment_id for r in strict.collect()) == [2, 3]


def test_credit_gate_any_degree_versus_own_degree(spark, prereq):
    batch = enrollments(spark, [(1, 1, 9, "24S1")])
    book = ledger(spark, [(1, 1, 20), (1, 2, 3)])
    students = spark.createDataFrame([(1, 1)], "student_id bigint, degree_id bigint")
    assert ac.check_enrollment_credits(batch, prereq, book).count() == 1
    assert ac.check_enrollment_credits(batch, prereq, book, strict=True, students=students).count() == 0


def test_retake_opens_one_completion_and_two_grades(spark):
    batch = enrollments(spark, [(1, 1, 5, "24S1"), (2, 1, 5, "24S2")])
    assert ac.open_completions(batch, NOW).count() == 1
    assert ac.open_grades(batch).count() == 2


def test_activity_cap(spark):
    stored = scores(spark, [(1, 7, "60.00")])
    batch = scores(spark, [(2, 7, "40.00"), (3, 7, "40.01"), (4, 7, None)])
    assert [r.activity_id for r in ac.check_activity_cap(stored, batch).collect()] == [3]
    empty = scores(spark, [])
    pair = scores(spark, [(5, 8, "60.00"), (6, 8, "60.00")])
    assert ac.check_activity_cap(empty, pair).count() == 0
    assert ac.check_activity_cap(empty, pair, strict=True).count() == 2


def test_close_grades_truncates_each_score(spark):
    batch = enrollments(spark, [(1, 1, 1, "24S1"), (2, 1, 2, "24S1"), (3, 1, 3, "24S1")])
    acts = scores(spark, [(1, 1, "30.50"), (2, 1, "30.50"), (3, 2, "60.00"), (4, 2, "60.00"), (5, 3, None),
                          (1, 1, "30.50")])
    old = spark.createDataFrame([(3, 7)], "grade_id bigint, total smallint")
    got = {r.grade_id: r.total for r in ac.close_grades(batch, acts, old).collect()}
    assert got == {1: 60, 2: 100, 3: 7}


def test_pass_mark_and_no_revocation(spark):
    batch = enrollments(spark, [(1, 1, 1, "24S1"), (2, 2, 1, "24S1")])
    acts = scores(spark, [(1, 1, "60.00"), (2, 2, "61.00")])
    first = ac.close_term(batch, acts, NOW)
    got = {r.student_id: (r.passed, r.passed_at) for r in first.collect()}
    assert got == {1: (False, None), 2: (True, NOW)}
    regraded = scores(spark, [(1, 1, "60.00"), (2, 2, "10.00")])
    later = ac.close_term(batch, regraded, dt.datetime(2027, 6, 1), completions=first)
    assert {r.student_id: (r.passed, r.passed_at) for r in later.collect()} == got
    again = ac.close_term(batch, acts, NOW, completions=first)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


@pytest.fixture
def catalog(spark):
    courses = spark.createDataFrame([(1, 6), (2, 8), (3, 5), (4, None)], "course_id bigint, credits smallint")
    listings = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (3, 2), (1, 1), (4, 1)], "course_id bigint, degree_id bigint")
    degrees = spark.createDataFrame([(1,), (2,)], "degree_id bigint")
    return courses, listings, degrees


def passes(spark, rows):
    return spark.createDataFrame([(c, s, True) for c, s in rows], "course_id bigint, student_id bigint, passed boolean")


def test_credits_count_once_and_add_up(spark, catalog):
    courses, listings, degrees = catalog
    one = ac.earned_credits(passes(spark, [(1, 10)]), courses, listings, degrees)
    assert [(r.student_id, r.degree_id, r.total_credits) for r in one.collect()] == [(10, 1, 6)]
    two = ac.earned_credits(passes(spark, [(1, 10), (2, 10)]), courses, listings, degrees)
    assert [(r.total_credits, r.courses) for r in two.collect()] == [(14, 2)]
    shared = ac.earned_credits(passes(spark, [(3, 10)]), courses, listings, degrees)
    assert sorted((r.degree_id, r.total_credits) for r in shared.collect()) == [(1, 5), (2, 5)]
    unlisted = spark.createDataFrame([(5, 10, True)], "course_id bigint, student_id bigint, passed boolean")
    assert ac.earned_credits(unlisted, courses, listings, degrees).count() == 0
    null_credits = ac.earned_credits(passes(spark, [(4, 10)]), courses, listings, degrees)
    assert [r.total_credits for r in null_credits.collect()] == [0]


def test_incremental_ledger_equals_rebuilt(spark, catalog):
    courses, listings, degrees = catalog
    before = passes(spark, [(1, 10), (3, 11)])
    after = passes(spark, [(1, 10), (3, 11), (2, 10), (3, 10)])
    start = ac.earned_credits(before, courses, listings, degrees).select("student_id", "degree_id", "total_credits")
    grown = ac.accrue_credits(start, ac.newly_passed(before, after), courses, listings, degrees)
    rebuilt = ac.earned_credits(after, courses, listings, degrees).select("student_id", "degree_id", "total_credits")
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_maintained_counts_drop_empty_groups(spark):
    stored = spark.createDataFrame([(1, 1), (3, 2)], "course_id bigint, enrollments bigint")
    inserted = spark.createDataFrame([(3,), (4,)], "course_id bigint")
    deleted = spark.createDataFrame([(1,)], "course_id bigint")
    got = {r.course_id: r.enrollments for r in maintain_counts(stored, inserted, deleted, ["course_id"],
                                                               "enrollments").collect()}
    assert got == {3: 3, 4: 1}


def test_clean_enrollments_keeps_lowest_id(spark):
    students = spark.createDataFrame([(1,), (2,)], "student_id bigint")
    courses = spark.createDataFrame([(1,), (3,)], "course_id bigint")
    raw = spark.createDataFrame(
        [(5, 1, 1, "24s1  ", None), (4, 1, 1, "24S1", None), (4, 1, 1, "24S1", None), (6, 2, 1, "85S20", None),
         (7, 9, 1, "24S1", None), (8, 2, None, "24S1", None), (9, 2, 3, "24S1\n", None), (10, 2, 3, None, None)],
        "enrollment_id bigint, student_id bigint, course_id bigint, term string, submitted_at timestamp_ntz")
    kept = ac.clean_enrollments(raw, students, courses)
    assert [(r.enrollment_id, r.term) for r in kept.collect()] == [(4, "24S1")]
    assert count_by(kept, ["course_id"], "n").first().n == 1


def test_history_periods_and_as_of(spark):
    changes = spark.createDataFrame(
        [(1, 7, "upsert", T1, "Ana"), (2, 7, "upsert", T2, "Ana María"), (3, 7, "delete", T3, None),
         (2, 7, "upsert", T2, "Ana María"), (4, 8, "upsert", T1, "Leo"), (5, 8, "upsert", T1, "Leo B")],
        "seq bigint, student_id bigint, op string, change_time timestamp_ntz, first_name string")
    versions = hi.version_rows(changes, ["student_id"], ["first_name"])
    got = sorted((r.student_id, r.valid_from, r.valid_to, r.first_name) for r in versions.collect())
    open_end = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
    assert got == [(7, T1, T2, "Ana"), (7, T2, T3, "Ana María"), (8, T1, open_end, "Leo B")]
    at_t2 = hi.rows_as_of(versions, T2, ["student_id"], ["first_name"])
    assert sorted((r.student_id, r.first_name) for r in at_t2.collect()) == [(7, "Ana María"), (8, "Leo B")]
    at_t3 = hi.rows_as_of(versions, T3, ["student_id"], ["first_name"])
    assert [r.student_id for r in at_t3.collect()] == [8]


def test_merge_latest_change_wins(spark):
    current = spark.createDataFrame([(7, "Ana"), (8, "Leo"), (9, "Eva")], "student_id bigint, first_name string")
    changes = spark.createDataFrame(
        [(1, 7, "upsert", T1, "Ana B"), (2, 7, "delete", T1, None), (3, 8, "upsert", T2, None),
         (4, 8, "upsert", T1, "late"), (5, 10, "upsert", T1, "New")],
        "seq bigint, student_id bigint, op string, change_time timestamp_ntz, first_name string")
    merged = hi.merge_changes(current, changes, ["student_id"], ["first_name"])
    assert sorted(map(tuple, merged.collect())) == [(8, None), (9, "Eva"), (10, "New")]
    twice = hi.merge_changes(merged, changes, ["student_id"], ["first_name"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))


def _log_row(i, t, principal, group, action=None, permission=None, scope=None, target=None, role=None):
    return (i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=t), principal, group, action, permission, scope,
            target, role, True, "host")


def largest_share(df) -> float:
    """Share of the rows that lie in the fullest partition."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    return max(sizes) / sum(sizes)


def test_requests_for_a_popular_course_are_grouped_by_several_tasks(spark):
    requests = enrollments(spark, [(i, i, 1, "24S1") for i in range(800)])
    students, courses = spark.range(800).toDF("student_id"), spark.range(50).toDF("course_id")
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in large}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        kept = ac.first_per_key(ac.valid_requests(requests, students, courses), carry=())
        assert kept.count() == 800
        assert largest_share(kept) < 0.5
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_passes_of_a_course_that_all_degrees_list_are_spread(spark):
    degrees = ac.FEW_DEGREES + 4
    routes = spark.createDataFrame([(1, d, 5) for d in range(degrees)], "course_id bigint, degree_id bigint, credits bigint")
    listed = ac.listed_passes(passes(spark, [(1, i) for i in range(800)]), routes)
    assert listed.count() == 800 * degrees
    assert largest_share(listed) < 0.5


def test_common_and_other_courses_add_up_in_each_degree(spark):
    degrees = range(ac.FEW_DEGREES + 4)
    routes = spark.createDataFrame([(1, d, 5) for d in degrees] + [(2, 0, 3), (2, 99, 3)],
                                   "course_id bigint, degree_id bigint, credits bigint")
    totals = ac.credits_for(passes(spark, [(1, 10), (2, 10), (1, 11), (7, 11)]), routes)
    assert sorted(map(tuple, totals.collect())) == sorted(
        [(10, 0, 8, 2), (10, 99, 3, 1)] + [(10, d, 5, 1) for d in degrees if d] + [(11, d, 5, 1) for d in degrees])
