"""As-of joins, reachability, key rules and planning reports against rows set by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from transcripta.operators import academic as ac
from transcripta.operators import planning as pl
from transcripta.operators.graph import reachable
from transcripta.operators.key_rules import ForeignKey, KeyRules, delete_by_rules
from transcripta.operators.ordering import as_of_join
from transcripta.operators.timetable import exam_timetable
from transcripta.plans import academic, history, planning
from transcripta.schemas import RAW_SCHEMAS
from transcripta.sources.sinks import read_published


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_as_of_join_matches_brute_force_with_a_hot_key(spark):
    draw = random.Random(4)
    key = lambda: draw.choice([1, 1, 1, 1, 2, 3, None])  # most rows share key 1, which spans several slices
    changes = [(key(), draw.choice([None, *range(30)]), seq, f"v{seq}") for seq in range(300)]
    asks = [(i, key(), draw.choice([None, *range(-2, 33)])) for i in range(500)]
    found = as_of_join(spark.createDataFrame(asks, "id int, k int, at int"), spark.createDataFrame(changes, "k int, t int, seq int, v string"),
                       ["k"], ["at"], ["t", "seq"], {"value": "v"})
    assert found.columns == ["id", "k", "at", "value"]

    def latest(k, at):
        before = [(t, seq, v) for other, t, seq, v in changes if other == k and t is not None and at is not None and t <= at]
        return max(before)[2] if before else None

    assert rows(found) == sorted([(i, k, at, latest(k, at)) for i, k, at in asks], key=str)


def test_facts_keep_the_student_as_known_at_submission(spark):
    enrollments = spark.createDataFrame(
        [(1, 7, 1, "23S1", day(1)), (2, 7, 1, "23S2", day(10)), (3, 7, 1, "24S1", day(30)), (4, 8, 1, "23S1", day(5))],
        "enrollment_id long, student_id long, course_id long, term string, submitted_at timestamp_ntz")
    scores = spark.createDataFrame([(1, 2, 30.5), (2, 2, 30.5)], "activity_id long, grade_id long, score double").withColumn(
        "score", F.col("score").cast("decimal(4,2)"))
    feed = [(10, 7, "upsert", day(10), True, 5), (11, 7, "upsert", day(10), None, 6), (12, 7, "delete", day(20), None, None)]
    schema = "seq long, student_id long, op string, change_time timestamp_ntz, active boolean, degree_id long"
    expected = [(1, 7, 1, "23S1", 1, 0, None, None, None),  # no change yet
                (2, 7, 1, "23S2", 2, 60, 11, 6, None),  # the later of two changes at the very instant
                (3, 7, 1, "24S1", 3, 0, None, None, None),  # deleted by then
                (4, 8, 1, "23S1", 1, 0, None, None, None)]
    assert rows(ac.enrollment_facts(enrollments, scores, spark.createDataFrame(feed, schema))) == expected
    later = [*feed, (13, 7, "upsert", day(31), True, 9)]
    assert rows(ac.enrollment_facts(enrollments, scores, spark.createDataFrame(later, schema))) == expected


def test_chains_circles_and_self_requirements(spark):
    links = [(i, i + 1) for i in range(1, 50)] + [(60, 61), (61, 62), (62, 60), (70, 70), (1, 3), (1, 2), (80, 999), (81, None)]
    courses = spark.createDataFrame([(i,) for i in [*range(1, 51), 60, 61, 62, 70, 80, 81]], "course_id long")
    required = spark.createDataFrame(links, "course_id long, required_course_id long")
    found = {(r.course_id, r.required_id): (r.steps, r.circular) for r in pl.prerequisite_chains(required, courses).collect()}
    chain = {(a, b): (b - a - (a == 1 and b > 2), False) for a in range(1, 50) for b in range(a + 1, 51)}
    circle = {(a, b): ((b - a - 1) % 3 + 1, True) for a in (60, 61, 62) for b in (60, 61, 62)}
    assert found == chain | circle | {(70, 70): (1, True)}
    assert reachable(required.limit(0), "course_id", "required_course_id").count() == 0


LOG = RAW_SCHEMAS["security_log"].fieldNames()


def test_demand_equals_a_count_over_all_pairs(spark):
    draw = random.Random(6)
    courses, degrees = range(1, 9), range(1, 4)
    listed = {(c, d) for c in courses for d in degrees if draw.random() < 0.6}
    required = {c: draw.choice([None, 0, 5, 10]) for c in courses}
    students = {s: (draw.choice([True, True, False, None]), draw.choice([1, 1, 2, 3, 9, None])) for s in range(60)}
    passed = {(c, s): draw.random() < 0.5 for c in courses for s in students if draw.random() < 0.3}
    ledger = {(s, d): draw.randrange(15) for s in students for d in degrees if draw.random() < 0.4}
    frame = spark.createDataFrame
    found = pl.course_demand(
        frame([(c,) for c in courses], "course_id long"), frame([(s, *v) for s, v in students.items()], "student_id long, active boolean, degree_id long"),
        frame([(d,) for d in degrees], "degree_id long"), frame([*listed, *listed], "course_id long, degree_id long"),
        frame([(c, r) for c, r in required.items() if c > 1], "course_id long, required_credits int"),
        frame([(c, s, p) for (c, s), p in passed.items()], "course_id long, student_id long, passed boolean"),
        frame([(*k, v) for k, v in ledger.items()], "student_id long, degree_id long, total_credits long"))
    expected = []
    for c in courses:
        need = [s for s, (active, degree) in students.items() if active and (c, degree) in listed and not passed.get((c, s))]
        low = {s: min([v for (x, _), v in ledger.items() if x == s], default=None) for s in need}
        ready = [s for s in need if low[s] is None or c == 1 or not required[c] or required[c] <= low[s]]
        expected.append((c, len(need), len(ready), sum((c, s) in passed for s in need)))
    assert rows(found) == expected


@pytest.fixture(scope="module")
def taken(spark):
    """Student 1 skips a term and returns, student 2 stays one term, student 3 starts later."""
    pairs = [(1, 5, "19S2"), (1, 6, "19S2"), (1, 7, "19S2"), (1, 5, "20S2"), (2, 6, "19S2"), (2, 7, "19S2"), (3, 5, "20S1"), (3, 9, "20S1")]
    return pairs, spark.createDataFrame(pairs, "student_id long, course_id long, term string")


def test_exam_conflicts_count_each_pair_once(taken):
    pairs, enrollments = taken
    found = pl.exam_conflicts(enrollments)
    assert rows(found) == [("19S2", 5, 6, 1), ("19S2", 5, 7, 1), ("19S2", 6, 7, 2), ("20S1", 5, 9, 1)]
    lists = {(s, t): [c for x, c, y in pairs if (x, y) == (s, t)] for s, _, t in pairs}
    assert sum(r.students for r in found.collect()) == sum(len(list(combinations(x, 2))) for x in lists.values())


def test_timetable_of_rows_set_by_hand(spark):
    """Course 6 has the most conflicts; 5 and 7 share a student, 8 meets only 6, and 9 meets none."""
    pairs = [(1, 5), (1, 6), (1, 7), (2, 6), (2, 8), (3, 9), (3, 9)]
    enrollments = spark.createDataFrame([(s, c, "19S2") for s, c in pairs] + [(1, 8, "20S1")], "student_id long, course_id long, term string")
    for block in (1, 2, 100):
        assert rows(exam_timetable(enrollments, block)) == [
            ("19S2", 5, 2, 1), ("19S2", 6, 1, 2), ("19S2", 7, 3, 1), ("19S2", 8, 2, 1), ("19S2", 9, 1, 1), ("20S1", 8, 1, 1)]
    assert rows(exam_timetable(enrollments.limit(0))) == []


def check_timetable(timetable: list[tuple], enrollments: list[tuple]) -> None:
    """The rules of a timetable: no clash, no course that could move down, and no more slots than the conflicts explain."""
    taken, students = defaultdict(set), defaultdict(set)
    for student, course, term in enrollments:
        taken[term, student].add(course)
        students[term, course].add(student)
    met = {course: set() for course in students}
    for (term, _), courses in taken.items():
        for course in courses:
            met[term, course] |= {(term, other) for other in courses if other != course}
    slots = {(term, course): slot for term, course, slot, _ in timetable}
    assert sorted((t, c, n) for t, c, _, n in timetable) == sorted((t, c, len(s)) for (t, c), s in students.items())
    for course, others in met.items():
        around = {slots[other] for other in others}
        assert slots[course] not in around and set(range(1, slots[course])) <= around
    for term in {t for t, _ in slots}:
        degrees = sorted((len(met[c]) for c in met if c[0] == term), reverse=True)
        assert max(slots[c] for c in slots if c[0] == term) <= max(k for k, d in enumerate(degrees, 1) if d >= k - 1)


def test_timetable_keeps_its_rules_over_several_blocks(spark):
    draw = random.Random(8)
    pairs = [(draw.randrange(60), int(40 * draw.random() ** 2), draw.choice(["19S1", "19S2"])) for _ in range(300)]
    check_timetable(rows(exam_timetable(spark.createDataFrame(pairs, "student_id long, course_id long, term string"), block=7)), pairs)


def test_written_timetable_keeps_its_rules(spark, root_odd, tmp_path):
    planning.schedule_exams_job(spark, root_odd, str(tmp_path / "exams"))
    written = spark.read.parquet(str(tmp_path / "exams")).select("term", "course_id", "slot", "students")
    clean = academic.clean_enrollments(spark, root_odd).select("student_id", "course_id", "term")
    check_timetable(rows(written), rows(clean))


def test_retention_counts_students_who_return(taken):
    assert rows(pl.cohort_retention(taken[1])) == [("19S2", 0, 2, 2, 1.0), ("19S2", 2, 2, 1, 0.5), ("20S1", 0, 1, 1, 1.0)]


def test_late_requests_by_the_last_deadline(spark):
    requests = [(1, "24s1 ", "api", day(5)), (2, "24S1", "api", day(6)), (2, "24S1", "api", day(6)), (3, "24S2", "api", day(6)), (4, "bad", "api", day(6))]
    terms = [("24S1", day(2)), ("24s1  ", day(5)), ("24S1", None), ("24S2", None)]
    found = pl.late_share(spark.createDataFrame(requests, "enrollment_id long, term string, channel string, submitted_at timestamp_ntz"),
                          spark.createDataFrame(terms, "term string, enroll_until timestamp_ntz"))
    assert rows(found) == [("24S1", "api", 2, 1, 0.5), ("24S2", "api", 1, None, None)]


def test_deletes_follow_all_keys_or_are_refused(spark):
    """Student 1 has a graded enrollment, student 2 an ungraded one, student 3 none; degree 8 is in use by students only."""
    frame = spark.createDataFrame
    tables = {"students": frame([(1, 8), (2, 8), (3, None), (4, 9)], "student_id int, degree_id int"),
              "degrees": frame([(8,), (9,)], "degree_id int"), "courses": frame([(5, 9)], "course_id int, degree_id int"),
              "enrollments": frame([(10, 1), (20, 2), (20, 2), (40, 4)], "enrollment_id int, student_id int"),
              "grades": frame([(100, 10), (101, 10)], "grade_id int, enrollment_id int")}
    rules = KeyRules({"grades": ["grade_id"], "enrollments": ["enrollment_id"], "students": ["student_id"], "courses": ["course_id"], "degrees": ["degree_id"]},
                     [ForeignKey("enrollments", "student_id", "students", "cascade"), ForeignKey("grades", "enrollment_id", "enrollments", "restrict"),
                      ForeignKey("students", "degree_id", "degrees", "set null"), ForeignKey("courses", "degree_id", "degrees", "restrict")])
    doomed = {"students": frame([(1,), (2,), (3,)], "student_id int"), "degrees": tables["degrees"]}
    after, verdicts = delete_by_rules(tables, rules, doomed)
    assert rows(verdicts) == [("degrees", 8, 0, 2, 0, True), ("degrees", 9, 0, 1, 1, False),
                              ("students", 1, 1, 0, 2, False), ("students", 2, 1, 0, 0, True), ("students", 3, 0, 0, 0, True)]
    assert set(after) == {"students", "degrees", "enrollments"}
    assert rows(after["students"]) == [(1, None), (4, 9)] and rows(after["degrees"]) == [(9,)]
    assert rows(after["enrollments"]) == [(10, 1), (40, 4)]


def test_key_rules_reject_circles_and_ignore_blockers_that_go_too(spark):
    circle = KeyRules({"a": ["id"], "b": ["id"]}, [ForeignKey("a", "b_id", "b", "cascade"), ForeignKey("b", "a_id", "a", "cascade")])
    with pytest.raises(ValueError):
        circle.parents_first()
    twice = KeyRules({"a": ["id"], "b": ["id"]}, [ForeignKey("b", "owner", "a", "cascade"), ForeignKey("b", "checker", "a", "restrict")])
    tables = {"a": spark.createDataFrame([(1,), (2,)], "id int"), "b": spark.createDataFrame([(7, 1, 1), (8, 2, 1)], "id int, owner int, checker int")}
    _, verdicts = delete_by_rules(tables, twice, {"a": tables["a"]})
    assert rows(verdicts) == [("a", 1, 1, 0, 1, False), ("a", 2, 1, 0, 0, True)]


def test_people_with_one_mail_become_one(spark):
    students = spark.createDataFrame([(5, "A@x "), (3, "a@X"), (4, "á@x"), (6, " "), (7, ""), (8, None), (9, " a@x")], "student_id long, email string")
    requests = spark.createDataFrame([(1, 5, 10), (2, 3, 10), (3, 6, 10), (4, 99, 10)], "enrollment_id long, student_id long, course_id long")
    people, moved = ac.merge_people(students, requests)
    assert [r[0] for r in rows(people)] == [3, 4, 6, 7, 8, 9]
    assert rows(moved.select("enrollment_id", "student_id", "requested_as")) == [(1, 3, 5), (2, 3, 3), (3, 6, 6), (4, 99, 99)]
    assert rows(ac.merge_people(people, moved.drop("requested_as"))[1].drop("requested_as")) == rows(moved.drop("requested_as"))


def test_refused_changes_have_no_effect(spark, tmp_path):
    change = lambda seq, student, op, at, first="F", age=20, degree=1: (seq, student, op, day(at), first, "L", None, age, True if first else None, degree)
    feed = [change(1, 1, "upsert", 1), change(2, 1, "upsert", 2, age=15), change(3, 2, "upsert", 1, degree=9), change(4, 2, "upsert", 0, age=30),
            change(5, 3, "delete", 1, None, None, None), change(6, 4, "upsert", 1, None, 10, None), change(6, 4, "upsert", 1, None, 10, None)]
    stored = [(i, "Old", "L", None, None, 40, True, None, None, None, None, day(0)) for i in (1, 3, 4)]
    for name, data in {"student_changes": feed, "students": stored, "degrees": [(1, "Law")]}.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [(1, "F", 20), (2, "F", 30), (4, "Old", 40)]
    assert rows(history.apply_checked_student_changes(spark, str(tmp_path)).select("student_id", "first_name", "age")) == expected
    for _ in range(2):
        history.apply_checked_student_changes_job(spark, str(tmp_path), f"{tmp_path}/out", "v1")
        assert rows(read_published(spark, f"{tmp_path}/out", "students").select("student_id", "first_name", "age")) == expected
        assert rows(read_published(spark, f"{tmp_path}/out", "refused_changes").select("seq", "rule")) == [(2, "age"), (3, "degree"), (6, "not_null")]


def test_a_course_is_passed_with_the_score_that_reaches_the_mark(spark):
    scores = [(1, 10, 1, 1, 30.9, day(1)), (1, 10, 1, 2, 31.0, day(2)), (1, 10, 1, 3, -5.0, day(3)), (1, 10, 2, 4, 61.0, day(5)),
              (1, 11, 3, 5, 60.99, day(1)), (2, 11, 4, 6, 61.0, day(2)), (1, 12, 5, 7, 70.0, day(2)), (1, 13, 6, 8, 70.0, day(9))]
    passes = ac.passed_courses(spark.createDataFrame(
        scores, "student_id long, course_id long, grade_id long, activity_id long, score double, recorded_at timestamp_ntz"))
    assert rows(passes) == [(1, 10, day(2)), (1, 12, day(2)), (1, 13, day(9)), (2, 11, day(2))]
    routes = spark.createDataFrame([(10, 1, 5), (12, 1, 3), (13, 1, 2), (13, 2, 2), (11, 1, 0)], "course_id long, degree_id long, credits long")
    assert rows(ac.dated_credits(passes, routes)) == [(1, 1, 10, day(2), 8), (1, 1, 12, day(2), 8), (1, 1, 13, day(9), 10), (1, 2, 13, day(9), 2), (2, 1, 11, day(2), 0)]
