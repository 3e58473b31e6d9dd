"""The term replay against a plain-Python replay of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from transcripta.operators.academic import FEW_DEGREES
from transcripta.operators.term_gate import course_listings
from transcripta.plans import replay
from transcripta.schemas import RAW_SCHEMAS

TERM = re.compile(r"[12][0-9][Ss][12]")


def _read(root: str, name: str):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()


def brute_force_ledger(root: str) -> list[tuple]:
    """Replay the terms one request at a time with dictionaries."""
    students = set(_read(root, "students")["student_id"].dropna())
    courses = _read(root, "courses")
    course_credits = {c: (0 if cr is None or cr != cr else int(cr))
                      for c, cr in zip(courses["course_id"], courses["credits"])}
    degrees = set(_read(root, "degrees")["degree_id"].dropna())
    routes = defaultdict(set)
    for c, d in zip(*[_read(root, "degree_courses")[k] for k in ("course_id", "degree_id")]):
        if d in degrees and c == c and c is not None:
            routes[c].add((d, course_credits.get(c, 0)))
    required = {}
    pre = _read(root, "prerequisites")
    for c, r in zip(pre["course_id"], pre["required_credits"]):
        if r == r and r is not None and c == c and c is not None:
            required[c] = max(required.get(c, int(r)), int(r))
    first = {}
    enr = _read(root, "enrollments")
    for e, s, c, t in zip(enr["enrollment_id"], enr["student_id"], enr["course_id"], enr["term"]):
        if t is None or s != s or c != c or s not in students or c not in course_credits:
            continue
        t = t.rstrip(" ")
        if not TERM.fullmatch(t):
            continue
        key = (int(s), int(c), t.upper())
        first[key] = min(first.get(key, int(e)), int(e))
    scored = {}
    act = _read(root, "activities")
    for a, g, sc in zip(act["activity_id"], act["grade_id"], act["score"]):
        if sc is not None and sc == sc:
            scored[(g, a)] = int(Decimal(sc))
    sums = defaultdict(int)
    for (g, _), v in scored.items():
        sums[g] += v
    totals = {e: (min(sums[e], 100) if e in sums else 0) for e in first.values()}
    by_term = defaultdict(list)
    for (s, c, t), e in first.items():
        by_term[t].append((s, c, totals[e]))
    ledger: dict[int, dict[int, int]] = defaultdict(dict)
    passed = set()
    for term in sorted(by_term):
        lowest = {s: min(d.values()) for s, d in ledger.items() if d}
        newly = set()
        for s, c, total in by_term[term]:
            need = required.get(c)
            if need is not None and s in lowest and need > lowest[s]:
                continue
            if total >= 61 and (s, c) not in passed:
                newly.add((s, c))
        for s, c in newly:
            passed.add((s, c))
            for d, cr in routes.get(c, ()):
                ledger[s][d] = ledger[s].get(d, 0) + cr
    return sorted((s, d, v) for s, ds in ledger.items() for d, v in ds.items())


def _job_ledger(spark, root) -> list[tuple]:
    return sorted((r.student_id, r.degree_id, r.total_credits)
                  for r in replay.term_replay(spark, root).collect())


@pytest.mark.parametrize("which", ["odd", "tiny"])
def test_replay_matches_brute_force(spark, root_odd, root_tiny, which):
    root = root_odd if which == "odd" else root_tiny
    assert _job_ledger(spark, root) == brute_force_ledger(root)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
        os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def made_up_root(spark, tmp_path_factory):
    """A small catalogue where the gate decides: made up for the test."""
    folder = str(tmp_path_factory.mktemp("replay"))
    at = dt.datetime(2024, 1, 1)
    student = lambda i: (i, f"F{i}", f"L{i}", None, None, 20, True, 1, None, None, None, at)
    _write(spark, folder, "students", [student(1), student(2), student(3)])
    _write(spark, folder, "degrees", [(1, "One"), (2, "Two")])
    # course 10 (5 credits) is listed twice in degree 1 and once in degree 2;
    # course 20 (3 credits) only in degree 1; course 30 needs 4 credits.
    _write(spark, folder, "courses", [(10, "Intro", 5, None, None, 1), (20, "Next", 3, None, None, 1),
                                      (30, "Deep", 7, None, None, 1)])
    _write(spark, folder, "degree_courses", [(10, 1), (10, 1), (10, 2), (20, 1), (30, 1), (30, 9)])
    _write(spark, folder, "prerequisites", [(1, 10, 30, 4), (2, 20, 30, 2), (3, 10, 20, None)])
    e = lambda i, s, c, t: (i, s, c, t, at, "web")
    _write(spark, folder, "enrollments", [
        # student 1 passes 10 in 24S1 (5 and 5 in both degrees) and 30 in 24S2.
        e(100, 1, 10, "24S1"), e(101, 1, 30, "24s2 "), e(101, 1, 30, "24s2 "),
        # student 2 passes 20 (3 credits), so 30 (needs 4) is rejected; then
        # passes 10 twice, which counts once.
        e(200, 2, 20, "24S1"), e(201, 2, 30, "24S2"), e(202, 2, 10, "25S1"), e(203, 2, 10, "25S2"),
        # student 3: an invalid term, an unknown course, a repeated request.
        e(300, 3, 10, "24S3"), e(301, 3, 99, "24S1"), e(303, 3, 20, "24S1"), e(302, 3, 20, "24S1"),
    ])
    a = lambda i, g, sc: (i, "a", None, None if sc is None else Decimal(sc), at, at, g, g, at)
    _write(spark, folder, "activities", [
        a(1, 100, "61.90"), a(2, 101, "40.50"), a(3, 101, "30.50"), a(3, 101, "30.50"),
        a(4, 200, "99.99"), a(5, 201, "80.00"), a(6, 202, "70.00"), a(7, 203, "90.00"),
        a(8, 302, "61.00"), a(9, 303, "10.00"), a(10, 300, "90.00"),
    ])
    return folder


def test_made_up_replay(spark, made_up_root):
    expected = [(1, 1, 12), (1, 2, 5), (2, 1, 8), (2, 2, 5), (3, 1, 3)]
    assert brute_force_ledger(made_up_root) == expected
    assert _job_ledger(spark, made_up_root) == expected


def test_students_cut_across_arrow_batches(spark, made_up_root, root_odd):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "2")
        assert _job_ledger(spark, made_up_root) == brute_force_ledger(made_up_root)
        spark.conf.set(key, "1000")
        assert _job_ledger(spark, root_odd) == brute_force_ledger(root_odd)
    finally:
        spark.conf.set(key, before)


def test_replay_job_writes_decisions_and_ledger(spark, made_up_root, tmp_path):
    out = str(tmp_path / "replay")
    replay.term_replay_job(spark, made_up_root, out)
    ledger = sorted(tuple(r) for r in spark.read.parquet(f"{out}/credit_ledger")
                    .select("student_id", "degree_id", "total_credits").collect())
    assert ledger == [(1, 1, 12), (1, 2, 5), (2, 1, 8), (2, 2, 5), (3, 1, 3)]
    decisions = {r.enrollment_id: r.reason for r in spark.read.parquet(f"{out}/admissions").collect()}
    assert decisions == {100: None, 101: None, 200: None, 201: "credits", 202: None, 203: None, 302: None}


def test_a_course_that_all_degrees_list_has_one_listing(spark):
    degrees = FEW_DEGREES + 4
    routes = spark.createDataFrame([(1, d, 5) for d in range(degrees)] + [(2, 3, 4), (2, 99, 4)],
                                   "course_id bigint, degree_id bigint, credits bigint")
    listings = {r.course_id: (r.credits, sorted((tuple(x) for x in r.listings), key=str))
                for r in course_listings(routes).collect()}
    assert listings == {1: (5, [(None, 0, degrees)]), 2: (4, [(3, 0, 1), (99, None, 1)])}


def test_replay_with_courses_that_many_degrees_list(spark, tmp_path):
    """Random students, made up for the test, in a catalogue with two overlapping common courses."""
    rng, folder, at = random.Random(3), str(tmp_path), dt.datetime(2024, 1, 1)
    degrees, courses = range(1, FEW_DEGREES + 7), range(1, 11)
    listed = [(1, d) for d in degrees] + [(2, d) for d in degrees[4:]]
    listed += [(c, rng.choice(degrees)) for c in courses[2:] for _ in range(3)]
    _write(spark, folder, "students", [(i, f"F{i}", f"L{i}", None, None, 20, True, 1, None, None, None, at)
                                       for i in range(60)])
    _write(spark, folder, "degrees", [(d, f"D{d}") for d in degrees])
    _write(spark, folder, "courses", [(c, f"C{c}", rng.randint(0, 9), None, None, 1) for c in courses])
    _write(spark, folder, "degree_courses", listed)
    _write(spark, folder, "prerequisites", [(c, 1, c, rng.randint(1, 12)) for c in courses])
    requests = [(i, rng.randrange(60), rng.choice(courses), f"2{rng.randint(0, 4)}S{rng.randint(1, 2)}", at, "web")
                for i in range(900)]
    _write(spark, folder, "enrollments", requests)
    _write(spark, folder, "activities", [(i, "a", None, Decimal(rng.randint(40, 99)), at, at, i, i, at)
                                         for i in range(900)])
    expected = brute_force_ledger(folder)
    assert len(expected) > 500
    assert _job_ledger(spark, folder) == expected
    reasons = {r.reason for r in replay.admissions(replay.Tables(spark, folder)).collect()}
    assert reasons == {None, "credits"}
