"""Streaming jobs equal their batch counterparts whatever the arrival order and stops."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from transcripta.plans import academic, events, history, streams
from transcripta.streaming import jobs
from transcripta.streaming.sources import KeyedState, run_available


def _chunks(table, n):
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


@pytest.fixture
def arrivals(root_tiny):
    """A folder where each streamed table arrives as several files, newest rows first."""
    folder = tempfile.mkdtemp(prefix="transcripta-stream-")
    for name in ("students", "courses", "degrees"):
        pq.write_table(pq.read_table(os.path.join(root_tiny, f"{name}.parquet")),
                       os.path.join(folder, f"{name}.parquet"))
    streamed = {}
    for name, order in (("enrollments", "enrollment_id"), ("student_changes", "seq"),
                        ("security_log", "event_id"), ("json_events", "event_id")):
        table = pq.read_table(os.path.join(root_tiny, f"{name}.parquet"))
        table = table.take(pc.sort_indices(table, [(order, "descending")]))
        streamed[name] = _chunks(table, 3)
    return folder, streamed


def _write(table, folder, name, tag):
    path = os.path.join(folder, f"{name}-{tag}.parquet")
    pq.write_table(table, path)
    return path


def _drop(folder, streamed, name, upto):
    """Deliver the first ``upto`` files; with the last one, repeat rows of the first file."""
    for i, part in enumerate(streamed[name][:upto]):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        if not os.path.exists(path):
            _write(part, folder, name, f"{i:03d}")
    if upto == len(streamed[name]):
        _write(streamed[name][0].slice(0, 5), folder, name, "zzz")


def _combine(folder, name):
    """Write every delivered file of ``name`` as the one batch table, once the stream is done."""
    import glob
    import pyarrow as pa
    parts = [pq.read_table(p) for p in sorted(glob.glob(os.path.join(folder, f"{name}-*.parquet")))]
    pq.write_table(pa.concat_tables(parts), os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_course_counts_match_batch_counts(spark, arrivals):
    folder, streamed = arrivals
    state = tempfile.mkdtemp(prefix="transcripta-state-")
    _drop(folder, streamed, "enrollments", 2)
    query, table = jobs.course_counts(spark, folder, state, max_files_per_trigger=1)
    run_available(query)
    _drop(folder, streamed, "enrollments", 3)
    query, table = jobs.course_counts(spark, folder, state, max_files_per_trigger=1)
    run_available(query)
    _combine(folder, "enrollments")
    assert _rows(table.latest()) == _rows(academic.enrollments_per_course(spark, folder))


def test_admission_accepts_the_clean_enrollments(spark, arrivals):
    folder, streamed = arrivals
    state = tempfile.mkdtemp(prefix="transcripta-state-")
    _drop(folder, streamed, "enrollments", 3)
    query, enrolled, accepted, quarantine = jobs.enrollment_admission(spark, folder, state, max_files_per_trigger=1)
    run_available(query)
    _combine(folder, "enrollments")
    status = jobs.admission_status(accepted, quarantine)
    got = status.filter("status = 'accepted'").select("enrollment_id")
    clean = academic.clean_enrollments(spark, folder)
    assert _rows(got) == _rows(clean.select("enrollment_id"))
    table = enrolled.latest()  # what readers of the enrollments table see, newest requests having come first
    assert _rows(table) == _rows(clean.select(*table.columns))
    raw_ids = spark.read.parquet(os.path.join(folder, "enrollments-*.parquet")).select("enrollment_id").distinct()
    assert status.count() == raw_ids.count()


def test_history_is_independent_of_arrival(spark, arrivals):
    folder, streamed = arrivals
    state = tempfile.mkdtemp(prefix="transcripta-state-")
    _drop(folder, streamed, "student_changes", 3)
    query, table = jobs.student_history(spark, folder, state, max_files_per_trigger=1)
    run_available(query)
    _combine(folder, "student_changes")
    assert _rows(table.latest()) == _rows(history.build_student_history(spark, folder))


def test_json_validation_matches_batch(spark, arrivals):
    folder, streamed = arrivals
    state = tempfile.mkdtemp(prefix="transcripta-state-")
    _drop(folder, streamed, "json_events", 2)
    query, valid, quarantine = jobs.json_validation(spark, folder, state, max_files_per_trigger=1)
    run_available(query)
    _combine(folder, "json_events")
    got = valid.upto().unionByName(quarantine.upto()).select("event_id", "is_json")
    batch = events.validate_json_payloads(spark, folder)
    assert _rows(got) == _rows(batch)


def test_activity_scores_are_consistent_batch_by_batch(spark, root_tiny):
    """Each activity is decided once, against the sums accepted in earlier micro-batches, across restarts."""
    from collections import defaultdict
    from decimal import Decimal

    folder = tempfile.mkdtemp(prefix="transcripta-stream-")
    table = pq.read_table(os.path.join(root_tiny, "activities.parquet"))
    table = table.take(pc.sort_indices(table, [("activity_id", "descending")]))
    parts = _chunks(table, 3)
    state = tempfile.mkdtemp(prefix="transcripta-state-")
    for i, part in enumerate(parts[:2]):
        _write(part, folder, "activities", f"{i:03d}")
    query, decisions = jobs.activity_scores(spark, folder, state, max_files_per_trigger=1)
    run_available(query)
    # The stream stops and resumes from its checkpoint as more files arrive.
    _write(parts[2], folder, "activities", "002")
    _write(parts[0].slice(0, 5), folder, "activities", "zzz")
    query, decisions = jobs.activity_scores(spark, folder, state, max_files_per_trigger=1)
    run_available(query)
    rows = decisions.upto().collect()
    assert len(rows) == len({r.activity_id for r in rows}) == len(set(table.column("activity_id").to_pylist()))
    assert len({r.batch_id for r in rows}) > 1
    stored = defaultdict(lambda: Decimal(0))
    for batch_id in sorted({r.batch_id for r in rows}):
        batch = [r for r in rows if r.batch_id == batch_id]
        for r in batch:
            assert r.stored_sum == stored[r.grade_id], r
            over = r.score is not None and r.stored_sum + r.score > 100
            assert r.status == ("rejected" if over else "accepted"), r
        for r in batch:
            if r.status == "accepted" and r.score is not None:
                stored[r.grade_id] += r.score
    assert any(r.status == "rejected" for r in rows)


def test_streamed_scores_meet_the_sums_stored_before(spark, root_small):
    """In a single micro-batch, the rejected scores are those that the batch check finds."""
    rejected = streams.stream_activity_scores(spark, root_small).filter("status = 'rejected'").drop("status")
    expected = academic.check_activity_cap(spark, root_small)
    assert _rows(rejected) == _rows(expected.select(*rejected.columns)) != []


def test_credits_do_not_depend_on_the_order_of_arrival(spark, root_tiny, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    os.makedirs(folder)
    for name in ("students", "courses", "degrees", "degree_courses", "enrollments"):
        os.symlink(os.path.join(root_tiny, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    table = pq.read_table(os.path.join(root_tiny, "activities.parquet"))
    parts = _chunks(table.take(pc.sort_indices(table, [("recorded_at", "descending")])), 3)
    for upto in (1, 3):  # stops after the first file and resumes
        for i, part in enumerate(parts[:upto]):
            if not os.path.exists(os.path.join(folder, f"activities-{i}.parquet")):
                _write(part, folder, "activities", i)
        query, ledger = jobs.credit_ledger(spark, folder, state, max_files_per_trigger=1)
        run_available(query)
    assert _rows(ledger.latest()) == _rows(streams.stream_credit_ledger(spark, root_tiny)) != []


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    """Old versions go, a replayed batch changes nothing, and a new run goes on from the stored rows."""
    def state():
        return KeyedState(spark, str(tmp_path), "k long, v string", ["k"], buckets=4, start=spark.createDataFrame([(99, "old")], "k long, v string"))

    def merge(table, batch_id, rows):
        batch = spark.createDataFrame(rows, "k long, v string")
        touched = table.touched(batch_id, batch)
        table.write(table.before(batch_id, touched).join(batch, "k", "left_anti").unionByName(batch), batch_id, touched)

    def files():
        return {(int(f.parent.parent.name[8:]), int(f.parent.name[7:])) for f in tmp_path.glob("version=*/bucket=*/*.parquet")}

    table = state()
    merge(table, 0, [(k, "a") for k in range(40)])
    assert files() == {(0, b) for b in range(4)}
    merge(table, 1, [(7, "b")])
    bucket = next(b for v, b in files() if v == 1)
    assert files() == {(0, b) for b in range(4)} | {(1, bucket)}  # the first batch may still be needed for a replay
    merge(table, 1, [(7, "b")])
    expected = {99: "old", **{k: "a" for k in range(40)}, 7: "b"}
    assert dict(map(tuple, table.latest().collect())) == expected
    merge(table, 2, [(7, "c")])
    assert files() == {(0, b) for b in range(4) if b != bucket} | {(1, bucket), (2, bucket)}
    again = state()  # after a restart
    merge(again, 3, [(8, "d")])
    assert dict(map(tuple, again.latest().collect())) == expected | {7: "c", 8: "d"}
    with pytest.raises(ValueError):
        KeyedState(spark, str(tmp_path), "k long, v string", ["k"], buckets=5).latest()
