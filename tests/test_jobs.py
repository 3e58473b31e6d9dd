"""Jobs that write: grouped commits, idempotent appends, clustered layout, strict reads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from transcripta.operators.integrity import BatchRejected, validated_insert
from transcripta.plans import academic, changes, integrity
from transcripta.plans import reports
from transcripta.schemas import RAW_SCHEMAS
from transcripta.sources.sinks import append_new, read_published
from transcripta.sources.tables import SchemaMismatch, scan_table


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="transcripta-job-")


def test_close_term_publishes_three_tables_together(spark, root_tiny):
    out = _fresh()
    academic.close_term_job(spark, root_tiny, out, version="v1")
    ledger = sorted(map(tuple, read_published(spark, out, "credit_ledger").collect()))
    expected = academic.earned_credits(spark, root_tiny)
    assert ledger == sorted(map(tuple, expected.collect()))
    academic.close_term_job(spark, root_tiny, out, version="v1")
    assert sorted(map(tuple, read_published(spark, out, "credit_ledger").collect())) == ledger
    assert read_published(spark, out, "grades").count() == academic.open_grades(spark, root_tiny).count()


def test_append_new_is_safe_to_repeat(spark, root_tiny):
    path = os.path.join(_fresh(), "enrollments")
    academic.append_new_enrollments_job(spark, root_tiny, path)
    first = spark.read.parquet(path).count()
    academic.append_new_enrollments_job(spark, root_tiny, path)
    assert spark.read.parquet(path).count() == first == academic.append_new_enrollments(spark, root_tiny).count()


def test_clustered_layout_partitions_by_term_and_sorts(spark, root_tiny):
    path = os.path.join(_fresh(), "clustered")
    back = reports.write_clustered_enrollments(spark, root_tiny, path)
    assert back.count() == academic.clean_enrollments(spark, root_tiny).count()
    terms = sorted(d for d in os.listdir(path) if d.startswith("term="))
    assert terms and all(len(t) == len("term=24S1") for t in terms)
    for term in terms:
        for name in os.listdir(os.path.join(path, term)):
            if name.endswith(".parquet"):
                table = pq.read_table(os.path.join(path, term, name), columns=["course_id", "student_id"])
                pairs = list(zip(table.column("course_id").to_pylist(), table.column("student_id").to_pylist()))
                assert pairs == sorted(pairs)


def test_lookups_by_either_key_skip_most_of_the_table(spark, root_small):
    """Counts the rows of all parts whose range holds a sought value, less the rows that match."""
    back = reports.write_enrollments_for_lookups(spark, root_small, os.path.join(_fresh(), "parts")).toPandas()
    clean = academic.clean_enrollments(spark, root_small).toPandas()
    assert sorted(back.enrollment_id) == sorted(clean.enrollment_id) and back.part.nunique() <= 100
    parts = back.groupby("part").agg(rows=("term", "size"), **{f"{end}_{c}": (c, end) for c in ("student_id", "course_id", "term") for end in ("min", "max")})
    for keys in (["student_id"], ["course_id", "term"]):
        waste = []
        for values, matches in back.groupby(keys).size().items():
            read = parts
            for key, value in zip(keys, values if isinstance(values, tuple) else (values,)):
                read = read[(read[f"min_{key}"] <= value) & (value <= read[f"max_{key}"])]
            waste.append((read.rows.sum() - matches) / len(back))
        assert sum(waste) / len(waste) < 0.2


def test_strict_scan_rejects_a_changed_schema(spark):
    folder = _fresh()
    # A made-up file whose term column has the wrong type.
    pq.write_table(pa.table({"enrollment_id": [1], "student_id": [1], "course_id": [1], "term": [2401],
                             "submitted_at": pa.array([None], pa.timestamp("us")), "channel": ["api"]}),
                   os.path.join(folder, "enrollments.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, folder, "enrollments")


def test_validated_insert_rejects_whole_batch(spark, root_tiny):
    violations = academic.validated_enrollment_insert(spark, root_tiny)
    target = os.path.join(_fresh(), "enrollments")
    batch = spark.createDataFrame([(1,)], "enrollment_id bigint")
    if violations.isEmpty():
        pytest.skip("batch happens to be clean")
    with pytest.raises(BatchRejected):
        validated_insert(batch, violations, target)
    assert not os.path.exists(target)
    assert validated_insert(batch, spark.createDataFrame([], "enrollment_id bigint, reason string"), target) is None
    assert spark.read.parquet(target).count() == 1


def test_atomic_raise_refuses_to_write(spark, root_small):
    out = os.path.join(_fresh(), "courses")
    result = changes.atomic_credit_raise(spark, root_small)
    if result.filter("changed").count() == 0:
        with pytest.raises(changes.ChangeRejected):
            changes.atomic_credit_raise_job(spark, root_small, out)
        assert not os.path.exists(out)
    else:
        changes.atomic_credit_raise_job(spark, root_small, out)
        assert spark.read.parquet(out).count() == result.count()


def test_quarantine_split_is_complete(spark, root_small):
    folder = _fresh()
    integrity.quarantine_activities_job(spark, root_small, f"{folder}/ok", f"{folder}/bad")
    total = spark.read.parquet(f"{folder}/ok").count() + spark.read.parquet(f"{folder}/bad").count()
    assert total == integrity.quarantine_activities(spark, root_small).count()


def test_tighten_fails_without_change(spark, root_small):
    spec = os.path.join(_fresh(), "rules")
    if integrity.tighten_degree_required(spark, root_small).isEmpty():
        integrity.tighten_degree_required_job(spark, root_small, spec)
        assert spark.read.parquet(spec).count() == 1
    else:
        with pytest.raises(integrity.RuleNotAdopted):
            integrity.tighten_degree_required_job(spark, root_small, spec)
        assert not os.path.exists(spec)


def test_append_new_skips_known_keys(spark):
    path = os.path.join(_fresh(), "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    append_new(first, path, ["k"])
    append_new(spark.createDataFrame([(2, "b"), (3, "c")], "k bigint, v string"), path, ["k"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    assert spark.read.parquet(path).filter(F.col("k") == 2).count() == 1


def test_maintained_counts_are_published_once(spark, root_tiny):
    out = _fresh()
    for _ in range(2):
        academic.maintain_course_counts_job(spark, root_tiny, out, version="2027-01-10")
    counts = sorted(map(tuple, read_published(spark, out, "course_counts").collect()))
    assert counts == sorted(map(tuple, academic.maintain_course_counts(spark, root_tiny).collect()))


def _enrollment_folder(spark, late):
    """Made-up students 1 and 2, course 10, one early request and the given late ones."""
    folder, early = _fresh(), dt.datetime(2026, 1, 1)
    rows = {
        "students": [(i, f"F{i}", f"L{i}", None, None, 20, True, 1, None, None, None, early) for i in (1, 2)],
        "courses": [(10, "Intro", 5, None, None, 1)],
        "enrollments": [(1, 1, 10, "24S1", early, "web"),
                        *[(*row, dt.datetime(2026, 7, 1), "web") for row in late]],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_enrollment_batch_is_appended_whole_or_not_at_all(spark):
    path = os.path.join(_fresh(), "enrollments")
    good = _enrollment_folder(spark, [(2, 2, 10, "24s1 "), (3, 1, 10, "24S2")])
    bad = _enrollment_folder(spark, [(4, 2, 10, "25S1"), (5, 9, 10, "25S9"), (6, 1, 10, "24s1")])
    stored = lambda: sorted((r.enrollment_id, r.term) for r in spark.read.parquet(path).collect())
    for _ in range(2):  # a rerun appends nothing twice
        academic.validated_enrollment_insert_job(spark, good, path)
        assert stored() == [(1, "24S1"), (2, "24S1"), (3, "24S2")]
    with pytest.raises(BatchRejected, match="key, student_fk, term"):
        academic.validated_enrollment_insert_job(spark, bad, path)
    assert len(stored()) == 3


def test_quarantine_returns_accepted_and_rejected_rows(spark):
    batch = spark.createDataFrame([(1,), (2,)], "enrollment_id long")
    found = spark.createDataFrame([(2, "term"), (2, "key")], "enrollment_id long, reason string")
    rows = validated_insert(batch, found, os.path.join(_fresh(), "t"), on_error="quarantine").collect()
    assert {r.enrollment_id: r.reasons for r in rows} == {1: None, 2: ["key", "term"]}


def test_loads_obey_an_adopted_rule(spark):
    def folder(degrees):
        """Made-up students with the given degrees."""
        root, at = _fresh(), dt.datetime(2026, 1, 1)
        students = [(i, f"F{i}", f"L{i}", None, None, 20, True, d, None, None, None, at) for i, d in enumerate(degrees)]
        for name, data in {"students": students, "degrees": [(1, "One")]}.items():
            spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
        return root

    out, later = _fresh(), folder([1, None])
    spec = os.path.join(out, "rules")
    rejected = lambda: [(r.student_id, r.rule) for r in spark.read.parquet(f"{out}/bad").collect()]
    integrity.ingest_students_job(spark, later, f"{out}/ok", f"{out}/bad", spec)
    assert rejected() == []
    for _ in range(2):
        integrity.tighten_degree_required_job(spark, folder([1, 1]), spec)
    assert spark.read.parquet(spec).count() == 1
    integrity.ingest_students_job(spark, later, f"{out}/ok", f"{out}/bad", spec)
    assert rejected() == [(1, "degree")]
