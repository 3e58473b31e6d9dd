"""Edge cases of the row rules, text comparison, JSON and generated values."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from transcripta.functions.json import is_json, json_fields, json_scalar, parse_document
from transcripta.functions.numeric import raise_by_percent
from transcripta.functions.text import fold_text, full_name, valid_term
from transcripta.operators import changes as ch
from transcripta.operators import evolution as ev
from transcripta.operators import integrity as ic
from transcripta.operators.ordering import dense_number, next_in_sequence
from transcripta.schemas import RAW_SCHEMAS


def test_term_pattern(spark):
    good = ["10S1", "29S2", "24s1", "24S1  "]
    bad = ["09S1", "30S1", "24S3", "2024S1", "24S1\n", "24 S1", "S1-24", "85S20", ""]
    df = spark.createDataFrame([(t,) for t in good + bad] + [(None,)], "term string")
    got = {r.term: r.ok for r in df.select("term", valid_term("term").alias("ok")).collect()}
    assert all(got[t] for t in good)
    assert not any(got[t] for t in bad)
    assert got[None] is None


def test_unique_counts_null_pairs_and_case(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a@example.com"), (4, "A@example.com "), (5, "b@x.org")],
                               "id bigint, email string")
    got = {r.row_key: r.group_rows for r in ic.check_unique(df, "students", "email").collect()}
    assert got == {"1": 2, "2": 2, "3": 2, "4": 2}


def test_accents_and_leading_spaces_matter(spark):
    df = spark.createDataFrame([("García",), ("Garcia",), (" garcía",), ("GARCÍA  ",)], "name string")
    keys = [r.k for r in df.select(fold_text("name").alias("k")).collect()]
    assert keys[0] == keys[3] and keys[0] != keys[1] and keys[0] != keys[2]


def test_check_rules_null_passes(spark):
    students = spark.createDataFrame([(1, 15), (2, 16), (3, None)], "student_id bigint, age smallint")
    courses = spark.createDataFrame([(1, 0), (2, 1), (3, 10), (4, 11), (5, None)], "course_id bigint, credits smallint")
    acts = spark.createDataFrame([(1, dt.datetime(2024, 1, 2), None)],
                                 "activity_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz")
    out = (ic.check_rules(students, "students", {"age_min": F.col("age") >= 16})
           .unionByName(ic.check_rules(courses, "courses", {"credits_range": F.col("credits").between(1, 10)}))
           .unionByName(ic.check_rules(acts, "activities", {"end_after_start": F.col("ended_at") >= F.col("started_at")})))
    assert {(r.table_name, r.row_key) for r in out.collect()} == {("students", "1"), ("courses", "1"), ("courses", "4")}


def test_check_domains(spark):
    acts = spark.createDataFrame([(1, Decimal("99.99")), (2, Decimal("100.00")), (3, Decimal("-100.00"))],
                                 "activity_id bigint, score decimal(5,2)")
    students = spark.createDataFrame([(1, 255, "x" * 60), (2, 256, "é" * 61)], "student_id bigint, age int, first_name string")
    out = (ic.check_domains(acts, "activities", decimals={"score": (4, 2)})
           .unionByName(ic.check_domains(students, "students", lengths={"first_name": 60}, ranges={"age": (0, 255)})))
    got = {(r.table_name, r.row_key, r.column_name, r.rule) for r in out.collect()}
    assert got == {("activities", "2", "score", "decimal"), ("activities", "3", "score", "decimal"),
                   ("students", "2", "age", "range"), ("students", "2", "first_name", "length")}


VALID_JSON = ['{"a":1}', "[1]", ' \t{"a": [1, {"b": null}]}\n', '{"a":1,"a":2}']
INVALID_JSON = ["7", '"text"', "null", "", '{"a":1} x', "{'a':1}", '{"a":1},{"b":2}', '{"a":1', " {}",
                '{"a":NaN}', '{"a":01}']


@pytest.mark.parametrize("text", VALID_JSON)
def test_json_valid(text):
    assert parse_document(text)[0] is True


@pytest.mark.parametrize("text", INVALID_JSON)
def test_json_invalid(text):
    assert parse_document(text)[0] is False


def test_json_fields_against_python_reference(spark):
    payloads = VALID_JSON + INVALID_JSON + [
        '{"type":"a\\u00e9","source":12.50}', '{"type":{"b":1},"source":[1]}', '{"type":null,"source":true}',
        '[{"type":"x"}]', '{"type":"first","type":"second","source":-1.0e3}', '{"Type":"x"}', None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "event_id bigint, payload string")
    got = {r.event_id: (r.f.is_json, r.f.event_type, r.f.event_source)
           for r in df.select("event_id", json_fields("payload").alias("f")).collect()}

    def expect(text):
        if text is None:
            return (None, None, None)
        stripped = text.strip(" \t\n\r")
        try:
            pairs = json.loads(text, object_pairs_hook=lambda kv: kv, parse_constant=lambda c: 1 / 0,
                               parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s))
        except Exception:
            return (False, None, None)
        if stripped[:1] not in "{[" or not stripped:
            return (False, None, None)
        if not isinstance(pairs, list) or stripped[0] == "[":
            return (True, None, None)

        def first(name):
            for k, v in pairs:
                if k == name:
                    if isinstance(v, bool):
                        return "true" if v else "false"
                    if isinstance(v, tuple) and v[:1] == ("num",):
                        return v[1]
                    return v if isinstance(v, str) else None
            return None
        return (True, first("type"), first("source"))

    for i, text in enumerate(payloads):
        assert got[i] == expect(text), text
    assert got[len(VALID_JSON) + len(INVALID_JSON)][1:] == ("aé", "12.50")


def test_defaults_only_fill_omitted_columns(spark):
    schema = RAW_SCHEMAS["students"]
    omitted = spark.createDataFrame([(1, "Ana", "Ruiz")], "student_id bigint, first_name string, last_name string")
    given_null = spark.createDataFrame([(2, "Leo", "Soto", None)],
                                       "student_id bigint, first_name string, last_name string, active boolean")
    defaults = {"active": F.lit(True)}
    assert ev.apply_defaults(omitted, schema, defaults).first().active is True
    assert ev.apply_defaults(given_null, schema, defaults).first().active is None


def test_delete_keeps_rows_with_null_condition(spark):
    df = spark.createDataFrame([(1, 1, "24S1"), (2, None, "24S1"), (3, 1, None), (4, 2, "24S1")],
                               "id bigint, course_id bigint, term string")
    left = ch.delete_where(df, (F.col("course_id") == 1) & (F.col("term") == "24S1"))
    assert sorted(r.id for r in left.collect()) == [2, 3, 4]


def test_guarded_update_row_limit(spark):
    ten = spark.range(1, 11).select(F.col("id").alias("course_id"), F.lit(5).cast("smallint").alias("credits"))
    eleven = spark.range(1, 12).select(F.col("id").alias("course_id"), F.lit(5).cast("smallint").alias("credits"))
    raise_all = {"credits": raise_by_percent("credits").cast("smallint")}
    assert {r.credits for r in ch.guarded_update(ten, F.lit(True), raise_all, 10).collect()} == {6}
    assert {r.credits for r in ch.guarded_update(eleven, F.lit(True), raise_all, 10).collect()} == {5}


def test_staged_update_keeps_first_steps(spark):
    df = spark.range(1, 8).select(F.col("id").alias("course_id"), F.lit(2).alias("credits"))
    plus = {"credits": F.col("credits") + 1}
    steps = [(F.col("course_id") <= 3, plus), (F.col("course_id").between(4, 6), plus)]
    got = {r.course_id: r.credits for r in ch.staged_update(df, steps, keep=1).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 4: 2, 5: 2, 6: 2, 7: 2}


def test_atomic_update_is_all_or_nothing(spark):
    df = spark.createDataFrame([(1, 6), (2, 10), (3, None)], "course_id bigint, credits smallint")
    raised = {"credits": raise_by_percent("credits").cast("smallint")}
    result, breaking = ch.atomic_update(df, F.lit(True), raised, lambda d: F.col("credits").between(1, 10))
    assert [r.course_id for r in breaking.collect()] == [2]
    assert {r.course_id: r.credits for r in result.collect()} == {1: 6, 2: 10, 3: None}
    fine, none = ch.atomic_update(df, F.col("course_id") != 2, raised, lambda d: F.col("credits").between(1, 10))
    assert none.isEmpty() and {r.course_id: r.credits for r in fine.collect()} == {1: 7, 2: 10, 3: None}


def test_cascade_and_restrict(spark):
    students = spark.createDataFrame([(1,), (2,)], "student_id bigint")
    enrollments = spark.createDataFrame([(10, 1), (11, 2), (12, 1)], "enrollment_id bigint, student_id bigint")
    gone = students.filter("student_id = 1")
    left = ch.delete_cascade(gone, {"enrollments": (enrollments, "student_id")})["enrollments"]
    assert [r.enrollment_id for r in left.collect()] == [11]
    blockers = ch.restrict_changes(gone, {"enrollments": (enrollments, "student_id", "enrollment_id")})
    assert sorted(r.child_key for r in blockers.collect()) == ["10", "12"]


def test_set_null_keeps_children(spark):
    students = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "student_id bigint, degree_id bigint")
    out = ch.delete_set_null(students, "degree_id", spark.createDataFrame([(1,)], "degree_id bigint"), flag="cleared")
    assert {(r.student_id, r.degree_id, r.cleared) for r in out.collect()} == {(1, None, True), (2, None, True),
                                                                             (3, 2, False)}


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), (" Leo", None)], "first_name string, last_name string")
    assert [r.n for r in df.select(full_name().alias("n")).collect()] == ["Ana Ruiz", None]


def test_dense_numbers_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(((F.col("id") * 7919) % 10007).alias("k"))
    a = {r.k: r.n for r in dense_number(base.repartition(7), ["k"], "n", 101).collect()}
    b = {r.k: r.n for r in dense_number(base.coalesce(1), ["k"], "n", 101).collect()}
    assert a == b and sorted(a.values()) == list(range(101, 5101))
    assert [a[k] for k in sorted(a)] == list(range(101, 5101))


def test_next_in_sequence_with_a_hot_key(spark):
    hot = spark.range(0, 3000).select(F.lit(1).alias("g"), F.col("id").alias("t"))
    cold = spark.range(0, 50).select((F.col("id") + 2).alias("g"), F.col("id").alias("t"))
    out = next_in_sequence(hot.unionByName(cold), ["g"], ["t"], ["t"])
    rows = {(r.g, r.t): r.next_t for r in out.collect()}
    assert rows[(1, 0)] == 1 and rows[(1, 2999)] is None
    assert all(rows[(1, t)] == t + 1 for t in range(2999))
    assert all(rows[(g, g - 2)] is None for g in range(2, 52))


def test_assign_sequence_continues_counter(spark):
    courses = spark.createDataFrame([(1, None), (2, 1000), (3, None), (4, 1001)], "course_id bigint, course_code bigint")
    coded, next_value = ev.assign_sequence(courses, "course_code", ["course_id"], start=1000)
    assert {r.course_id: (r.course_code, r.assigned) for r in coded.collect()} == {
        1: (1002, True), 2: (1000, False), 3: (1003, True), 4: (1001, False)}
    assert spark.range(1).select(next_value.alias("n")).first().n == 1004
    empty = spark.createDataFrame([(7, None), (8, None)], "course_id bigint, course_code bigint")
    assert sorted(r.course_code for r in ev.assign_sequence(empty, "course_code", ["course_id"])[0].collect()) == [1000, 1001]


def test_normalize_languages_first_spelling_wins(spark):
    df = spark.createDataFrame(
        [(1, [("Spanish", None), ("english", "B2"), (" spanish ", "C1"), ("English", "A1")]), (2, []), (3, None)],
        RAW_SCHEMAS["students"].fields[0].simpleString() + ", languages array<struct<language string, level string>>")
    got = {(r.student_id, r.language, r.level) for r in ev.normalize_languages(df).collect()}
    assert got == {(1, "Spanish", "C1"), (1, "english", "B2")}


def test_json_scalar_and_is_json_agree_with_json_fields(spark):
    payloads = VALID_JSON + INVALID_JSON + ['{"type":"t","source":"s","a":"x"}', '{"a":{"b":1}}', None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "event_id bigint, payload string")
    rows = df.select(json_fields("payload").alias("f"), is_json("payload").alias("ok"),
                     json_scalar("payload", "type").alias("t"), json_scalar(F.col("payload"), "source").alias("s"),
                     json_scalar("payload", "a").alias("a")).collect()
    assert [(r.ok, r.t, r.s) for r in rows] == [(r.f.is_json, r.f.event_type, r.f.event_source) for r in rows]
    assert [r.a for r in rows] == ["1", None, None, "1"] + [None] * len(INVALID_JSON) + ["x", None, None]
