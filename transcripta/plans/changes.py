"""Named jobs that change tables: deletes, guarded updates, appends, new columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.functions.numeric import raise_by_percent
from transcripta.functions.text import fold_text, full_name
from transcripta.operators import changes as ch
from transcripta.operators import evolution as ev
from transcripta.operators.key_rules import CASCADE, RESTRICT, SET_NULL, ForeignKey, KeyRules, delete_by_rules
from transcripta.schemas import RAW_SCHEMAS
from transcripta.sources.sinks import publish_together
from transcripta.sources.tables import Tables

NOW = dt.datetime(2027, 1, 10)


def _cascade(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    parents = t.students.filter(F.col("active") == F.lit(False)).select("student_id")
    remaining = ch.delete_cascade(parents, {
        "enrollments": (t.enrollments, "student_id"),
        "student_changes": (t.student_changes, "student_id"),
    })
    remaining["students"] = ch.delete_where(t.students, F.col("active") == F.lit(False))
    return parents, remaining


def delete_students_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and left per table after deleting inactive students with their children.

    Languages and handles live on the student rows, so they go with them.  Each
    table is scanned once: rows are flagged by a join to the deleted keys and
    both counts come from one aggregate.
    """
    t = Tables(spark, root)
    parents, _ = _cascade(t)
    gone = parents.select("student_id", F.lit(True).alias("_gone")).dropDuplicates(["student_id"])

    def tally(name: str, flagged: DataFrame, hit) -> DataFrame:
        return flagged.agg(F.count_if(hit).alias("removed"), F.count_if(~hit).alias("remaining")) \
            .select(F.lit(name).alias("table_name"), "removed", "remaining")

    inactive = F.coalesce(F.col("active") == F.lit(False), F.lit(False))
    out = tally("students", t.students, inactive)
    for name in ("enrollments", "student_changes"):
        flagged = getattr(t, name).join(gone, "student_id", "left")
        out = out.unionByName(tally(name, flagged, F.col("_gone").isNotNull()))
    return out


def delete_students_cascade_job(spark: SparkSession, root: str, out_root: str, version: str) -> None:
    """Write the three reduced tables together as one committed version."""
    _, remaining = _cascade(Tables(spark, root, strict=True))
    publish_together(remaining, out_root, version)


#: What deleting a student, course or degree does to the rows that name it.
KEY_RULES = KeyRules(
    keys={"students": ["student_id"], "degrees": ["degree_id"], "courses": ["course_id"], "enrollments": ["enrollment_id"],
          "activities": ["activity_id"], "degree_courses": ["course_id", "degree_id"], "prerequisites": ["prerequisite_id"]},
    foreign_keys=[
        ForeignKey("students", "degree_id", "degrees", SET_NULL),
        ForeignKey("courses", "degree_id", "degrees", RESTRICT),
        ForeignKey("degree_courses", "degree_id", "degrees", RESTRICT),
        ForeignKey("degree_courses", "course_id", "courses", RESTRICT),
        ForeignKey("prerequisites", "course_id", "courses", RESTRICT),
        ForeignKey("prerequisites", "required_course_id", "courses", RESTRICT),
        ForeignKey("enrollments", "course_id", "courses", CASCADE),
        ForeignKey("enrollments", "student_id", "students", CASCADE),
        ForeignKey("activities", "enrollment_id", "enrollments", RESTRICT),
    ])


def _repeated_names(df: DataFrame, key: str, name: str) -> DataFrame:
    """Keys of rows whose name equals that of a row with a lower key, ignoring case and trailing spaces."""
    folded = df.select(key, fold_text(name).alias("_fold"))
    first = folded.groupBy("_fold").agg(F.min(key).alias("_first"))
    return folded.join(first, "_fold").filter(F.col(key) > F.col("_first")).select(key)


def _delete_by_keys(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    doomed = {"students": t.students.filter(~F.col("active")).select("student_id"),
              "degrees": _repeated_names(t.degrees, "degree_id", "degree_name"),
              "courses": _repeated_names(t.courses, "course_id", "course_name")}
    return delete_by_rules({name: getattr(t, name) for name in KEY_RULES.keys}, KEY_RULES, doomed)


def delete_by_key_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on deleting each inactive student and each degree or course whose name repeats an earlier one."""
    return _delete_by_keys(Tables(spark, root))[1]


def delete_by_key_rules_job(spark: SparkSession, root: str, out_root: str, version: str) -> None:
    """Write all tables that the allowed deletes change, as one committed version."""
    after, _ = _delete_by_keys(Tables(spark, root, strict=True))
    publish_together(after, out_root, version)


def _set_null(t: Tables) -> tuple[DataFrame, DataFrame]:
    doomed = _repeated_names(t.degrees, "degree_id", "degree_name")
    students = ch.delete_set_null(t.students, "degree_id", doomed, flag="cleared")
    degrees = t.degrees.join(doomed, "degree_id", "left_anti")
    return degrees, students


def delete_degrees_set_null(spark: SparkSession, root: str) -> DataFrame:
    """Students after deleting degrees whose name repeats a lower-id degree's name."""
    _, students = _set_null(Tables(spark, root))
    return students.select("student_id", "degree_id", "cleared")


def delete_degrees_set_null_job(spark: SparkSession, root: str, out_root: str, version: str) -> None:
    degrees, students = _set_null(Tables(spark, root, strict=True))
    publish_together({"degrees": degrees, "students": students.drop("cleared")}, out_root, version)


def _name_contains(word: str):
    return F.lower(F.col("course_name")).contains(word.lower())


def _raised() -> dict:
    return {"credits": raise_by_percent("credits").cast("smallint")}


def raise_course_credits_guarded(spark: SparkSession, root: str, word: str = "Data",
                                 max_rows: int = 10) -> DataFrame:
    """3% credit raise on courses naming ``word``, skipped when over ``max_rows`` match."""
    courses = Tables(spark, root).courses
    after = ch.guarded_update(courses, _name_contains(word), _raised(), max_rows)
    return after.join(courses.select("course_id", F.col("credits").alias("_old")), "course_id").select(
        "course_id", "credits", ch.changed_flag(F.col("_old"), F.col("credits")).alias("changed"))


def raise_course_credits_guarded_job(spark: SparkSession, root: str, out_path: str, word: str = "Data",
                                     max_rows: int = 10) -> bool:
    """Write the courses table only when the guard passes; returns whether it did."""
    courses = Tables(spark, root, strict=True).courses
    matched = courses.filter(_name_contains(word)).count()
    if matched > max_rows:
        return False
    ch.update_where(courses, _name_contains(word), _raised()).write.mode("overwrite").parquet(out_path)
    return True


def credit_steps() -> list:
    """The ordered credit corrections: +1 for ids up to 3, then +1 for ids 4 to 6."""
    plus_one = {"credits": (F.col("credits") + 1).cast("smallint")}
    return [(F.col("course_id") <= 3, plus_one), (F.col("course_id").between(4, 6), plus_one)]


def staged_credit_corrections(spark: SparkSession, root: str, keep: int = 1) -> DataFrame:
    courses = Tables(spark, root).courses
    return ch.staged_update(courses, credit_steps(), keep).select("course_id", "credits")


def _credit_rule(df: DataFrame):
    return F.col("credits").between(1, 10)


def atomic_credit_raise(spark: SparkSession, root: str, word: str = "Data") -> DataFrame:
    """All-or-nothing 3% raise: unchanged courses when any result leaves 1..10."""
    courses = Tables(spark, root).courses
    result, _ = ch.atomic_update(courses, _name_contains(word), _raised(), _credit_rule)
    return result.join(courses.select("course_id", F.col("credits").alias("_old")), "course_id").select(
        "course_id", "credits", ch.changed_flag(F.col("_old"), F.col("credits")).alias("changed"))


class ChangeRejected(ValueError):
    """An all-or-nothing change would break a rule; nothing was written."""


def atomic_credit_raise_job(spark: SparkSession, root: str, out_path: str, word: str = "Data") -> None:
    """Write the raised courses, or raise naming the courses that would break the rule."""
    courses = Tables(spark, root, strict=True).courses
    result, breaking = ch.atomic_update(courses, _name_contains(word), _raised(), _credit_rule)
    bad = [r.course_id for r in breaking.select("course_id").orderBy("course_id").collect()]
    if bad:
        raise ChangeRejected(f"credit raise breaks the 1..10 rule for courses {bad}")
    result.write.mode("overwrite").parquet(out_path)


def delete_enrollments_by_key(spark: SparkSession, root: str, course_id: int = 1,
                              term: str = "24S1") -> DataFrame:
    """Requests left after deleting (course, term); a NULL condition keeps the row."""
    e = Tables(spark, root).enrollments
    return ch.delete_where(e, (F.col("course_id") == course_id) & (F.col("term") == term))


STUDENT_COLUMNS = ["student_id", "first_name", "last_name", "email", "age", "active", "degree_id"]


def append_batch(spark: SparkSession, root: str) -> DataFrame:
    """Students plus a batch that supplies only names and e-mail; defaults fill the rest."""
    students = Tables(spark, root).students
    batch = students.filter(F.col("age").isNull()).select(
        F.col("student_id").alias("_source"), "first_name", "last_name", "email")
    numbered = ev.assign_identity(batch, "student_id", ["_source"], students)
    schema = RAW_SCHEMAS["students"]
    filled = ev.apply_defaults(numbered.drop("_source"), schema, {"active": F.lit(True)})
    return students.select(*STUDENT_COLUMNS).unionByName(filled.select(*STUDENT_COLUMNS))


def increment_student_age(spark: SparkSession, root: str, max_id: int = 5) -> DataFrame:
    students = Tables(spark, root).students
    cond = F.col("student_id") <= max_id
    after = ch.update_where(students, cond, {"age": (F.col("age") + 1).cast("smallint")})
    return after.select("student_id", "age",
                        F.coalesce(cond & F.col("age").isNotNull(), F.lit(False)).alias("changed"))


def apply_defaults(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Activities loaded without start time or description get the declared defaults."""
    acts = Tables(spark, root).activities
    batch = acts.select("activity_id", "activity_name", "enrollment_id", "grade_id", "score") \
                .dropDuplicates(["activity_id"])
    filled = ev.apply_defaults(batch, RAW_SCHEMAS["activities"],
                               {"started_at": F.lit(now).cast("timestamp_ntz")})
    return filled.select("activity_id", "activity_name", "score", "started_at", "description")


def assign_student_ids(spark: SparkSession, root: str) -> DataFrame:
    """New dense ids after the highest student id for feed students not yet stored."""
    t = Tables(spark, root)
    fresh = (t.student_changes.select(F.col("student_id").alias("source_id")).dropDuplicates()
             .join(t.students.select(F.col("student_id").alias("source_id")), "source_id", "left_anti"))
    return ev.assign_identity(fresh, "new_id", ["source_id"], t.students, id_column="student_id") \
        .select("source_id", "new_id")


def _course_codes(t: Tables):
    return ev.assign_sequence(t.courses.select("course_id", "course_code"), "course_code", ["course_id"],
                              start=1000)


def assign_course_codes(spark: SparkSession, root: str) -> DataFrame:
    coded, _ = _course_codes(Tables(spark, root))
    return coded.select("course_id", "course_code", "assigned")


def assign_course_codes_job(spark: SparkSession, root: str, out_path: str, counter_path: str) -> None:
    """Write course codes and store the counter's next value."""
    t = Tables(spark, root, strict=True)
    coded, next_value = _course_codes(t)
    codes = coded.select("course_id", "course_code")
    t.courses.drop("course_code").join(codes, "course_id").write.mode("overwrite").parquet(out_path)
    spark.range(1).select(F.lit("course_code").alias("sequence"), next_value.alias("next_value")) \
        .write.mode("overwrite").parquet(counter_path)


def compute_full_name(spark: SparkSession, root: str) -> DataFrame:
    students = Tables(spark, root).students
    return students.select("student_id", full_name().alias("full_name"))


def add_column_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Prerequisites with a required ``min_grade`` (default 61) and a nullable note."""
    pre = Tables(spark, root).prerequisites
    out = ev.add_column(pre, "min_grade", "smallint", default=61, nullable=False)
    out = ev.add_column(out, "review_note", "string", default="pending", nullable=True)
    return out.select("prerequisite_id", "course_id", "min_grade", "review_note")


def rename_column_with_check(spark: SparkSession, root: str) -> DataFrame:
    courses = Tables(spark, root).courses
    renamed, rules = ev.rename_column(courses, "credits", "ects_credits",
                                      {"credits_range": lambda c: F.col(c).between(1, 10)})
    rule = rules["credits_range"]
    return renamed.select("course_id", "ects_credits",
                          F.coalesce(rule, F.lit(True)).alias("passes_check"))


def extract_contacts(spark: SparkSession, root: str) -> DataFrame:
    contacts, students = ev.extract_contacts(Tables(spark, root).students)
    linked = students.select("student_id", "contact_id").join(contacts, "contact_id", "left")
    return linked.select("student_id", "contact_id", "email", "phone")


def extract_contacts_job(spark: SparkSession, root: str, out_root: str, version: str) -> None:
    contacts, students = ev.extract_contacts(Tables(spark, root, strict=True).students)
    publish_together({"contacts": contacts, "students": students.drop("email", "phone")}, out_root, version)


def normalize_languages(spark: SparkSession, root: str) -> DataFrame:
    return ev.normalize_languages(Tables(spark, root).students)


def normalize_languages_job(spark: SparkSession, root: str, out_path: str) -> None:
    ev.normalize_languages(Tables(spark, root, strict=True).students).write.mode("overwrite").parquet(out_path)


def extract_socials(spark: SparkSession, root: str) -> DataFrame:
    return ev.extract_socials(Tables(spark, root).students)


# Reference SQL (DuckDB, over views named after the raw tables).
_MATCH = "contains(lower(course_name), 'data')"
_RAISED = "CAST(credits + ceil(credits * 0.03) AS SMALLINT)"

DELETE_STUDENTS_CASCADE_SQL = """
WITH p AS (SELECT student_id FROM students WHERE active = false)
SELECT 'students' AS table_name, count(*) FILTER (WHERE active = false) AS removed,
       count(*) FILTER (WHERE active IS DISTINCT FROM false) AS remaining FROM students
UNION ALL SELECT 'enrollments', count(*) FILTER (WHERE student_id IN (SELECT student_id FROM p)),
       count(*) FILTER (WHERE student_id NOT IN (SELECT student_id FROM p)) FROM enrollments
UNION ALL SELECT 'student_changes', count(*) FILTER (WHERE student_id IN (SELECT student_id FROM p)),
       count(*) FILTER (WHERE student_id NOT IN (SELECT student_id FROM p)) FROM student_changes"""

DELETE_DEGREES_SET_NULL_SQL = """
WITH d AS (SELECT degree_id, lower(rtrim(degree_name)) AS k FROM degrees),
doomed AS (SELECT degree_id FROM d WHERE EXISTS (SELECT 1 FROM d d2 WHERE d2.k = d.k AND d2.degree_id < d.degree_id))
SELECT student_id, CASE WHEN degree_id IN (SELECT degree_id FROM doomed) THEN NULL ELSE degree_id END AS degree_id,
       COALESCE(degree_id IN (SELECT degree_id FROM doomed), false) AS cleared FROM students"""

RAISE_COURSE_CREDITS_GUARDED_SQL = f"""
WITH n AS (SELECT count(*) AS matched FROM courses WHERE {_MATCH}),
r AS (SELECT course_id, credits AS old,
        CASE WHEN {_MATCH} AND (SELECT matched FROM n) <= 10 THEN {_RAISED} ELSE credits END AS credits FROM courses)
SELECT course_id, credits, old IS DISTINCT FROM credits AS changed FROM r"""

STAGED_CREDIT_CORRECTIONS_SQL = """
SELECT course_id, CASE WHEN course_id <= 3 THEN CAST(credits + 1 AS SMALLINT) ELSE credits END AS credits
FROM courses"""

ATOMIC_CREDIT_RAISE_SQL = f"""
WITH bad AS (SELECT 1 FROM courses WHERE {_MATCH} AND NOT ({_RAISED} BETWEEN 1 AND 10)),
r AS (SELECT course_id, credits AS old,
        CASE WHEN {_MATCH} AND NOT EXISTS (SELECT 1 FROM bad) THEN {_RAISED} ELSE credits END AS credits FROM courses)
SELECT course_id, credits, old IS DISTINCT FROM credits AS changed FROM r"""

DELETE_ENROLLMENTS_BY_KEY_SQL = """
SELECT * FROM enrollments WHERE NOT COALESCE(course_id = 1 AND term = '24S1', false)"""

APPEND_BATCH_SQL = """
SELECT student_id, first_name, last_name, email, age, active, degree_id FROM students
UNION ALL
SELECT (SELECT max(student_id) FROM students) + row_number() OVER (ORDER BY student_id), first_name, last_name,
       email, CAST(NULL AS SMALLINT), true, CAST(NULL AS BIGINT) FROM students WHERE age IS NULL"""

INCREMENT_STUDENT_AGE_SQL = """
SELECT student_id, CASE WHEN student_id <= 5 THEN CAST(age + 1 AS SMALLINT) ELSE age END AS age,
       student_id <= 5 AND age IS NOT NULL AS changed FROM students"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT activity_id, activity_name, score, TIMESTAMP '2027-01-10 00:00:00' AS started_at,
       CAST(NULL AS VARCHAR) AS description FROM activities"""

ASSIGN_STUDENT_IDS_SQL = """
SELECT source_id, (SELECT max(student_id) FROM students) + row_number() OVER (ORDER BY source_id) AS new_id
FROM (SELECT DISTINCT student_id AS source_id FROM student_changes
      WHERE student_id NOT IN (SELECT student_id FROM students))"""

ASSIGN_COURSE_CODES_SQL = """
WITH base AS (SELECT COALESCE(max(course_code) + 1, 1000) AS first FROM courses)
SELECT course_id, course_code, false AS assigned FROM courses WHERE course_code IS NOT NULL
UNION ALL
SELECT course_id, (SELECT first FROM base) + row_number() OVER (ORDER BY course_id) - 1, true FROM courses
WHERE course_code IS NULL"""

COMPUTE_FULL_NAME_SQL = "SELECT student_id, first_name || ' ' || last_name AS full_name FROM students"

ADD_COLUMN_BACKFILL_SQL = """
SELECT prerequisite_id, course_id, CAST(61 AS SMALLINT) AS min_grade, CAST(NULL AS VARCHAR) AS review_note
FROM prerequisites"""

RENAME_COLUMN_WITH_CHECK_SQL = """
SELECT course_id, credits AS ects_credits, COALESCE(credits BETWEEN 1 AND 10, true) AS passes_check FROM courses"""

EXTRACT_CONTACTS_SQL = """
WITH k AS (SELECT student_id, lower(trim(email)) AS e, phone FROM students),
c AS (SELECT e, arg_min(phone, student_id) AS phone FROM k WHERE e IS NOT NULL GROUP BY e),
n AS (SELECT row_number() OVER (ORDER BY e) AS contact_id, e, phone FROM c)
SELECT k.student_id, n.contact_id, n.e AS email, n.phone FROM k LEFT JOIN n ON n.e = k.e"""

NORMALIZE_LANGUAGES_SQL = """
WITH x AS (SELECT student_id, unnest(languages) AS l, generate_subscripts(languages, 1) AS pos FROM students),
y AS (SELECT student_id, l.language AS language, l.level AS level, pos, lower(trim(l.language)) AS k
      FROM x WHERE l.language IS NOT NULL)
SELECT student_id, arg_min(language, pos) AS language, arg_min(level, pos) AS level FROM y GROUP BY student_id, k"""

EXTRACT_SOCIALS_SQL = """
SELECT student_id, twitter, instagram FROM students WHERE twitter IS NOT NULL OR instagram IS NOT NULL"""

DELETE_BY_KEY_RULES_SQL = """
WITH e AS (SELECT DISTINCT * FROM enrollments), a AS (SELECT enrollment_id, count(DISTINCT activity_id) AS n FROM activities GROUP BY 1),
d AS (SELECT DISTINCT * FROM degree_courses),
judged AS (
SELECT 'students' AS table_name, s.student_id AS row_id,
       (SELECT count(*) FROM e WHERE e.student_id = s.student_id) AS removed, 0 AS cleared,
       (SELECT COALESCE(sum(a.n), 0) FROM e JOIN a USING (enrollment_id) WHERE e.student_id = s.student_id) AS blocking
FROM students s WHERE NOT s.active
UNION ALL
SELECT 'degrees', g.degree_id, 0, (SELECT count(*) FROM students s WHERE s.degree_id = g.degree_id),
       (SELECT count(*) FROM courses c WHERE c.degree_id = g.degree_id) + (SELECT count(*) FROM d WHERE d.degree_id = g.degree_id) AS blocking
FROM degrees g WHERE EXISTS (SELECT 1 FROM degrees o WHERE o.degree_id < g.degree_id AND lower(rtrim(o.degree_name)) = lower(rtrim(g.degree_name)))
UNION ALL
SELECT 'courses', c.course_id, (SELECT count(*) FROM e WHERE e.course_id = c.course_id), 0,
       (SELECT COALESCE(sum(a.n), 0) FROM e JOIN a USING (enrollment_id) WHERE e.course_id = c.course_id)
       + (SELECT count(*) FROM d WHERE d.course_id = c.course_id)
       + (SELECT count(*) FROM prerequisites p WHERE c.course_id IN (p.course_id, p.required_course_id)) AS blocking
FROM courses c WHERE EXISTS (SELECT 1 FROM courses o WHERE o.course_id < c.course_id AND lower(rtrim(o.course_name)) = lower(rtrim(c.course_name))))
SELECT *, blocking = 0 AS deleted FROM judged"""
