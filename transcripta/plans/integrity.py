"""Named integrity jobs: rule reports, validated loads and quarantines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.functions.text import fold_text, full_name, normalize_term, valid_term
from transcripta.operators import integrity as ic
from transcripta.operators.academic import seed_prerequisites as seed_rows
from transcripta.sources.sinks import append_new, read_if_exists
from transcripta.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Required (NOT NULL) columns per table, beyond the key.
REQUIRED = {
    "students": ["first_name", "last_name", "age", "active"],
    "courses": ["course_name", "credits", "degree_id"],
    "enrollments": ["student_id", "course_id", "term"],
    "activities": ["activity_name", "started_at", "enrollment_id", "grade_id"],
    "prerequisites": ["course_id"],
}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _union([ic.check_not_null(getattr(t, name), name, cols) for name, cols in REQUIRED.items()])


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _union([
        ic.check_primary_key(t.enrollments, "enrollments",
                             [F.col("student_id"), F.col("course_id"), normalize_term("term")]),
        ic.check_primary_key(t.activities, "activities", [F.col("activity_id")]),
        ic.check_primary_key(t.degree_courses, "degree_courses", [F.col("course_id"), F.col("degree_id")]),
        ic.check_primary_key(t.prerequisites, "prerequisites", [F.col("course_id")]),
    ])


def check_unique_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _union([
        ic.check_unique(t.students, "students", "email"),
        ic.check_unique(t.degrees, "degrees", "degree_name"),
        ic.check_unique(t.courses, "courses", "course_name"),
    ])


def row_rules() -> dict[str, dict]:
    """The row-level CHECK rules per table (NULL passes)."""
    return {
        "students": {"age_min": F.col("age") >= 16},
        "courses": {"credits_range": F.col("credits").between(1, 10)},
        "enrollments": {"term_pattern": valid_term("term")},
        "activities": {"end_after_start": F.col("ended_at") >= F.col("started_at")},
        "prerequisites": {"distinct_courses": F.col("required_course_id") != F.col("course_id")},
    }


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _union([ic.check_rules(getattr(t, name), name, rules) for name, rules in row_rules().items()])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pair = ic.key_of("course_id", "degree_id")
    return _union([
        ic.check_foreign_key(t.students, "students", "degree_id", t.degrees, "degree_id"),
        ic.check_foreign_key(t.courses, "courses", "degree_id", t.degrees, "degree_id"),
        ic.check_foreign_key(t.enrollments, "enrollments", "student_id", t.students, "student_id"),
        ic.check_foreign_key(t.enrollments, "enrollments", "course_id", t.courses, "course_id"),
        ic.check_foreign_key(t.activities, "activities", "enrollment_id", t.enrollments, "enrollment_id"),
        ic.check_foreign_key(t.degree_courses, "degree_courses", "course_id", t.courses, "course_id", key=pair),
        ic.check_foreign_key(t.degree_courses, "degree_courses", "degree_id", t.degrees, "degree_id", key=pair),
        ic.check_foreign_key(t.prerequisites, "prerequisites", "course_id", t.courses, "course_id"),
        ic.check_foreign_key(t.prerequisites, "prerequisites", "required_course_id", t.courses, "course_id"),
    ])


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _union([
        ic.check_domains(t.students, "students", lengths={"first_name": 60, "last_name": 60, "email": 120},
                         ranges={"age": (0, 255)}),
        ic.check_domains(t.courses, "courses", lengths={"course_name": 100}, ranges={"credits": (0, 255)}),
        ic.check_domains(t.activities, "activities", lengths={"activity_name": 50, "description": 150},
                         decimals={"score": (4, 2)}),
        ic.check_domains(t.prerequisites, "prerequisites", ranges={"required_credits": (0, 255)}),
    ])


def _inactive(t: Tables) -> DataFrame:
    return t.students.filter(F.col("active") == F.lit(False)).select("student_id")


def blocked_parent_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Child rows that block deleting inactive students when references may not cascade."""
    t = Tables(spark, root)
    parents = _inactive(t)

    def children(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.select("student_id", key).join(parents, "student_id", "left_semi")
                .select(F.col("student_id").alias("parent_id"), F.lit(table).alias("child_table"),
                        F.col(key).cast("string").alias("child_key")))

    return (children(t.enrollments, "enrollments", "enrollment_id")
            .unionByName(children(t.student_changes, "student_changes", "seq"))
            .dropDuplicates())


def _degree_offenders(t: Tables) -> DataFrame:
    known = t.degrees.select("degree_id", F.lit(True).alias("_known")).dropDuplicates(["degree_id"])
    rows = t.students.select("student_id", "degree_id").join(known, "degree_id", "left")
    rule = F.when(F.col("degree_id").isNull(), "null").when(F.col("_known").isNull(), "fk")
    return rows.select("student_id", "degree_id", rule.alias("rule")).filter(F.col("rule").isNotNull())


def tighten_degree_required(spark: SparkSession, root: str) -> DataFrame:
    """Students that block making the degree mandatory; empty means the rule is adopted."""
    return _degree_offenders(Tables(spark, root))


RULE_SCHEMA = "table string, column string, rule string"


class RuleNotAdopted(ValueError):
    """Existing rows break a rule being added; the table is left unchanged."""


def tighten_degree_required_job(spark: SparkSession, root: str, spec_path: str) -> None:
    """Adopt the rule (record it at ``spec_path``) or fail without changing anything.

    Loads that are given ``spec_path`` reject students without a degree from then on.
    """
    offenders = _degree_offenders(Tables(spark, root))
    if not offenders.isEmpty():
        raise RuleNotAdopted("students without a valid degree block the rule")
    rule = spark.createDataFrame([("students", "degree_id", "required")], RULE_SCHEMA)
    append_new(rule, spec_path, rule.columns)


def _degree_required(spark: SparkSession, spec_path: str | None) -> bool:
    """Whether the rules adopted at ``spec_path`` make the student's degree mandatory."""
    rules = read_if_exists(spark, spec_path, RULE_SCHEMA) if spec_path else None
    return rules is not None and not rules.filter(
        (F.col("table") == "students") & (F.col("column") == "degree_id") & (F.col("rule") == "required")).isEmpty()


# Activity feed rules, checked in this order; the first failing one is reported.
def activity_rules(known_enrollment: str = "_known") -> list[tuple[str, object]]:
    return [
        ("enrollment_fk", F.col(known_enrollment).isNull()),
        ("end_before_start", F.col("ended_at") < F.col("started_at")),
        ("negative_score", F.col("score") < 0),
        ("name_length", F.char_length("activity_name") > 50),
        ("description_length", F.char_length("description") > 150),
    ]


def _quarantine(t: Tables) -> DataFrame:
    known = t.enrollments.select("enrollment_id", F.lit(True).alias("_known")).dropDuplicates(["enrollment_id"])
    rows = t.activities.dropDuplicates(["activity_id"]).join(known, "enrollment_id", "left")
    return rows.withColumn("rule", ic.first_failure(activity_rules())).withColumn(
        "accepted", F.col("rule").isNull()).drop("_known")


def quarantine_activities(spark: SparkSession, root: str) -> DataFrame:
    return _quarantine(Tables(spark, root)).select("activity_id", "accepted", "rule")


def quarantine_activities_job(spark: SparkSession, root: str, accepted_path: str, quarantine_path: str) -> None:
    checked = _quarantine(Tables(spark, root, strict=True))
    checked.filter("accepted").drop("accepted", "rule").write.mode("overwrite").parquet(accepted_path)
    checked.filter(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(quarantine_path)


def _checked_students(t: Tables, degree_required: bool = False) -> DataFrame:
    s = t.students
    folded = fold_text("email")
    shared = (s.filter(F.col("email").isNotNull()).groupBy(folded.alias("_fold"))
              .agg(F.count(F.lit(1)).alias("_sharing")).filter(F.col("_sharing") > 1))
    known = t.degrees.select("degree_id", F.lit(True).alias("_known")).dropDuplicates(["degree_id"])
    rows = (s.withColumn("_fold", folded).join(shared, "_fold", "left").join(known, "degree_id", "left"))
    rule = ic.first_failure([
        ("age", F.col("age").isNull() | (F.col("age") < 16) | (F.col("age") > 255)),
        ("email_unique", F.col("_sharing").isNotNull()),
        ("degree", (F.lit(degree_required) | F.col("degree_id").isNotNull()) & F.col("_known").isNull()),
        ("length", (F.char_length("first_name") > 60) | (F.char_length("last_name") > 60)
         | (F.char_length("email") > 120)),
    ])
    return (rows.withColumn("full_name", full_name()).withColumn("rule", rule)
            .withColumn("accepted", F.col("rule").isNull()).drop("_fold", "_sharing", "_known"))


def ingest_students(spark: SparkSession, root: str) -> DataFrame:
    """Per student: computed full name and whether the export row passes the rules."""
    return _checked_students(Tables(spark, root)).select("student_id", "full_name", "accepted", "rule")


def ingest_students_job(spark: SparkSession, root: str, students_path: str, quarantine_path: str,
                        spec_path: str | None = None) -> None:
    """Write the accepted and the rejected students, under the rules adopted at ``spec_path`` too."""
    checked = _checked_students(Tables(spark, root, strict=True), _degree_required(spark, spec_path))
    checked.filter("accepted").drop("accepted", "rule").write.mode("overwrite").parquet(students_path)
    checked.filter(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(quarantine_path)


def _catalog_violations(t: Tables) -> dict[str, DataFrame]:
    def named(df: DataFrame, table: str, rule: str, key=None) -> DataFrame:
        k = ic._key(df, key)
        return df.select(F.lit(table).alias("table_name"), k.alias("row_key"), F.lit(rule).alias("rule"))

    def repeated_names(df: DataFrame, column: str) -> DataFrame:
        groups = (df.groupBy(fold_text(column).alias("_fold")).agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1))
        return df.withColumn("_fold", fold_text(column)).join(groups, "_fold", "left_semi").select(*df.columns)

    degree_ids = t.degrees.select("degree_id").dropDuplicates()
    course_ids = t.courses.select("course_id").dropDuplicates()
    pair = ic.key_of("course_id", "degree_id")
    dc = t.degree_courses
    pk_pairs = dc.groupBy("course_id", "degree_id").count().filter(F.col("count") > 1)
    prereq_repeat = (t.prerequisites.groupBy("course_id").count().filter(F.col("count") > 1)
                     .select("course_id"))
    credits = F.col("credits")
    out = {
        "degrees": named(repeated_names(t.degrees, "degree_name"), "degrees", "name_unique"),
        "courses": _union([
            named(repeated_names(t.courses, "course_name"), "courses", "name_unique"),
            named(t.courses.filter(credits.isNotNull() & ~credits.between(1, 10)), "courses", "credits_range"),
            named(t.courses.filter(credits.isNull()), "courses", "credits_null"),
            named(t.courses.filter(F.col("degree_id").isNotNull())
                  .join(degree_ids, "degree_id", "left_anti"), "courses", "degree_fk", key="course_id"),
        ]),
        "degree_courses": _union([
            named(pk_pairs, "degree_courses", "pk", key=pair),
            named(dc.join(course_ids, "course_id", "left_anti"), "degree_courses", "course_fk", key=pair),
            named(dc.join(degree_ids, "degree_id", "left_anti"), "degree_courses", "degree_fk", key=pair),
        ]),
        "prerequisites": _union([
            named(t.prerequisites.join(prereq_repeat, "course_id", "left_semi"), "prerequisites",
                  "course_unique", key="prerequisite_id"),
            named(t.prerequisites.filter(F.col("required_course_id") == F.col("course_id")),
                  "prerequisites", "self_required"),
            named(t.prerequisites.join(course_ids, "course_id", "left_anti"), "prerequisites",
                  "course_fk", key="prerequisite_id"),
            named(t.prerequisites.filter(F.col("required_course_id").isNotNull())
                  .join(course_ids.withColumnRenamed("course_id", "required_course_id"),
                        "required_course_id", "left_anti"), "prerequisites", "required_fk",
                  key="prerequisite_id"),
        ]),
    }
    return {k: v.dropDuplicates() for k, v in out.items()}


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue rule violation as (table_name, row_key, rule)."""
    return _union(list(_catalog_violations(Tables(spark, root)).values())).dropDuplicates()


def ingest_catalog_job(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the violation report and the clean catalogue, seeding missing prerequisites."""
    t = Tables(spark, root, strict=True)
    violations = _catalog_violations(t)
    keys = {"degrees": F.col("degree_id").cast("string"), "courses": F.col("course_id").cast("string"),
            "degree_courses": ic.key_of("course_id", "degree_id"),
            "prerequisites": F.col("prerequisite_id").cast("string")}
    clean = {}
    for name, key in keys.items():
        bad = violations[name].select(F.col("row_key").alias("_rk")).dropDuplicates()
        clean[name] = getattr(t, name).withColumn("_rk", key).join(bad, "_rk", "left_anti").drop("_rk")
    clean["degree_courses"] = clean["degree_courses"].dropDuplicates(["course_id", "degree_id"])
    clean["prerequisites"] = clean["prerequisites"].unionByName(
        seed_rows(clean["prerequisites"], clean["courses"]))
    _union(list(violations.values())).write.mode("overwrite").parquet(f"{out_root}/violations")
    for name, df in clean.items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")


# Reference SQL (DuckDB, over views named after the raw tables).
_FIRST_COLUMN = {"students": "student_id", "courses": "course_id", "enrollments": "enrollment_id",
                 "activities": "activity_id", "prerequisites": "prerequisite_id", "degrees": "degree_id"}
_TERM_OK = "regexp_full_match(rtrim(term), '[12][0-9][Ss][12]')"


def _key_sql(table: str) -> str:
    return f"CAST({_FIRST_COLUMN[table]} AS VARCHAR)"


CHECK_NOT_NULL_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {_key_sql(table)} AS row_key, '{col}' AS column_name "
    f"FROM {table} WHERE {col} IS NULL"
    for table, cols in REQUIRED.items() for col in cols) + ")"

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'enrollments' AS table_name,
       COALESCE(CAST(student_id AS VARCHAR), '') || '|' || COALESCE(CAST(course_id AS VARCHAR), '') || '|'
       || COALESCE(upper(rtrim(term)), '') AS key_value, count(*) AS rows
FROM enrollments GROUP BY student_id, course_id, upper(rtrim(term))
HAVING count(*) >= 2 OR student_id IS NULL OR course_id IS NULL OR upper(rtrim(term)) IS NULL
UNION ALL
SELECT 'activities', COALESCE(CAST(activity_id AS VARCHAR), ''), count(*) FROM activities
GROUP BY activity_id HAVING count(*) >= 2 OR activity_id IS NULL
UNION ALL
SELECT 'degree_courses', COALESCE(CAST(course_id AS VARCHAR), '') || '|' || COALESCE(CAST(degree_id AS VARCHAR), ''),
       count(*) FROM degree_courses GROUP BY course_id, degree_id
HAVING count(*) >= 2 OR course_id IS NULL OR degree_id IS NULL
UNION ALL
SELECT 'prerequisites', COALESCE(CAST(course_id AS VARCHAR), ''), count(*) FROM prerequisites
GROUP BY course_id HAVING count(*) >= 2 OR course_id IS NULL"""

CHECK_UNIQUE_VALUES_SQL = """
WITH r AS (
    SELECT 'students' AS table_name, CAST(student_id AS VARCHAR) AS row_key, 'email' AS column_name,
           email AS value, lower(rtrim(email)) AS k FROM students
    UNION ALL SELECT 'degrees', CAST(degree_id AS VARCHAR), 'degree_name', degree_name, lower(rtrim(degree_name))
    FROM degrees
    UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), 'course_name', course_name, lower(rtrim(course_name))
    FROM courses)
SELECT table_name, row_key, column_name, value, count(*) OVER (PARTITION BY table_name, k) AS group_rows
FROM r QUALIFY group_rows > 1"""

CHECK_ROW_RULES_SQL = f"""SELECT DISTINCT * FROM (
    SELECT 'students' AS table_name, {_key_sql('students')} AS row_key, 'age_min' AS rule FROM students
    WHERE NOT (age >= 16)
    UNION ALL SELECT 'courses', {_key_sql('courses')}, 'credits_range' FROM courses
    WHERE NOT (credits BETWEEN 1 AND 10)
    UNION ALL SELECT 'enrollments', {_key_sql('enrollments')}, 'term_pattern' FROM enrollments WHERE NOT {_TERM_OK}
    UNION ALL SELECT 'activities', {_key_sql('activities')}, 'end_after_start' FROM activities
    WHERE NOT (ended_at >= started_at)
    UNION ALL SELECT 'prerequisites', {_key_sql('prerequisites')}, 'distinct_courses' FROM prerequisites
    WHERE NOT (required_course_id <> course_id))"""


def _fk_sql(table: str, column: str, parent: str, parent_column: str, key: str | None = None) -> str:
    key = key or _key_sql(table)
    return (f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, "
            f"{column} AS missing_value FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)")


_PAIR_KEY = "CAST(course_id AS VARCHAR) || ':' || CAST(degree_id AS VARCHAR)"
CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join([
    _fk_sql("students", "degree_id", "degrees", "degree_id"),
    _fk_sql("courses", "degree_id", "degrees", "degree_id"),
    _fk_sql("enrollments", "student_id", "students", "student_id"),
    _fk_sql("enrollments", "course_id", "courses", "course_id"),
    _fk_sql("activities", "enrollment_id", "enrollments", "enrollment_id"),
    _fk_sql("degree_courses", "course_id", "courses", "course_id", _PAIR_KEY),
    _fk_sql("degree_courses", "degree_id", "degrees", "degree_id", _PAIR_KEY),
    _fk_sql("prerequisites", "course_id", "courses", "course_id"),
    _fk_sql("prerequisites", "required_course_id", "courses", "course_id"),
]) + ")"


def _domain_sql(table: str, column: str, rule: str, test: str) -> str:
    return (f"SELECT '{table}' AS table_name, {_key_sql(table)} AS row_key, '{column}' AS column_name, "
            f"'{rule}' AS rule FROM {table} WHERE {test}")


CHECK_DOMAINS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join([
    _domain_sql("students", "first_name", "length", "length(first_name) > 60"),
    _domain_sql("students", "last_name", "length", "length(last_name) > 60"),
    _domain_sql("students", "email", "length", "length(email) > 120"),
    _domain_sql("students", "age", "range", "NOT (age BETWEEN 0 AND 255)"),
    _domain_sql("courses", "course_name", "length", "length(course_name) > 100"),
    _domain_sql("courses", "credits", "range", "NOT (credits BETWEEN 0 AND 255)"),
    _domain_sql("activities", "activity_name", "length", "length(activity_name) > 50"),
    _domain_sql("activities", "description", "length", "length(description) > 150"),
    _domain_sql("activities", "score", "decimal", "abs(score) >= 100"),
    _domain_sql("prerequisites", "required_credits", "range", "NOT (required_credits BETWEEN 0 AND 255)"),
]) + ")"

BLOCKED_PARENT_DELETES_SQL = """
WITH p AS (SELECT student_id FROM students WHERE active = false)
SELECT DISTINCT student_id AS parent_id, 'enrollments' AS child_table, CAST(enrollment_id AS VARCHAR) AS child_key
FROM enrollments WHERE student_id IN (SELECT student_id FROM p)
UNION
SELECT DISTINCT student_id, 'student_changes', CAST(seq AS VARCHAR) FROM student_changes
WHERE student_id IN (SELECT student_id FROM p)"""

TIGHTEN_DEGREE_REQUIRED_SQL = """
SELECT student_id, degree_id, CASE WHEN degree_id IS NULL THEN 'null' ELSE 'fk' END AS rule FROM students
WHERE degree_id IS NULL OR degree_id NOT IN (SELECT degree_id FROM degrees)"""

QUARANTINE_ACTIVITIES_SQL = """
WITH a AS (SELECT DISTINCT * FROM activities),
r AS (SELECT activity_id,
        CASE WHEN enrollment_id NOT IN (SELECT enrollment_id FROM enrollments) THEN 'enrollment_fk'
             WHEN ended_at < started_at THEN 'end_before_start'
             WHEN score < 0 THEN 'negative_score'
             WHEN length(activity_name) > 50 THEN 'name_length'
             WHEN length(description) > 150 THEN 'description_length' END AS rule FROM a)
SELECT activity_id, rule IS NULL AS accepted, rule FROM r"""

INGEST_STUDENTS_SQL = """
WITH shared AS (SELECT lower(rtrim(email)) AS k FROM students WHERE email IS NOT NULL
                GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT student_id, first_name || ' ' || last_name AS full_name,
        CASE WHEN age IS NULL OR age < 16 OR age > 255 THEN 'age'
             WHEN lower(rtrim(email)) IN (SELECT k FROM shared) THEN 'email_unique'
             WHEN degree_id IS NOT NULL AND degree_id NOT IN (SELECT degree_id FROM degrees) THEN 'degree'
             WHEN length(first_name) > 60 OR length(last_name) > 60 OR length(email) > 120 THEN 'length'
        END AS rule FROM students)
SELECT student_id, full_name, rule IS NULL AS accepted, rule FROM r"""

INGEST_CATALOG_SQL = f"""SELECT DISTINCT * FROM (
    SELECT 'degrees' AS table_name, CAST(degree_id AS VARCHAR) AS row_key, 'name_unique' AS rule FROM degrees
    WHERE lower(rtrim(degree_name)) IN (SELECT lower(rtrim(degree_name)) FROM degrees GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), 'name_unique' FROM courses
    WHERE lower(rtrim(course_name)) IN (SELECT lower(rtrim(course_name)) FROM courses GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), 'credits_range' FROM courses
    WHERE NOT (credits BETWEEN 1 AND 10)
    UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), 'credits_null' FROM courses WHERE credits IS NULL
    UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), 'degree_fk' FROM courses
    WHERE degree_id IS NOT NULL AND degree_id NOT IN (SELECT degree_id FROM degrees)
    UNION ALL SELECT 'degree_courses', {_PAIR_KEY}, 'pk' FROM degree_courses
    GROUP BY course_id, degree_id HAVING count(*) > 1
    UNION ALL SELECT 'degree_courses', {_PAIR_KEY}, 'course_fk' FROM degree_courses
    WHERE course_id NOT IN (SELECT course_id FROM courses)
    UNION ALL SELECT 'degree_courses', {_PAIR_KEY}, 'degree_fk' FROM degree_courses
    WHERE degree_id NOT IN (SELECT degree_id FROM degrees)
    UNION ALL SELECT 'prerequisites', CAST(prerequisite_id AS VARCHAR), 'course_unique' FROM prerequisites
    WHERE course_id IN (SELECT course_id FROM prerequisites GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'prerequisites', CAST(prerequisite_id AS VARCHAR), 'self_required' FROM prerequisites
    WHERE required_course_id = course_id
    UNION ALL SELECT 'prerequisites', CAST(prerequisite_id AS VARCHAR), 'course_fk' FROM prerequisites
    WHERE course_id NOT IN (SELECT course_id FROM courses)
    UNION ALL SELECT 'prerequisites', CAST(prerequisite_id AS VARCHAR), 'required_fk' FROM prerequisites
    WHERE required_course_id IS NOT NULL AND required_course_id NOT IN (SELECT course_id FROM courses))"""
