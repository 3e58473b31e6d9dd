"""Named jobs over the student change feed: history, point-in-time reads, merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.operators import history as hi
from transcripta.operators.integrity import first_failure
from transcripta.sources.sinks import publish_together
from transcripta.sources.tables import Tables

AS_OF = dt.datetime(2024, 1, 1)
HISTORY_COLUMNS = ["student_id", "seq", "valid_from", "valid_to", *hi.STUDENT_VALUES]


def build_student_history(spark: SparkSession, root: str) -> DataFrame:
    """Row versions of the students with half-open validity periods."""
    changes = Tables(spark, root).student_changes
    return hi.version_rows(changes, ["student_id"], hi.STUDENT_VALUES).select(*HISTORY_COLUMNS)


def build_student_history_job(spark: SparkSession, root: str, out_path: str) -> None:
    changes = Tables(spark, root, strict=True).student_changes
    hi.version_rows(changes, ["student_id"], hi.STUDENT_VALUES).select(*HISTORY_COLUMNS) \
        .write.mode("overwrite").parquet(out_path)


def students_as_of(spark: SparkSession, root: str, at=AS_OF) -> DataFrame:
    """The student table as the history shows it at instant ``at``."""
    return hi.replay_until(Tables(spark, root).student_changes, at, ["student_id"], hi.STUDENT_VALUES)


def merge_student_changes(spark: SparkSession, root: str) -> DataFrame:
    """Students after upserting the change feed (latest change wins, deletes remove)."""
    t = Tables(spark, root)
    return hi.merge_changes(t.students, t.student_changes, ["student_id"], hi.STUDENT_VALUES)


def merge_student_changes_job(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the merged table; the result depends only on the inputs, so a rerun matches."""
    t = Tables(spark, root, strict=True)
    hi.merge_changes(t.students, t.student_changes, ["student_id"], hi.STUDENT_VALUES) \
        .write.mode("overwrite").parquet(out_path)


def _checked_changes(t: Tables) -> DataFrame:
    """The change feed, each change once, with the first rule (``rule``) that an upsert breaks."""
    known = t.degrees.select("degree_id", F.lit(True).alias("_known")).dropDuplicates(["degree_id"])
    missing = F.greatest(*[F.col(c).isNull() for c in ("first_name", "last_name", "age", "active")])
    rule = first_failure([("not_null", missing), ("age", ~F.col("age").between(16, 255)), ("degree", F.col("_known").isNull())])
    return (t.student_changes.dropDuplicates(["seq"]).join(known, "degree_id", "left")
            .withColumn("rule", F.when(F.lower("op") == "upsert", rule)).drop("_known"))


def apply_checked_student_changes(spark: SparkSession, root: str) -> DataFrame:
    """Students after the change feed, less the changes that break a row rule or lack a valid degree."""
    t = Tables(spark, root)
    return hi.merge_changes(t.students, _checked_changes(t).filter("rule is null"), ["student_id"], hi.STUDENT_VALUES)


def apply_checked_student_changes_job(spark: SparkSession, root: str, out_root: str, version: str) -> None:
    """Write the merged students and the refused changes with their reason as one committed version."""
    t = Tables(spark, root, strict=True)
    checked = _checked_changes(t)
    publish_together({
        "students": hi.merge_changes(t.students, checked.filter("rule is null"), ["student_id"], hi.STUDENT_VALUES),
        "refused_changes": checked.filter("rule is not null"),
    }, out_root, version)


# Reference SQL (DuckDB, over views named after the raw tables).
_VALUES = "first_name, last_name, email, age, active, degree_id"
BUILD_STUDENT_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM student_changes),
l AS (SELECT *, COALESCE(lead(change_time) OVER (PARTITION BY student_id ORDER BY change_time, seq),
                         TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to FROM c)
SELECT student_id, seq, change_time AS valid_from, valid_to, {_VALUES} FROM l
WHERE lower(op) = 'upsert' AND valid_to > change_time"""

STUDENTS_AS_OF_SQL = f"""
WITH h AS ({BUILD_STUDENT_HISTORY_SQL})
SELECT student_id, {_VALUES} FROM h
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00' < valid_to"""

MERGE_STUDENT_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM student_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY change_time DESC, seq DESC) AS rn
                     FROM c) WHERE rn = 1)
SELECT student_id, {_VALUES} FROM students WHERE student_id NOT IN (SELECT student_id FROM w)
UNION ALL SELECT student_id, {_VALUES} FROM w WHERE lower(op) = 'upsert'"""

APPLY_CHECKED_STUDENT_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM student_changes
           WHERE lower(op) = 'delete' OR (first_name IS NOT NULL AND last_name IS NOT NULL AND active IS NOT NULL
                 AND age BETWEEN 16 AND 255 AND degree_id IN (SELECT degree_id FROM degrees))),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY change_time DESC, seq DESC) = 1)
SELECT student_id, {_VALUES} FROM students WHERE student_id NOT IN (SELECT student_id FROM w)
UNION ALL SELECT student_id, {_VALUES} FROM w WHERE lower(op) = 'upsert'"""
