"""Named academic jobs over a data folder: enroll, score, close, accrue.

Each public function takes ``(spark, root)``, reads the raw tables under
``root`` with their declared schemas and returns the job's result as a lazy
DataFrame.  The ``*_job`` variants also perform the writes the job owns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.functions.text import normalize_term, valid_term
from transcripta.operators import academic as ac
from transcripta.operators.aggregates import count_by, maintain_counts
from transcripta.operators.integrity import enrollment_batch_violations, validated_insert
from transcripta.sources.sinks import (append_new, latest_version, publish_together, read_if_exists,
                                       read_published, write_clustered)
from transcripta.sources.tables import Tables

NOW = dt.datetime(2027, 1, 10)
SCORES_CUTOFF = dt.datetime(2026, 7, 1)
ENROLL_CUTOFF = dt.datetime(2026, 6, 1)


def _clean(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    return ac.clean_enrollments(t.enrollments if requests is None else requests, t.students, t.courses)


def clean_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests, one enrollment per (student, course, normalized term)."""
    return _clean(Tables(spark, root))


def clean_enrollments_job(spark: SparkSession, root: str, out_path: str) -> None:
    """Read the requests under the declared schema and write the clean enrollments by term."""
    t = Tables(spark, root, strict=True)
    write_clustered(_clean(t), out_path, ["term"], ["course_id", "student_id"])


def _merged_students(t: Tables) -> tuple[DataFrame, DataFrame]:
    students, requests = ac.merge_people(t.students, t.enrollments)
    kept = ac.first_per_key(ac.valid_requests(requests, students, t.courses), carry=("requested_as",))
    return students, kept.select("enrollment_id", "student_id", "requested_as", "course_id", "term")


def merge_duplicate_students(spark: SparkSession, root: str) -> DataFrame:
    """Clean enrollments after students with the same e-mail became one."""
    return _merged_students(Tables(spark, root))[1]


def merge_duplicate_students_job(spark: SparkSession, root: str, out_root: str, version: str) -> None:
    """Write the remaining students and their enrollments as one committed version."""
    students, enrollments = _merged_students(Tables(spark, root, strict=True))
    publish_together({"students": students, "enrollments": enrollments}, out_root, version)


def open_grades(spark: SparkSession, root: str) -> DataFrame:
    return ac.open_grades(_clean(Tables(spark, root)))


def open_completions(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    return ac.open_completions(_clean(Tables(spark, root)), now)


def close_grades(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ac.close_grades(_clean(t), t.activities).select("grade_id", "enrollment_id", "raw_sum", "total")


def grade_score_sums(spark: SparkSession, root: str) -> DataFrame:
    """Exact score sum and scored count per grade, zero when nothing is scored."""
    t = Tables(spark, root)
    grades = _clean(t).select(F.col("enrollment_id").alias("grade_id"))
    sums = ac.score_sums(t.activities).select("grade_id", "score_sum", "scored")
    return grades.join(sums, "grade_id", "left").select(
        "grade_id", F.coalesce("score_sum", F.lit(0)).cast("decimal(14,2)").alias("score_sum"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"))


def _closed(t: Tables, now=NOW, requests: DataFrame | None = None,
            activities: DataFrame | None = None) -> DataFrame:
    return ac.close_term(_clean(t, requests), t.activities if activities is None else activities, now)


def close_term(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Completions after the close, with the best total per (course, student)."""
    return _closed(Tables(spark, root), now)


def mark_passed(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    return _closed(Tables(spark, root), now).select("course_id", "student_id", "passed", "passed_at")


def _earned(t: Tables, completions: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    return ac.earned_credits(completions, t.courses, t.degree_courses, t.degrees, wanted)


def earned_credits(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Credits per (student, degree) once the term closes, from an empty ledger."""
    t = Tables(spark, root)
    return _earned(t, _closed(t, now))


def close_term_job(spark: SparkSession, root: str, out_root: str, version: str, now=NOW) -> None:
    """Close the term and replace grades, completions and ledger together.

    The three tables are written under one version and committed at once; a
    rerun of a committed version changes nothing.  Courses passed in an earlier
    version stay passed and keep their date.
    """
    t = Tables(spark, root, strict=True)
    clean = _clean(t)
    graded = ac.close_grades(clean, t.activities)
    stored = read_published(spark, out_root, "completions") if latest_version(spark, out_root) else None
    completions = ac.close_term(clean, t.activities, now, stored, graded=graded)
    ledger = _earned(t, completions)
    publish_together({
        "grades": graded.select("grade_id", "enrollment_id", "total"),
        "completions": completions.select("course_id", "student_id", "passed", "passed_at"),
        "credit_ledger": ledger,
    }, out_root, version)


def earned_credits_job(spark: SparkSession, root: str, out_path: str, now=NOW) -> None:
    t = Tables(spark, root, strict=True)
    _earned(t, _closed(t, now)).write.mode("overwrite").parquet(out_path)


def accrue_credits(spark: SparkSession, root: str, cutoff=SCORES_CUTOFF, now=NOW) -> DataFrame:
    """Ledger after adding the credits of pairs newly passed since ``cutoff``."""
    t = Tables(spark, root)
    early = t.enrollments.filter(F.col("submitted_at") < F.lit(cutoff))
    early_scores = t.activities.filter(F.col("recorded_at") < F.lit(cutoff))
    before = _closed(t, now, early, early_scores)
    after = _closed(t, now)
    ledger = _earned(t, before).select("student_id", "degree_id", "total_credits")
    return ac.accrue_credits(ledger, ac.newly_passed(before, after), t.courses, t.degree_courses, t.degrees)


def _ledger(t: Tables, existing: DataFrame | None = None, now=NOW, wanted: DataFrame | None = None) -> DataFrame:
    clean = existing if existing is not None else _clean(t)
    return _earned(t, ac.close_term(clean, t.activities, now), wanted)


def check_enrollment_credits(spark: SparkSession, root: str) -> DataFrame:
    """Clean enrollments whose student's lowest ledger total is below the course's requirement.

    The clean enrollments feed both the checked batch and the ledger; Spark
    shuffles them once and reuses the exchange for the second branch.
    """
    t = Tables(spark, root)
    clean = _clean(t)
    return ac.check_enrollment_credits(clean, t.prerequisites, _ledger(t, clean))


def check_enrollment_credits_strict(spark: SparkSession, root: str) -> DataFrame:
    """As ``check_enrollment_credits``, against the total in the student's own degree."""
    t = Tables(spark, root)
    clean = _clean(t)
    return ac.check_enrollment_credits(clean, t.prerequisites, _ledger(t, clean, wanted=t.students), strict=True,
                                       students=t.students)


def _split_scores(t: Tables, cutoff) -> tuple[DataFrame, DataFrame]:
    at = F.lit(cutoff)
    return t.activities.filter(F.col("recorded_at") < at), t.activities.filter(F.col("recorded_at") >= at)


def check_activity_cap(spark: SparkSession, root: str, cutoff=SCORES_CUTOFF) -> DataFrame:
    stored, batch = _split_scores(Tables(spark, root), cutoff)
    return ac.check_activity_cap(stored, batch)


ACTIVITY_COLUMNS = ["activity_id", "grade_id", "enrollment_id", "score", "recorded_at"]


def record_activity_scores(spark: SparkSession, root: str, cutoff=SCORES_CUTOFF) -> DataFrame:
    """Stored scores plus the batch, or stored alone when any batch row breaks the cap.

    The all-or-nothing decision is a scalar ``EXISTS`` subquery, so the batch
    is filtered without collecting anything or joining on a constant.
    """
    stored, batch = _split_scores(Tables(spark, root), cutoff)
    flagged = ac.check_activity_cap(stored, batch)
    admitted = batch.dropDuplicates(["activity_id"]).filter(~flagged.exists())
    return (stored.dropDuplicates(["activity_id"]).select(*ACTIVITY_COLUMNS)
            .unionByName(admitted.select(*ACTIVITY_COLUMNS)))


def record_activity_scores_job(spark: SparkSession, root: str, out_path: str, rejected_path: str,
                               cutoff=SCORES_CUTOFF) -> bool:
    """Write the activities table; on rejection write the flagged rows instead of the batch.

    Returns True when the batch was admitted.
    """
    stored, batch = _split_scores(Tables(spark, root, strict=True), cutoff)
    flagged = ac.check_activity_cap(stored, batch)
    admitted = flagged.isEmpty()
    result = stored.dropDuplicates(["activity_id"])
    if admitted:
        result = result.unionByName(batch.dropDuplicates(["activity_id"]))
    else:
        flagged.write.mode("overwrite").parquet(rejected_path)
    result.write.mode("overwrite").parquet(out_path)
    return admitted


def seed_prerequisites(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ac.seed_prerequisites(t.prerequisites, t.courses)


def enrollments_per_course(spark: SparkSession, root: str) -> DataFrame:
    """64-bit count of clean enrollments per course; courses without any have no row."""
    return count_by(_clean(Tables(spark, root)), ["course_id"], "enrollments")


def enrollment_counts_by_course_term(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(Tables(spark, root))
    return clean.groupBy("course_id", "term").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_distinct("student_id").alias("students"))


def _before_after(t: Tables, cutoff) -> tuple[DataFrame, DataFrame]:
    at = F.lit(cutoff)
    return t.enrollments.filter(F.col("submitted_at") < at), t.enrollments.filter(F.col("submitted_at") >= at)


def _appended(t: Tables, cutoff) -> tuple[DataFrame, DataFrame]:
    early, late = _before_after(t, cutoff)
    table = _clean(t, early)
    fresh = _clean(t, late).join(table.select(*ac.ENROLLMENT_KEY), ac.ENROLLMENT_KEY, "left_anti")
    return table, fresh


def append_new_enrollments(spark: SparkSession, root: str, cutoff=ENROLL_CUTOFF) -> DataFrame:
    """The enrollment table after appending the candidates whose key is new."""
    table, fresh = _appended(Tables(spark, root), cutoff)
    cols = ["enrollment_id", "student_id", "course_id", "term"]
    return table.select(*cols).unionByName(fresh.select(*cols))


def append_new_enrollments_job(spark: SparkSession, root: str, table_path: str,
                               cutoff=ENROLL_CUTOFF) -> None:
    """Append new-key candidates to the enrollments table at ``table_path``; idempotent."""
    t = Tables(spark, root, strict=True)
    early, late = _before_after(t, cutoff)
    append_new(_clean(t, early), table_path, ac.ENROLLMENT_KEY)
    append_new(_clean(t, late), table_path, ac.ENROLLMENT_KEY)


def _maintained_counts(t: Tables, cutoff) -> DataFrame:
    table, inserted = _appended(t, cutoff)
    stored = count_by(table, ["course_id"], "enrollments")
    deleted = table.filter((F.col("course_id") == 1) & (F.col("term") == "24S1"))
    return maintain_counts(stored, inserted, deleted, ["course_id"], "enrollments")


def maintain_course_counts(spark: SparkSession, root: str, cutoff=ENROLL_CUTOFF) -> DataFrame:
    """Stored per-course counts updated from inserted and deleted enrollments."""
    return _maintained_counts(Tables(spark, root), cutoff)


def maintain_course_counts_job(spark: SparkSession, root: str, out_root: str, version: str,
                               cutoff=ENROLL_CUTOFF) -> None:
    """Publish the updated counts as table ``course_counts``; a committed version is left as it is."""
    counts = _maintained_counts(Tables(spark, root, strict=True), cutoff)
    publish_together({"course_counts": counts}, out_root, version)


def _batch_status(t: Tables, cutoff, now=NOW) -> DataFrame:
    early, late = _before_after(t, cutoff)
    existing = _clean(t, early)
    batch = late.dropDuplicates(["enrollment_id"])
    known_students = t.students.select("student_id", F.lit(True).alias("_student_known")).dropDuplicates(["student_id"])
    known_courses = t.courses.select("course_id", F.lit(True).alias("_course_known")).dropDuplicates(["course_id"])
    rows = (batch.withColumn("_term_ok", F.coalesce(valid_term("term"), F.lit(False)))
            .withColumn("_nterm", normalize_term("term"))
            .join(known_students, "student_id", "left")
            .join(known_courses, "course_id", "left"))
    first_three = (F.col("_term_ok") & F.col("_student_known").isNotNull()
                   & F.col("_course_known").isNotNull())
    rows = rows.withColumn("_passes_three", first_three)
    key = ["student_id", "course_id", "_nterm"]
    lowest = (rows.filter("_passes_three").groupBy(*key)
              .agg(F.min("enrollment_id").alias("_lowest_id")))
    taken = existing.select("student_id", "course_id", F.col("term").alias("_nterm"),
                            F.lit(True).alias("_exists"))
    lows = ac.earned_credits(ac.close_term(existing, t.activities, now), t.courses, t.degree_courses,
                             t.degrees).groupBy("student_id").agg(F.min("total_credits").alias("_low"))
    req = ac.course_requirements(t.prerequisites)
    rows = (rows.join(lowest, key, "left").join(taken, key, "left")
            .join(lows, "student_id", "left").join(req, "course_id", "left"))
    duplicate = F.col("_exists").isNotNull() | (F.col("enrollment_id") > F.col("_lowest_id"))
    short = F.coalesce(F.col("required_credits") > F.col("_low"), F.lit(False))
    reason = (F.when(~F.col("_term_ok"), "term")
              .when(F.col("_student_known").isNull(), "student")
              .when(F.col("_course_known").isNull(), "course")
              .when(duplicate, "duplicate")
              .when(short, "credits"))
    return rows.select(
        "enrollment_id", "student_id", "course_id",
        F.when(F.col("_term_ok"), F.col("_nterm")).otherwise(F.col("term")).alias("term"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"), "submitted_at")


def enroll_requests(spark: SparkSession, root: str, cutoff=ENROLL_CUTOFF, now=NOW) -> DataFrame:
    """Admission decision per new request: first failing reason, or accepted."""
    return _batch_status(Tables(spark, root), cutoff, now).drop("submitted_at")


def enroll_requests_job(spark: SparkSession, root: str, out_root: str, cutoff=ENROLL_CUTOFF,
                        now=NOW) -> None:
    """Admit a batch: append accepted rows, open grades and completions, refresh counts.

    Every append is keyed, so a rerun after a stop appends nothing twice.
    """
    t = Tables(spark, root, strict=True)
    status = _batch_status(t, cutoff, now)
    early, _ = _before_after(t, cutoff)
    existing = _clean(t, early)
    accepted = status.filter(F.col("status") == "accepted").select(
        "enrollment_id", "student_id", "course_id", "term", "submitted_at")
    def path(name: str) -> str:
        return f"{out_root}/{name}"

    append_new(existing, path("enrollments"), ac.ENROLLMENT_KEY)
    append_new(accepted, path("enrollments"), ac.ENROLLMENT_KEY)
    append_new(ac.open_grades(accepted), path("grades"), ["grade_id"])
    stored_completions = read_if_exists(spark, path("completions"))
    pair = ["course_id", "student_id"]
    first_time = accepted.join(existing.select(*pair).distinct(), pair, "left_anti")  # a retake has its completion
    append_new(ac.open_completions(first_time, now, stored_completions), path("completions"),
               ["course_id", "student_id"])
    status.filter(F.col("status") == "rejected").write.mode("overwrite").parquet(path("quarantine"))
    enrolled = spark.read.parquet(path("enrollments"))
    count_by(enrolled, ["course_id"], "enrollments").write.mode("overwrite").parquet(path("course_counts"))


def validated_enrollment_insert(spark: SparkSession, root: str, cutoff=ENROLL_CUTOFF) -> DataFrame:
    """Every (request, reason) that rejects the batch; empty means it is accepted."""
    t = Tables(spark, root)
    early, late = _before_after(t, cutoff)
    return enrollment_batch_violations(late.dropDuplicates(["enrollment_id"]), _clean(t, early),
                                       t.students, t.courses)


def validated_enrollment_insert_job(spark: SparkSession, root: str, table_path: str, cutoff=ENROLL_CUTOFF) -> None:
    """Append the new requests to the enrollments table as one batch.

    If any of them breaks a rule, ``BatchRejected`` names every reason and none
    is appended.  Requests that the table already holds are left out, so a
    rerun appends nothing twice.
    """
    t = Tables(spark, root, strict=True)
    early, late = _before_after(t, cutoff)
    append_new(_clean(t, early), table_path, ac.ENROLLMENT_KEY)
    stored = spark.read.parquet(table_path)
    batch = (late.dropDuplicates(["enrollment_id"]).withColumn("term", F.when(valid_term("term"), normalize_term("term"))
                                                               .otherwise(F.col("term")))
             .select(*stored.columns)
             .join(stored.select("enrollment_id", *ac.ENROLLMENT_KEY), ["enrollment_id", *ac.ENROLLMENT_KEY], "left_anti"))
    validated_insert(batch.select(*stored.columns), enrollment_batch_violations(batch, stored, t.students, t.courses),
                     table_path)


# Reference SQL (DuckDB, over views named after the raw tables).  DuckDB casts
# decimals to integers by rounding, so truncation is spelled ``trunc``; its
# integer sums are HUGEINT and are cast back to BIGINT.

def clean_cte(source: str = "enrollments", name: str = "clean") -> str:
    """CTE text for the clean enrollments of the requests in ``source``."""
    return f"""{name}_valid AS (
    SELECT enrollment_id, student_id, course_id, upper(rtrim(term)) AS term, submitted_at
    FROM {source}
    WHERE course_id IS NOT NULL AND student_id IS NOT NULL
      AND regexp_full_match(rtrim(term), '[12][0-9][Ss][12]')
      AND student_id IN (SELECT student_id FROM students)
      AND course_id IN (SELECT course_id FROM courses)
), {name} AS (
    SELECT min(enrollment_id) AS enrollment_id, student_id, course_id, term,
           arg_min(submitted_at, enrollment_id) AS submitted_at
    FROM {name}_valid GROUP BY student_id, course_id, term
)"""


GRADES_CTE = """scored AS (
    SELECT DISTINCT activity_id, grade_id, score FROM activities WHERE score IS NOT NULL
), sums AS (
    SELECT grade_id, CAST(sum(trunc(score)) AS BIGINT) AS raw_sum FROM scored GROUP BY grade_id
), graded AS (
    SELECT c.enrollment_id AS grade_id, c.enrollment_id, c.student_id, c.course_id, s.raw_sum,
           CAST(CASE WHEN s.raw_sum IS NULL THEN 0 WHEN s.raw_sum > 100 THEN 100 ELSE s.raw_sum END
                AS SMALLINT) AS total
    FROM clean c LEFT JOIN sums s ON s.grade_id = c.enrollment_id
), closed AS (
    SELECT course_id, student_id, max(total) >= 61 AS passed,
           CASE WHEN max(total) >= 61 THEN TIMESTAMP '2027-01-10 00:00:00' END AS passed_at,
           CAST(max(total) AS INTEGER) AS best_total
    FROM graded GROUP BY course_id, student_id
), routes AS (
    SELECT DISTINCT dc.course_id, dc.degree_id, COALESCE(CAST(c.credits AS BIGINT), 0) AS credits
    FROM degree_courses dc LEFT JOIN courses c ON c.course_id = dc.course_id
    WHERE dc.degree_id IN (SELECT degree_id FROM degrees)
), ledger AS (
    SELECT p.student_id, r.degree_id, CAST(sum(r.credits) AS BIGINT) AS total_credits,
           count(*) AS courses
    FROM closed p JOIN routes r ON r.course_id = p.course_id
    WHERE p.passed GROUP BY p.student_id, r.degree_id
)"""

CLEAN_ENROLLMENTS_SQL = f"WITH {clean_cte()} SELECT enrollment_id, student_id, course_id, term, submitted_at FROM clean"
OPEN_GRADES_SQL = (f"WITH {clean_cte()} SELECT enrollment_id AS grade_id, enrollment_id, "
                   "CAST(0 AS SMALLINT) AS total FROM clean")
OPEN_COMPLETIONS_SQL = f"""WITH {clean_cte()}
SELECT row_number() OVER (ORDER BY course_id, student_id) AS completion_id, course_id, student_id,
       false AS passed, TIMESTAMP '2027-01-10 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS passed_at
FROM (SELECT DISTINCT course_id, student_id FROM clean)"""
CLOSE_GRADES_SQL = f"WITH {clean_cte()}, {GRADES_CTE} SELECT grade_id, enrollment_id, raw_sum, total FROM graded"
GRADE_SCORE_SUMS_SQL = f"""WITH {clean_cte()}, scored AS (
    SELECT DISTINCT activity_id, grade_id, score FROM activities WHERE score IS NOT NULL)
SELECT c.enrollment_id AS grade_id, CAST(COALESCE(sum(s.score), 0) AS DECIMAL(14,2)) AS score_sum,
       count(s.activity_id) AS scored
FROM clean c LEFT JOIN scored s ON s.grade_id = c.enrollment_id GROUP BY c.enrollment_id"""
CLOSE_TERM_SQL = f"WITH {clean_cte()}, {GRADES_CTE} SELECT * FROM closed"
MARK_PASSED_SQL = (f"WITH {clean_cte()}, {GRADES_CTE} "
                   "SELECT course_id, student_id, passed, passed_at FROM closed")
EARNED_CREDITS_SQL = f"WITH {clean_cte()}, {GRADES_CTE} SELECT * FROM ledger"
CHECK_ENROLLMENT_CREDITS_SQL = f"""WITH {clean_cte()}, {GRADES_CTE},
req AS (SELECT course_id, max(required_credits) AS required_credits FROM prerequisites
        WHERE required_credits IS NOT NULL GROUP BY course_id),
low AS (SELECT student_id, min(total_credits) AS lowest_credits FROM ledger GROUP BY student_id)
SELECT c.enrollment_id, c.student_id, c.course_id, r.required_credits, l.lowest_credits
FROM clean c JOIN req r ON r.course_id = c.course_id JOIN low l ON l.student_id = c.student_id
WHERE r.required_credits > l.lowest_credits"""
CHECK_ENROLLMENT_CREDITS_STRICT_SQL = f"""WITH {clean_cte()}, {GRADES_CTE},
req AS (SELECT course_id, max(required_credits) AS required_credits FROM prerequisites
        WHERE required_credits IS NOT NULL GROUP BY course_id),
own AS (SELECT s.student_id, l.total_credits FROM students s
        JOIN ledger l ON l.student_id = s.student_id AND l.degree_id = s.degree_id)
SELECT c.enrollment_id, c.student_id, c.course_id, r.required_credits,
       COALESCE(o.total_credits, 0) AS own_credits
FROM clean c JOIN req r ON r.course_id = c.course_id LEFT JOIN own o ON o.student_id = c.student_id
WHERE r.required_credits > COALESCE(o.total_credits, 0)"""
_CAP_CTE = """stored AS (SELECT DISTINCT * FROM activities WHERE recorded_at < TIMESTAMP '2026-07-01 00:00:00'),
batch AS (SELECT DISTINCT * FROM activities WHERE recorded_at >= TIMESTAMP '2026-07-01 00:00:00'),
stored_sums AS (SELECT grade_id, sum(score) AS stored_sum FROM stored WHERE score IS NOT NULL GROUP BY grade_id),
flagged AS (
    SELECT b.activity_id, b.grade_id, b.score, CAST(COALESCE(s.stored_sum, 0) AS DECIMAL(14,2)) AS stored_sum
    FROM batch b LEFT JOIN stored_sums s ON s.grade_id = b.grade_id
    WHERE b.score IS NOT NULL AND COALESCE(s.stored_sum, 0) + b.score > 100)"""
CHECK_ACTIVITY_CAP_SQL = f"WITH {_CAP_CTE} SELECT * FROM flagged"
RECORD_ACTIVITY_SCORES_SQL = f"""WITH {_CAP_CTE}
SELECT activity_id, grade_id, enrollment_id, score, recorded_at FROM stored
UNION ALL
SELECT activity_id, grade_id, enrollment_id, score, recorded_at FROM batch
WHERE NOT EXISTS (SELECT 1 FROM flagged)"""
SEED_PREREQUISITES_SQL = """
SELECT (SELECT COALESCE(max(prerequisite_id), 0) FROM prerequisites)
       + row_number() OVER (ORDER BY course_id) AS prerequisite_id,
       CAST(NULL AS BIGINT) AS required_course_id, course_id, CAST(0 AS SMALLINT) AS required_credits
FROM (SELECT DISTINCT course_id FROM courses
      WHERE course_id NOT IN (SELECT course_id FROM prerequisites WHERE course_id IS NOT NULL))"""
ENROLLMENTS_PER_COURSE_SQL = (f"WITH {clean_cte()} SELECT course_id, count(*) AS enrollments "
                              "FROM clean GROUP BY course_id")
ENROLLMENT_COUNTS_BY_COURSE_TERM_SQL = (f"WITH {clean_cte()} SELECT course_id, term, count(*) AS enrollments, "
                                        "count(DISTINCT student_id) AS students FROM clean GROUP BY course_id, term")
_EARLY = "(SELECT * FROM enrollments WHERE submitted_at < TIMESTAMP '2026-06-01 00:00:00')"
_LATE = "(SELECT * FROM enrollments WHERE submitted_at >= TIMESTAMP '2026-06-01 00:00:00')"
_APPEND_CTE = f"""{clean_cte(_EARLY, "early")}, {clean_cte(_LATE, "late")},
fresh AS (SELECT * FROM late l WHERE NOT EXISTS (
    SELECT 1 FROM early e WHERE e.student_id = l.student_id AND e.course_id = l.course_id AND e.term = l.term))"""
APPEND_NEW_ENROLLMENTS_SQL = f"""WITH {_APPEND_CTE}
SELECT enrollment_id, student_id, course_id, term FROM early
UNION ALL SELECT enrollment_id, student_id, course_id, term FROM fresh"""
MAINTAIN_COURSE_COUNTS_SQL = f"""WITH {_APPEND_CTE},
kept AS (SELECT * FROM early WHERE NOT (course_id = 1 AND term = '24S1')
         UNION ALL SELECT * FROM fresh)
SELECT course_id, count(*) AS enrollments FROM kept GROUP BY course_id"""
ACCRUE_CREDITS_SQL = f"""WITH {clean_cte()}, {GRADES_CTE},
{clean_cte("(SELECT * FROM enrollments WHERE submitted_at < TIMESTAMP '2026-07-01 00:00:00')", "bclean")},
bscored AS (SELECT DISTINCT activity_id, grade_id, score FROM activities
            WHERE score IS NOT NULL AND recorded_at < TIMESTAMP '2026-07-01 00:00:00'),
bsums AS (SELECT grade_id, CAST(sum(trunc(score)) AS BIGINT) AS raw_sum FROM bscored GROUP BY grade_id),
bclosed AS (
    SELECT c.course_id, c.student_id,
           max(CASE WHEN s.raw_sum IS NULL THEN 0 WHEN s.raw_sum > 100 THEN 100 ELSE s.raw_sum END) >= 61 AS passed
    FROM bclean c LEFT JOIN bsums s ON s.grade_id = c.enrollment_id GROUP BY c.course_id, c.student_id),
bledger AS (
    SELECT p.student_id, r.degree_id, CAST(sum(r.credits) AS BIGINT) AS total_credits
    FROM bclosed p JOIN routes r ON r.course_id = p.course_id WHERE p.passed GROUP BY ALL),
newly AS (SELECT course_id, student_id FROM closed WHERE passed
          EXCEPT SELECT course_id, student_id FROM bclosed WHERE passed),
delta AS (SELECT n.student_id, r.degree_id, CAST(sum(r.credits) AS BIGINT) AS added
          FROM newly n JOIN routes r ON r.course_id = n.course_id GROUP BY ALL)
SELECT COALESCE(b.student_id, d.student_id) AS student_id, COALESCE(b.degree_id, d.degree_id) AS degree_id,
       CAST(COALESCE(b.total_credits, 0) + COALESCE(d.added, 0) AS BIGINT) AS total_credits
FROM bledger b FULL OUTER JOIN delta d ON b.student_id = d.student_id AND b.degree_id = d.degree_id"""
_BATCH_CTE = f"""{clean_cte(_EARLY, "existing")},
batch AS (SELECT DISTINCT * FROM enrollments WHERE submitted_at >= TIMESTAMP '2026-06-01 00:00:00')"""
VALIDATED_ENROLLMENT_INSERT_SQL = f"""WITH {_BATCH_CTE},
b AS (SELECT *, upper(rtrim(term)) AS nterm,
             student_id IS NOT NULL AND course_id IS NOT NULL AND term IS NOT NULL AS complete FROM batch),
uses AS (SELECT student_id, course_id, nterm, count(DISTINCT enrollment_id) AS n FROM b
         WHERE complete GROUP BY ALL),
reasons AS (
    SELECT enrollment_id, 'not_null' AS reason FROM b WHERE NOT complete
    UNION ALL SELECT enrollment_id, 'term' FROM b
        WHERE term IS NOT NULL AND NOT regexp_full_match(rtrim(term), '[12][0-9][Ss][12]')
    UNION ALL SELECT enrollment_id, 'student_fk' FROM b
        WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
    UNION ALL SELECT enrollment_id, 'course_fk' FROM b
        WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
    UNION ALL SELECT b.enrollment_id, 'key' FROM b JOIN uses u USING (student_id, course_id, nterm)
        WHERE b.complete AND (u.n > 1 OR EXISTS (SELECT 1 FROM existing e WHERE e.student_id = b.student_id
              AND e.course_id = b.course_id AND e.term = b.nterm)))
SELECT DISTINCT enrollment_id, reason FROM reasons"""
ENROLL_REQUESTS_SQL = f"""WITH {clean_cte()}, {_BATCH_CTE},
escored AS (SELECT DISTINCT activity_id, grade_id, score FROM activities WHERE score IS NOT NULL),
esums AS (SELECT grade_id, CAST(sum(trunc(score)) AS BIGINT) AS raw_sum FROM escored GROUP BY grade_id),
eclosed AS (
    SELECT c.course_id, c.student_id,
           max(CASE WHEN s.raw_sum IS NULL THEN 0 WHEN s.raw_sum > 100 THEN 100 ELSE s.raw_sum END) >= 61 AS passed
    FROM existing c LEFT JOIN esums s ON s.grade_id = c.enrollment_id GROUP BY c.course_id, c.student_id),
eroutes AS (
    SELECT DISTINCT dc.course_id, dc.degree_id, COALESCE(CAST(c.credits AS BIGINT), 0) AS credits
    FROM degree_courses dc LEFT JOIN courses c ON c.course_id = dc.course_id
    WHERE dc.degree_id IN (SELECT degree_id FROM degrees)),
eledger AS (SELECT p.student_id, r.degree_id, sum(r.credits) AS total_credits
            FROM eclosed p JOIN eroutes r ON r.course_id = p.course_id WHERE p.passed GROUP BY ALL),
low AS (SELECT student_id, min(total_credits) AS low FROM eledger GROUP BY student_id),
req AS (SELECT course_id, max(required_credits) AS required_credits FROM prerequisites
        WHERE required_credits IS NOT NULL GROUP BY course_id),
b AS (SELECT *, COALESCE(regexp_full_match(rtrim(term), '[12][0-9][Ss][12]'), false) AS term_ok,
             upper(rtrim(term)) AS nterm,
             student_id IN (SELECT student_id FROM students) AS s_ok,
             course_id IN (SELECT course_id FROM courses) AS c_ok FROM batch),
three AS (SELECT student_id, course_id, nterm, min(enrollment_id) AS lowest FROM b
          WHERE term_ok AND COALESCE(s_ok, false) AND COALESCE(c_ok, false) GROUP BY ALL),
decided AS (
    SELECT b.enrollment_id, b.student_id, b.course_id,
           CASE WHEN b.term_ok THEN b.nterm ELSE b.term END AS term,
           CASE WHEN NOT b.term_ok THEN 'term'
                WHEN NOT COALESCE(b.s_ok, false) THEN 'student'
                WHEN NOT COALESCE(b.c_ok, false) THEN 'course'
                WHEN EXISTS (SELECT 1 FROM existing e WHERE e.student_id = b.student_id
                             AND e.course_id = b.course_id AND e.term = b.nterm)
                     OR b.enrollment_id > t.lowest THEN 'duplicate'
                WHEN r.required_credits > l.low THEN 'credits' END AS reason
    FROM b LEFT JOIN three t ON t.student_id = b.student_id AND t.course_id = b.course_id AND t.nterm = b.nterm
    LEFT JOIN low l ON l.student_id = b.student_id LEFT JOIN req r ON r.course_id = b.course_id)
SELECT enrollment_id, student_id, course_id, term,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM decided"""

MERGE_DUPLICATE_STUDENTS_SQL = """
WITH m AS (SELECT student_id, CASE WHEN trim(email) = '' OR email IS NULL THEN student_id
                  ELSE min(student_id) OVER (PARTITION BY lower(rtrim(email))) END AS stays FROM students)
SELECT min(enrollment_id) AS enrollment_id, stays AS student_id, arg_min(e.student_id, enrollment_id) AS requested_as, course_id,
       upper(rtrim(term)) AS term
FROM enrollments e JOIN m ON m.student_id = e.student_id
WHERE regexp_full_match(rtrim(term), '[12][0-9][Ss][12]') AND course_id IN (SELECT course_id FROM courses)
GROUP BY stays, course_id, upper(rtrim(term))"""
