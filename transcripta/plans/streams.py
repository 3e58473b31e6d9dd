"""Named streaming jobs: run the stream over every file present, return the final table.

Each call uses a fresh state folder under the shared checkpoint root, runs
the stream with an ``availableNow`` trigger until all present files are
processed, and reads the resulting table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.plans.academic import GRADES_CTE, SCORES_CUTOFF, clean_cte
from transcripta.session import scratch_path
from transcripta.streaming import jobs
from transcripta.streaming.sources import run_available


def stream_course_counts(spark: SparkSession, root: str) -> DataFrame:
    query, table = jobs.course_counts(spark, root, scratch_path(spark, "stream_course_counts"))
    run_available(query)
    return table.latest()


def stream_enrollment_admission(spark: SparkSession, root: str) -> DataFrame:
    query, _, accepted, quarantine = jobs.enrollment_admission(
        spark, root, scratch_path(spark, "stream_enrollment_admission"))
    run_available(query)
    return jobs.admission_status(accepted, quarantine)


def stream_student_history(spark: SparkSession, root: str) -> DataFrame:
    query, history = jobs.student_history(spark, root, scratch_path(spark, "stream_student_history"))
    run_available(query)
    return history.latest()


def stream_activity_scores(spark: SparkSession, root: str, since=SCORES_CUTOFF) -> DataFrame:
    """Per activity recorded from ``since`` on: its grade, score, the stored sum it met and the decision."""
    query, decisions = jobs.activity_scores(spark, root, scratch_path(spark, "stream_activity_scores"), since=since)
    run_available(query)
    return decisions.upto().select("activity_id", "grade_id", "score", "stored_sum", "status")


def stream_credit_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per passed course and degree that lists it: when it was passed, and the credits in the degree by then."""
    query, ledger = jobs.credit_ledger(spark, root, scratch_path(spark, "stream_credit_ledger"))
    run_available(query)
    return ledger.latest()


def stream_security_audit(spark: SparkSession, root: str) -> DataFrame:
    query, path = jobs.security_audit(spark, root, scratch_path(spark, "stream_security_audit"))
    run_available(query)
    return spark.read.parquet(path)


def stream_json_validation(spark: SparkSession, root: str) -> DataFrame:
    query, valid, quarantine = jobs.json_validation(spark, root, scratch_path(spark, "stream_json_validation"))
    run_available(query)
    return (valid.upto().unionByName(quarantine.upto())
            .select("event_id", "is_json", "event_type", "event_source"))


# Reference SQL (DuckDB): the final tables of the streams equal these batch results.
def _sql():
    from transcripta.plans import academic, governance, history
    return academic.ENROLLMENTS_PER_COURSE_SQL, governance.AUDIT_SECURITY_EVENTS_SQL, \
        history.BUILD_STUDENT_HISTORY_SQL


STREAM_COURSE_COUNTS_SQL, STREAM_SECURITY_AUDIT_SQL, STREAM_STUDENT_HISTORY_SQL = _sql()

STREAM_ENROLLMENT_ADMISSION_SQL = """
WITH b AS (SELECT DISTINCT enrollment_id, student_id, course_id, term FROM enrollments),
c AS (SELECT *, COALESCE(regexp_full_match(rtrim(term), '[12][0-9][Ss][12]'), false) AS term_ok,
             upper(rtrim(term)) AS nterm,
             COALESCE(student_id IN (SELECT student_id FROM students), false) AS s_ok,
             COALESCE(course_id IN (SELECT course_id FROM courses), false) AS c_ok FROM b),
lo AS (SELECT student_id, course_id, nterm, min(enrollment_id) AS lowest FROM c
       WHERE term_ok AND s_ok AND c_ok GROUP BY ALL),
r AS (SELECT c.enrollment_id,
        CASE WHEN NOT c.term_ok THEN 'term' WHEN NOT c.s_ok THEN 'student' WHEN NOT c.c_ok THEN 'course'
             WHEN c.enrollment_id > lo.lowest THEN 'duplicate' END AS reason
      FROM c LEFT JOIN lo ON lo.student_id = c.student_id AND lo.course_id = c.course_id AND lo.nterm = c.nterm)
SELECT enrollment_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r"""

STREAM_CREDIT_LEDGER_SQL = f"""WITH {clean_cte()}, {GRADES_CTE}, dated AS (
    SELECT DISTINCT activity_id, grade_id, score, recorded_at FROM activities WHERE score IS NOT NULL
), running AS (
    SELECT *, sum(trunc(score)) OVER (PARTITION BY grade_id ORDER BY recorded_at, activity_id) AS total FROM dated
), passes AS (
    SELECT c.student_id, c.course_id, min(recorded_at) AS passed_at FROM running r JOIN clean c ON c.enrollment_id = r.grade_id
    WHERE total >= 61 GROUP BY c.student_id, c.course_id
)
SELECT student_id, degree_id, p.course_id, passed_at,
       CAST(sum(credits) OVER (PARTITION BY student_id, degree_id ORDER BY passed_at) AS BIGINT) AS total_credits
FROM passes p JOIN routes USING (course_id)"""
