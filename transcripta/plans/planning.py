"""Named jobs that report on enrollments and plan the next term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transcripta.operators import academic as ac
from transcripta.operators import planning as pl
from transcripta.operators.timetable import exam_timetable
from transcripta.plans.academic import GRADES_CTE, NOW, clean_cte
from transcripta.plans.history import BUILD_STUDENT_HISTORY_SQL
from transcripta.sources.sinks import write_clustered
from transcripta.sources.tables import Tables


def _clean(t: Tables) -> DataFrame:
    return ac.clean_enrollments(t.enrollments, t.students, t.courses)


def build_enrollment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact table for reports: enrollments with grade, attempt, and the student as known at submission."""
    t = Tables(spark, root)
    return ac.enrollment_facts(_clean(t), t.activities, t.student_changes)


def build_enrollment_facts_job(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the fact table by term, sorted by course; a rerun replaces it."""
    t = Tables(spark, root, strict=True)
    facts = ac.enrollment_facts(_clean(t), t.activities, t.student_changes)
    write_clustered(facts, out_path, ["term"], ["course_id", "student_id"])


def prerequisite_chains(spark: SparkSession, root: str) -> DataFrame:
    """All courses required before each course, and the circular requirements among them."""
    t = Tables(spark, root)
    return pl.prerequisite_chains(t.prerequisites, t.courses)


def plan_course_demand(spark: SparkSession, root: str) -> DataFrame:
    """Students per course who need it next term, may take it, and repeat it."""
    t = Tables(spark, root)
    completions = ac.close_term(_clean(t), t.activities, NOW)
    ledger = ac.earned_credits(completions, t.courses, t.degree_courses, t.degrees)
    return pl.course_demand(t.courses, t.students, t.degrees, t.degree_courses, t.prerequisites, completions, ledger)


def exam_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Students that each pair of courses has in common, per term."""
    return pl.exam_conflicts(_clean(Tables(spark, root)))


def schedule_exams(spark: SparkSession, root: str) -> DataFrame:
    """Exam timetable of each term, in which no student has two exams at once."""
    return exam_timetable(_clean(Tables(spark, root)))


def schedule_exams_job(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the timetable by term, in the order of the slots; a rerun replaces it."""
    write_clustered(exam_timetable(_clean(Tables(spark, root, strict=True))), out_path, ["term"], ["slot", "course_id"])


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each entry cohort that is enrolled in later terms."""
    return pl.cohort_retention(_clean(Tables(spark, root)))


def enrollment_late_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of enrollment requests after the deadline, per term and channel."""
    t = Tables(spark, root)
    return pl.late_share(t.enrollments, t.terms)


# Reference SQL (DuckDB, over views named after the raw tables).
BUILD_ENROLLMENT_FACTS_SQL = f"""WITH {clean_cte()}, {GRADES_CTE}, h AS ({BUILD_STUDENT_HISTORY_SQL})
SELECT c.enrollment_id, c.student_id, c.course_id, c.term,
       CAST(row_number() OVER (PARTITION BY c.student_id, c.course_id ORDER BY c.term) AS INTEGER) AS attempt,
       g.total, h.seq AS version_seq, h.degree_id, h.active
FROM clean c JOIN graded g ON g.enrollment_id = c.enrollment_id
LEFT JOIN h ON h.student_id = c.student_id AND h.valid_from <= c.submitted_at AND c.submitted_at < h.valid_to"""

PREREQUISITE_CHAINS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT course_id, required_course_id AS required_id FROM prerequisites
    WHERE course_id IN (SELECT course_id FROM courses) AND required_course_id IN (SELECT course_id FROM courses)
), walks AS (
    SELECT course_id, required_id, 1 AS steps FROM links
    UNION
    SELECT w.course_id, l.required_id, w.steps + 1 FROM walks w JOIN links l ON l.course_id = w.required_id
    WHERE w.steps <= (SELECT count(DISTINCT course_id) FROM links)
), pairs AS (SELECT course_id, required_id, min(steps) AS steps FROM walks GROUP BY ALL)
SELECT p.course_id, p.required_id, p.steps, b.course_id IS NOT NULL AS circular
FROM pairs p LEFT JOIN pairs b ON b.course_id = p.required_id AND b.required_id = p.course_id"""

PLAN_COURSE_DEMAND_SQL = f"""WITH {clean_cte()}, {GRADES_CTE},
low AS (SELECT student_id, min(total_credits) AS lowest FROM ledger GROUP BY student_id),
needs AS (
    SELECT d.course_id, c.student_id IS NOT NULL AS repeating,
           NOT EXISTS (SELECT 1 FROM prerequisites p WHERE p.course_id = d.course_id AND p.required_credits > l.lowest) AS ready
    FROM students s JOIN (SELECT DISTINCT course_id, degree_id FROM degree_courses) d ON d.degree_id = s.degree_id
    LEFT JOIN closed c ON c.course_id = d.course_id AND c.student_id = s.student_id
    LEFT JOIN low l ON l.student_id = s.student_id
    WHERE s.active AND s.degree_id IN (SELECT degree_id FROM degrees) AND NOT COALESCE(c.passed, false)
)
SELECT c.course_id, count(n.course_id) AS needed, count(*) FILTER (n.ready) AS ready, count(*) FILTER (n.repeating) AS repeating
FROM courses c LEFT JOIN needs n ON n.course_id = c.course_id GROUP BY c.course_id"""

EXAM_CONFLICTS_SQL = f"""WITH {clean_cte()}
SELECT a.term, a.course_id AS course_a, b.course_id AS course_b, count(*) AS students
FROM clean a JOIN clean b ON a.student_id = b.student_id AND a.term = b.term AND a.course_id < b.course_id GROUP BY ALL"""

COHORT_RETENTION_SQL = f"""WITH {clean_cte()}, numbered AS (
    SELECT DISTINCT student_id, term, 2 * CAST(term[1:2] AS INTEGER) + CAST(term[4] AS INTEGER) AS n FROM clean
), entries AS (SELECT student_id, min(n) AS first, min(term) AS entry_term FROM numbered GROUP BY student_id),
sizes AS (SELECT entry_term, count(*) AS cohort FROM entries GROUP BY entry_term)
SELECT entry_term, n - first AS elapsed, any_value(cohort) AS cohort, count(*) AS students, count(*) / any_value(cohort) AS retention
FROM numbered JOIN entries USING (student_id) JOIN sizes USING (entry_term) GROUP BY entry_term, n - first"""

ENROLLMENT_LATE_SHARE_SQL = """
WITH r AS (SELECT DISTINCT enrollment_id, upper(rtrim(term)) AS term, channel, submitted_at FROM enrollments
           WHERE regexp_full_match(rtrim(term), '[12][0-9][Ss][12]')),
d AS (SELECT upper(rtrim(term)) AS term, max(enroll_until) AS deadline FROM terms GROUP BY 1)
SELECT r.term, channel, count(*) AS requests, CASE WHEN max(deadline) IS NOT NULL THEN count(*) FILTER (submitted_at > deadline) END AS late,
       late / requests AS late_share
FROM r LEFT JOIN d ON d.term = r.term GROUP BY r.term, channel"""
