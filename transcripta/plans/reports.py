"""Named read jobs: lookups, filtered listings and academic reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.functions.text import fold_text, full_name
from transcripta.operators import academic as ac
from transcripta.operators.governance_policy import active_only
from transcripta.operators.planning import term_number
from transcripta.session import scratch_path
from transcripta.sources.sinks import write_clustered, write_for_lookups
from transcripta.sources.tables import Tables, scan_table as read_declared

NOW = dt.datetime(2027, 1, 10)


def scan_table(spark: SparkSession, root: str, name: str = "enrollments") -> DataFrame:
    """Every stored row of a table under its declared schema; a mismatch fails the read."""
    return read_declared(spark, root, name, strict=True)


def write_clustered_enrollments(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the clean enrollments by term, sorted by course and student, and read them back."""
    t = Tables(spark, root)
    path = out_path or scratch_path(spark, "clustered_enrollments")
    write_clustered(ac.clean_enrollments(t.enrollments, t.students, t.courses)
                    .select("enrollment_id", "student_id", "course_id", "term"),
                    path, ["term"], ["course_id", "student_id"])
    return spark.read.parquet(path).select("enrollment_id", "student_id", "course_id", "term")


def write_enrollments_for_lookups(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the clean enrollments for lookups by student and by course and term, and read them back with their part."""
    path = out_path or scratch_path(spark, "enrollments_for_lookups")
    clean = _clean(Tables(spark, root)).select("enrollment_id", "student_id", "course_id", "term")
    # A popular course spans several parts, each with a few of its terms.
    write_for_lookups(clean, path, F.col("student_id"), F.col("course_id") * 64 + term_number("term"))
    return spark.read.parquet(path).select("enrollment_id", "student_id", "course_id", "term", "part")


def lookup_students(spark: SparkSession, root: str, surname: str = "García",
                    email: str | None = None) -> DataFrame:
    """Students whose surname or e-mail equals the given text under the database collation.

    Without ``email`` the e-mail of the lowest student id that has one is used,
    as a scalar subquery.
    """
    s = Tables(spark, root).students
    wanted = F.lit(email) if email is not None else \
        s.filter(F.col("email").isNotNull()).agg(F.min_by("email", "student_id")).scalar()
    hit = (fold_text("last_name") == fold_text(F.lit(surname))) | (fold_text("email") == fold_text(wanted))
    return s.filter(hit).select("student_id", full_name().alias("full_name"), "email")


def courses_name_contains(spark: SparkSession, root: str, text: str = "Data") -> DataFrame:
    c = Tables(spark, root).courses
    return (c.filter(F.lower(F.col("course_name")).contains(text.lower()))
            .select("course_id", "course_name", "credits"))


def courses_credit_range(spark: SparkSession, root: str, lo: int = 4, hi: int = 6) -> DataFrame:
    c = Tables(spark, root).courses
    return c.filter(F.col("credits").between(lo, hi)).select("course_id", "credits")


def scored_activities(spark: SparkSession, root: str) -> DataFrame:
    a = Tables(spark, root).activities
    return (a.filter(F.col("score").isNotNull()).dropDuplicates(["activity_id"])
            .select("activity_id", "grade_id", "score"))


def students_with_degree(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = t.degrees.select("degree_id", "degree_name")
    return t.students.select("student_id", "degree_id").join(names, "degree_id", "left") \
        .select("student_id", "degree_id", "degree_name")


def _clean(t: Tables) -> DataFrame:
    return ac.clean_enrollments(t.enrollments, t.students, t.courses)


def students_enrolled_in_term(spark: SparkSession, root: str, term: str = "24S1") -> DataFrame:
    clean = _clean(Tables(spark, root))
    return (clean.filter(F.col("term") == term).groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("enrollments")))


def students_never_enrolled(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.students.join(_clean(t).select("student_id"), "student_id", "left_anti") \
        .select("student_id", "active")


def active_student_summary(spark: SparkSession, root: str) -> DataFrame:
    """Id, full name, age and degree of active students; no contact data."""
    s = active_only(Tables(spark, root).students)
    return s.select("student_id", full_name().alias("full_name"), "age", "degree_id")


def _closed(t: Tables, now=NOW):
    clean = _clean(t)
    graded = ac.close_grades(clean, t.activities)
    return clean, graded, ac.close_term(clean, t.activities, now, graded=graded)


def student_transcript(spark: SparkSession, root: str) -> DataFrame:
    """Every clean enrollment with course, closed total and the pair's pass."""
    t = Tables(spark, root)
    clean, graded, completions = _closed(t)
    return (clean.select("enrollment_id", "student_id", "term", "course_id")
            .join(t.courses.select("course_id", "course_name", "credits"), "course_id", "left")
            .join(graded.select("enrollment_id", "total"), "enrollment_id")
            .join(completions.select("course_id", "student_id", "passed"), ["course_id", "student_id"])
            .select("student_id", "term", "course_id", "course_name", "credits", "total", "passed"))


def degree_credit_report(spark: SparkSession, root: str) -> DataFrame:
    """Earned credits per (student, degree) with the degree name and whether it is their own."""
    t = Tables(spark, root)
    _, _, completions = _closed(t)
    ledger = ac.earned_credits(completions, t.courses, t.degree_courses, t.degrees)
    own = t.students.select("student_id", F.col("degree_id").alias("_own"))
    return (ledger.join(t.degrees.select("degree_id", "degree_name"), "degree_id", "left")
            .join(own, "student_id", "left")
            .select("student_id", "degree_id", "degree_name", "total_credits",
                    F.coalesce(F.col("degree_id") == F.col("_own"), F.lit(False)).alias("own_degree")))


def course_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per course: completions, passes, attempts and mean closed total."""
    t = Tables(spark, root)
    _, graded, completions = _closed(t)
    done = completions.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("passed").alias("passed"))
    tried = graded.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.avg("total").cast("double").alias("mean_total"))
    return done.join(tried, "course_id").select("course_id", "students", "passed", "attempts", "mean_total")



def student_credit_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per student: credits earned in their own degree against the credits the degree lists.

    Earned credits come from the closed ledger (0 when the student has none in
    that degree).  The degree's total counts each listed course once, NULL
    credits as 0; it is NULL when the student has no known degree or the
    degree lists no course, and ``progress`` (earned / listed) is NULL then
    and when the total is 0.  The degree totals are catalogue-sized.
    """
    t = Tables(spark, root)
    _, _, completions = _closed(t)
    ledger = ac.earned_credits(completions, t.courses, t.degree_courses, t.degrees, wanted=t.students)
    listed = (ac.credit_routes(t.courses, t.degree_courses, t.degrees)
              .groupBy("degree_id").agg(F.sum("credits").cast("bigint").alias("degree_credits")))
    return (t.students.select("student_id", "degree_id")
            .join(ledger.select("student_id", "degree_id", "total_credits"), ["student_id", "degree_id"], "left")
            .join(listed, "degree_id", "left")
            .select("student_id", "degree_id",
                    F.coalesce("total_credits", F.lit(0)).cast("bigint").alias("earned_credits"),
                    "degree_credits",
                    F.when(F.col("degree_credits") > 0,
                           F.coalesce("total_credits", F.lit(0)).cast("double") / F.col("degree_credits"))
                    .alias("progress")))


def enrollment_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Clean enrollments per term and submission channel, with their share of the term.

    The channel is that of the kept (lowest-id) request of each key.  Both
    aggregations collapse on the map side, and the share is taken over the
    already aggregated (term, channel) rows.
    """
    t = Tables(spark, root)
    kept = ac.first_per_key(ac.valid_requests(t.enrollments, t.students, t.courses), carry=("channel",))
    mix = kept.groupBy("term", "channel").agg(
        F.count(F.lit(1)).alias("enrollments"), F.countDistinct("student_id").alias("students"))
    per_term = mix.groupBy("term").agg(F.sum("enrollments").alias("_term_total"))
    return (mix.join(per_term, "term")
            .select("term", "channel", "enrollments", "students",
                    (F.col("enrollments") / F.col("_term_total")).alias("share")))


# Reference SQL (DuckDB, over views named after the raw tables).
def _clean_cte() -> str:
    from transcripta.plans.academic import clean_cte
    return clean_cte()


SCAN_TABLE_SQL = "SELECT * FROM enrollments"
WRITE_CLUSTERED_ENROLLMENTS_SQL = (f"WITH {_clean_cte()} "
                                   "SELECT enrollment_id, student_id, course_id, term FROM clean")
LOOKUP_STUDENTS_SQL = """
WITH w AS (SELECT arg_min(email, student_id) AS e FROM students WHERE email IS NOT NULL)
SELECT student_id, first_name || ' ' || last_name AS full_name, email FROM students
WHERE lower(rtrim(last_name)) = lower(rtrim('García')) OR lower(rtrim(email)) = (SELECT lower(rtrim(e)) FROM w)"""
COURSES_NAME_CONTAINS_SQL = """
SELECT course_id, course_name, credits FROM courses WHERE contains(lower(course_name), 'data')"""
COURSES_CREDIT_RANGE_SQL = "SELECT course_id, credits FROM courses WHERE credits BETWEEN 4 AND 6"
SCORED_ACTIVITIES_SQL = "SELECT DISTINCT activity_id, grade_id, score FROM activities WHERE score IS NOT NULL"
STUDENTS_WITH_DEGREE_SQL = """
SELECT s.student_id, s.degree_id, d.degree_name FROM students s LEFT JOIN degrees d ON d.degree_id = s.degree_id"""
STUDENTS_ENROLLED_IN_TERM_SQL = (f"WITH {_clean_cte()} SELECT student_id, count(*) AS enrollments FROM clean "
                                 "WHERE term = '24S1' GROUP BY student_id")
STUDENTS_NEVER_ENROLLED_SQL = (f"WITH {_clean_cte()} SELECT student_id, active FROM students "
                               "WHERE student_id NOT IN (SELECT student_id FROM clean)")
ACTIVE_STUDENT_SUMMARY_SQL = """
SELECT student_id, first_name || ' ' || last_name AS full_name, age, degree_id FROM students WHERE active"""


def _closed_sql() -> str:
    from transcripta.plans.academic import GRADES_CTE, clean_cte
    return f"{clean_cte()}, {GRADES_CTE}"


STUDENT_TRANSCRIPT_SQL = f"""WITH {_closed_sql()}
SELECT g.student_id, c.term, g.course_id, k.course_name, k.credits, g.total, p.passed
FROM graded g JOIN clean c ON c.enrollment_id = g.enrollment_id
LEFT JOIN courses k ON k.course_id = g.course_id
JOIN closed p ON p.course_id = g.course_id AND p.student_id = g.student_id"""
DEGREE_CREDIT_REPORT_SQL = f"""WITH {_closed_sql()}
SELECT l.student_id, l.degree_id, d.degree_name, l.total_credits,
       COALESCE(l.degree_id = s.degree_id, false) AS own_degree
FROM ledger l LEFT JOIN degrees d ON d.degree_id = l.degree_id LEFT JOIN students s ON s.student_id = l.student_id"""
COURSE_OUTCOMES_SQL = f"""WITH {_closed_sql()},
done AS (SELECT course_id, count(*) AS students, count(*) FILTER (WHERE passed) AS passed FROM closed GROUP BY 1),
tried AS (SELECT course_id, count(*) AS attempts, avg(total) AS mean_total FROM graded GROUP BY 1)
SELECT d.course_id, d.students, d.passed, t.attempts, CAST(t.mean_total AS DOUBLE) AS mean_total
FROM done d JOIN tried t ON t.course_id = d.course_id"""
STUDENT_CREDIT_PROGRESS_SQL = f"""WITH {_closed_sql()},
listed AS (SELECT dc.degree_id, CAST(sum(COALESCE(c.credits, 0)) AS BIGINT) AS degree_credits
           FROM (SELECT DISTINCT course_id, degree_id FROM degree_courses
                 WHERE degree_id IN (SELECT degree_id FROM degrees)) dc
           LEFT JOIN courses c ON c.course_id = dc.course_id GROUP BY dc.degree_id)
SELECT s.student_id, s.degree_id, COALESCE(l.total_credits, 0) AS earned_credits, d.degree_credits,
       CASE WHEN d.degree_credits > 0 THEN COALESCE(l.total_credits, 0) / d.degree_credits END AS progress
FROM students s
LEFT JOIN ledger l ON l.student_id = s.student_id AND l.degree_id = s.degree_id
LEFT JOIN listed d ON d.degree_id = s.degree_id"""
ENROLLMENT_CHANNEL_MIX_SQL = """WITH valid AS (
    SELECT enrollment_id, student_id, course_id, upper(rtrim(term)) AS term, channel FROM enrollments
    WHERE course_id IS NOT NULL AND student_id IS NOT NULL
      AND regexp_full_match(rtrim(term), '[12][0-9][Ss][12]')
      AND student_id IN (SELECT student_id FROM students)
      AND course_id IN (SELECT course_id FROM courses)
), kept AS (
    SELECT student_id, term, arg_min(channel, enrollment_id) AS channel FROM valid
    GROUP BY student_id, course_id, term
), mix AS (
    SELECT term, channel, count(*) AS enrollments, count(DISTINCT student_id) AS students FROM kept GROUP BY 1, 2
)
SELECT term, channel, enrollments, students, enrollments / sum(enrollments) OVER (PARTITION BY term) AS share
FROM mix"""
