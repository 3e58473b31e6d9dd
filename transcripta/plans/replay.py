"""Replay every term in order, carrying the credit ledger forward.

Each term's requests are admitted against the credits earned in earlier terms
(the non-strict gate: the student's lowest ledger total), the admitted
enrollments are scored and closed, and newly passed (course, student) pairs
add their credits to every listing degree.

Students never influence each other: a student's gate reads only that
student's own ledger.  So instead of one driver-side loop of Spark jobs per
term, the replay is one distributed pass.  Everything that does not depend on
the carried ledger -- de-duplicated requests, closed grade totals, course
requirements, listings -- is joined up front, one row per request; the rows are
then hashed on ``student_id`` and sorted by (student, term) inside each
partition, and a ``mapInArrow`` step walks them in that order and holds the
ledger of one student at a time.  The credit ledger itself is then summed by
Spark from the admitted passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.operators import academic as ac
from transcripta.operators.term_gate import DECISION_SCHEMA, GATE_INPUT, course_listings, gate_partition
from transcripta.sources.tables import Tables

NOW = dt.datetime(2027, 1, 10)


def admissions(t: Tables) -> DataFrame:
    """Decision on every de-duplicated request after replaying all terms.

    Returns enrollment_id, student_id, course_id, term, total (the closed
    grade) and reason: 'credits' when the gate rejected the request, NULL
    when it was admitted.
    """
    candidates = ac.first_per_key(ac.valid_requests(t.enrollments, t.students, t.courses))
    graded = ac.close_grades(candidates, t.activities, carry=("term",))
    listings = course_listings(ac.credit_routes(t.courses, t.degree_courses, t.degrees))
    catalogue = ac.course_requirements(t.prerequisites).join(listings, "course_id", "full")
    # Only a passed course earns credits, so only passes carry the course's listings.
    rows = (graded.join(catalogue, "course_id", "left")
            .withColumn("listings", F.when(F.col("total") >= ac.PASS_MARK, F.col("listings")))
            .select(*GATE_INPUT)
            .repartition("student_id")
            .sortWithinPartitions("student_id", "term"))
    return rows.mapInArrow(gate_partition, DECISION_SCHEMA)


def ledger_after(decisions: DataFrame, t: Tables) -> DataFrame:
    """Credits per (student, degree) from the admitted passes of a replay.

    A course passed in several terms counts once, as in the term-by-term
    ledger: the passes are distinct (course, student) pairs.
    """
    passes = (decisions.filter(F.col("reason").isNull() & (F.col("total") >= ac.PASS_MARK))
              .select("course_id", "student_id").distinct())
    routes = ac.credit_routes(t.courses, t.degree_courses, t.degrees)
    return ac.credits_for(passes, routes).select("student_id", "degree_id", "total_credits")


def term_replay(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Credits per (student, degree) after replaying every term in order."""
    t = Tables(spark, root)
    return ledger_after(admissions(t), t)


def term_replay_job(spark: SparkSession, root: str, out_root: str, now=NOW) -> None:
    """Write the admission decision of every request, then the final ledger from it."""
    t = Tables(spark, root, strict=True)
    admissions(t).write.mode("overwrite").parquet(f"{out_root}/admissions")
    decisions = spark.read.parquet(f"{out_root}/admissions")
    ledger_after(decisions, t).write.mode("overwrite").parquet(f"{out_root}/credit_ledger")
