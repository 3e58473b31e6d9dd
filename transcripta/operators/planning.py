"""Planning terms: course demand, exam conflicts, requirement chains, retention and late requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transcripta.functions.text import normalize_term, valid_term
from transcripta.operators.academic import course_requirements
from transcripta.operators.graph import reachable


def prerequisite_chains(prerequisites: DataFrame, courses: DataFrame) -> DataFrame:
    """All courses that each course requires, directly or through others, with the fewest ``steps``.

    ``circular`` marks pairs that require each other, which no student can meet; a
    course on a circle also requires itself.  Rows that name unknown courses are left out.
    """
    known = courses.select("course_id")
    links = (prerequisites.select("course_id", F.col("required_course_id").alias("required_id"))
             .join(known, "course_id", "left_semi")
             .join(known.withColumnRenamed("course_id", "required_id"), "required_id", "left_semi"))
    chains = reachable(links, "course_id", "required_id")
    back = chains.select(F.col("required_id").alias("course_id"), F.col("course_id").alias("required_id"), F.lit(True).alias("_back"))
    return chains.join(back, ["course_id", "required_id"], "left").select(
        "course_id", "required_id", "steps", F.col("_back").isNotNull().alias("circular"))


def course_demand(courses: DataFrame, students: DataFrame, degrees: DataFrame, degree_courses: DataFrame,
                  prerequisites: DataFrame, completions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per course, how many active students still need it for their degree, may take it now, or repeat it.

    Most students still need most courses of their degree, so those pairs are never
    listed.  Students are counted per degree and lowest credit total, which gives the
    demand if nobody had passed anything; the few passed courses are subtracted.  A student is
    ready unless the course requires more credits than their lowest total in any degree.
    """
    lowest = ledger.groupBy("student_id").agg(F.min("total_credits").alias("lowest"))
    active = (students.where("active").select("student_id", "degree_id")
              .join(degrees.select("degree_id"), "degree_id", "left_semi").join(lowest, "student_id", "left"))
    listed = (degree_courses.select("course_id", "degree_id").distinct()
              .join(course_requirements(prerequisites), "course_id", "left")
              .withColumn("required_credits", F.coalesce("required_credits", F.lit(0))))
    short = F.coalesce(F.col("lowest") < F.col("required_credits"), F.lit(False))

    totals = active.groupBy("degree_id", "lowest").agg(F.count("*").alias("n"))
    per_requirement = (listed.select("degree_id", "required_credits").distinct().join(totals, "degree_id")
                       .groupBy("degree_id", "required_credits")
                       .agg(F.sum("n").alias("needed"), F.sum(F.when(short, 0).otherwise(F.col("n"))).alias("ready")))
    at_first = listed.join(per_requirement, ["degree_id", "required_credits"]).select(
        "course_id", "needed", "ready", F.lit(0).alias("repeating"))

    taken = completions.select("course_id", "student_id", "passed").join(active, "student_id").join(listed, ["course_id", "degree_id"])
    since = taken.select("course_id", F.when(F.col("passed"), -1).otherwise(0).alias("needed"),
                         F.when(F.col("passed") & ~short, -1).otherwise(0).alias("ready"),
                         F.when(F.col("passed"), 0).otherwise(1).alias("repeating"))
    counts = ["needed", "ready", "repeating"]
    demand = at_first.unionByName(since).groupBy("course_id").agg(*[F.sum(c).alias(c) for c in counts])
    return courses.select("course_id").join(demand, "course_id", "left").select(
        "course_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def exam_conflicts(enrollments: DataFrame) -> DataFrame:
    """Per term and pair of courses, the number of students who take both.

    Each student's courses of a term are sorted once and paired in place; the pairs are counted
    before they are shuffled, so a popular pair costs one row per task.
    """
    lists = enrollments.groupBy("term", "student_id").agg(F.sort_array(F.collect_set("course_id")).alias("taken"))
    pairs = F.flatten(F.transform("taken", lambda a, i: F.transform(
        F.slice("taken", i + 2, F.size("taken")), lambda b: F.struct(a.alias("course_a"), b.alias("course_b")))))
    return (lists.where(F.size("taken") > 1).select("term", F.explode(pairs).alias("_pair")).select("term", "_pair.*")
            .groupBy("term", "course_a", "course_b").agg(F.count("*").alias("students")))


def term_number(term: str) -> Column:
    """Terms since 10S1, two per year, of a normalized term code."""
    return (F.substring(term, 1, 2).cast("int") - 10) * 2 + F.substring(term, 4, 1).cast("int") - 1


def cohort_retention(enrollments: DataFrame) -> DataFrame:
    """Per entry term and terms since then, how many students of the cohort are enrolled.

    A student's terms become the bits of one number, so each student is shuffled
    once, and equal patterns are counted together.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), term_number("term"))
    patterns = (enrollments.groupBy("student_id").agg(F.bit_or(bit).alias("terms"))
                .groupBy("terms").agg(F.count("*").alias("n")))
    present = F.filter(F.sequence(F.lit(0), F.lit(39)), lambda i: F.call_function("getbit", F.col("terms"), i) == 1)
    later = patterns.select("n", present.alias("present")).select("n", F.col("present")[0].alias("entry"), F.explode("present").alias("at"))
    counts = later.groupBy("entry", (F.col("at") - F.col("entry")).alias("elapsed")).agg(F.sum("n").alias("students"))
    cohort = F.first("students").over(Window.partitionBy("entry").orderBy("elapsed"))  # at most 40 rows
    code = F.format_string("%02dS%d", (F.col("entry") / 2).cast("int") + 10, F.col("entry") % 2 + 1)
    return counts.withColumn("cohort", cohort).select(
        code.alias("entry_term"), "elapsed", "cohort", "students", (F.col("students") / F.col("cohort")).alias("retention"))


def late_share(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term and channel, the requests and the share of them that came after the term's last deadline.

    A term without a deadline keeps its requests; ``late`` and ``late_share`` are NULL.
    """
    deadlines = terms.groupBy(normalize_term("term").alias("term")).agg(F.max("enroll_until").alias("deadline"))
    valid = requests.where(valid_term("term")).dropDuplicates(["enrollment_id"]).select(
        normalize_term("term").alias("term"), "channel", "submitted_at")
    late = F.when(F.max("deadline").isNotNull(), F.count_if(F.col("submitted_at") > F.col("deadline")))
    return (valid.join(deadlines, "term", "left").groupBy("term", "channel")
            .agg(F.count("*").alias("requests"), late.alias("late"))
            .withColumn("late_share", F.col("late") / F.col("requests")))
