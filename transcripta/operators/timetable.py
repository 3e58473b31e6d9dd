"""Exam timetables: slots for courses such that no student has two exams at once."""

from __future__ import annotations

from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.operators.ordering import dense_number
from transcripta.operators.planning import exam_conflicts
from transcripta.session import checkpoint_root, scratch_path

#: Courses of a term that are placed at once, in one task per term.
BLOCK = 1000


def exam_timetable(enrollments: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per term and course, its exam ``slot`` (from 1) and how many ``students`` take it.

    Courses with the most conflicts come first (ties: the lower id) and each takes the lowest slot
    that no conflicting course before it has.  So no course could simply move to a lower
    slot, and a term never needs more slots than its k busiest courses with k - 1
    conflicts each.

    The courses are placed block by block, all terms side by side.  Spark gathers which slots earlier
    blocks have taken from each course of the block, so a task only holds the conflicts within one
    block, however many courses a term has.  An empty table gives an empty timetable.
    """
    spark = enrollments.sparkSession
    checkpoint_root(spark)
    taken = enrollments.select("term", "course_id", "student_id").distinct().checkpoint()
    pairs = exam_conflicts(taken).select("term", "course_a", "course_b").checkpoint()
    conflicts = (pairs.select("term", F.explode(F.array("course_a", "course_b")).alias("course_id"))
                 .groupBy("term", "course_id").agg(F.count("*").alias("_conflicts")))
    courses = (taken.groupBy("term", "course_id").agg(F.count("*").alias("students"))
               .join(conflicts, ["term", "course_id"], "left").withColumn("_ease", -F.coalesce("_conflicts", F.lit(0))))
    numbered = dense_number(courses, ["term", "_ease", "course_id"], "_number")
    firsts = numbered.groupBy("term").agg(F.min("_number").alias("_first"))
    ranked = numbered.join(firsts, "term").select(
        "term", "course_id", "students", (F.col("_number") - F.col("_first")).alias("rank")).checkpoint()

    # Each conflict belongs to the later of its courses, and is read only with that course's block.
    ranks = lambda name: ranked.select("term", F.col("course_id").alias(f"course_{name}"), F.col("rank").alias(f"rank_{name}"))
    links = scratch_path(spark, "exam_timetable")
    later = F.greatest("rank_a", "rank_b")
    (pairs.join(ranks("a"), ["term", "course_a"]).join(ranks("b"), ["term", "course_b"])
     .select("term", later.alias("rank"), F.least("rank_a", "rank_b").alias("before"), F.floor(later / block).alias("block"))
     .repartition("block", "term").write.partitionBy("block").parquet(links))
    stored = spark.read.schema("term string, rank bigint, before bigint, block bigint").parquet(links)

    blocks = (ranked.agg(F.max("rank")).first()[0] or 0) // block + 1
    placed: list[DataFrame] = []
    for number in range(blocks):
        known = reduce(DataFrame.unionByName, placed) if placed else ranked.limit(0).withColumn("slot", F.lit(0))
        met = (stored.where(F.col("block") == number)
               .join(known.select("term", F.col("rank").alias("before"), "slot"), ["term", "before"], "left")
               .groupBy("term", "rank").agg(F.collect_set("slot").alias("taken"),
                                            F.collect_list(F.when(F.col("slot").isNull(), F.col("before"))).alias("awaited")))
        open_courses = ranked.where(F.floor(F.col("rank") / block) == number).join(met, ["term", "rank"], "left")
        placed.append(open_courses.groupBy("term").applyInPandas(
            _first_free_slots, "term string, course_id bigint, students bigint, rank bigint, slot int").checkpoint())
    return reduce(DataFrame.unionByName, placed).select("term", "course_id", "slot", "students")


def _first_free_slots(courses: pd.DataFrame) -> pd.DataFrame:
    """Place one block of a term's courses in the order of their ranks."""
    courses = courses.sort_values("rank")
    slots: dict[int, int] = {}
    for rank, taken, awaited in zip(courses["rank"], courses["taken"], courses["awaited"]):
        used = set() if taken is None else {*taken, *(slots[other] for other in awaited)}
        slots[rank] = next(slot for slot in count(1) if slot not in used)
    return courses.assign(slot=list(slots.values()))[["term", "course_id", "students", "rank", "slot"]]
