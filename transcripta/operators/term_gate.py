"""The sequential part of the term replay, one partition at a time.

Admission in a term depends on the credits a student earned in earlier terms,
and those depend on earlier admissions, so the terms of one student must be
walked in order.  Students are independent, though: the rows arrive hashed on
``student_id`` and sorted by (student, term), and one pass over them gates
every student of the partition.

The gate asks for a student's lowest total over all degrees credited so far.
An introductory course may count toward every degree, so the totals are not
kept for each of them.  Degrees that have the same common courses form a
block; as long as a student passed nothing else that a degree of the block
lists, its total is that of the block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.operators.academic import common_courses

GATE_INPUT = ["enrollment_id", "student_id", "course_id", "term", "total", "required_credits",
              "credits", "listings"]
DECISION_SCHEMA = ("enrollment_id bigint, student_id bigint, course_id bigint, term string, "
                   "total smallint, reason string")


def course_listings(routes: DataFrame) -> DataFrame:
    """Per listed course its credits and ``listings``: what its credits count toward.

    A listing of a common course is a whole block of ``size`` degrees, without ``degree_id``.
    Any other listing is one degree, with the block it belongs to, if any.
    """
    common = common_courses(routes)
    shared = (routes.join(common, "course_id", "left_semi").groupBy("degree_id")
              .agg(F.sort_array(F.collect_set("course_id")).alias("_shared")))
    blocks = shared.groupBy("_shared").agg(F.min("degree_id").alias("block"), F.count(F.lit(1)).alias("size"))
    whole = blocks.select(F.explode("_shared").alias("course_id"), F.lit(None).cast("bigint").alias("degree_id"), "block", "size")
    single = (routes.join(common, "course_id", "left_anti")
              .join(shared.join(blocks, "_shared").select("degree_id", "block"), "degree_id", "left")
              .select("course_id", "degree_id", "block", F.lit(1).cast("bigint").alias("size")))
    listings = (whole.unionByName(single).groupBy("course_id")
                .agg(F.collect_set(F.struct("degree_id", "block", "size")).alias("listings")))
    credits = routes.groupBy("course_id").agg(F.max("credits").alias("credits"))
    return credits.join(listings, "course_id")


class StudentLedger:
    """Credits of one student in all degrees."""

    def __init__(self) -> None:
        self.passed: set[int] = set()
        self.degrees: dict[int, list] = {}  # degree: its block, credits from courses that are not common
        self.blocks: dict[int, list] = {}  # block: number of its degrees, credits from common courses

    def add(self, course: int, credits: int, listings: list[dict]) -> None:
        """Credit a passed course to whatever lists it, once."""
        if course in self.passed:
            return
        self.passed.add(course)
        for listing in listings:
            if listing["degree_id"] is None:
                self.blocks.setdefault(listing["block"], [listing["size"], 0])[1] += credits
            else:
                self.degrees.setdefault(listing["degree_id"], [listing["block"], 0])[1] += credits

    def lowest(self) -> int | None:
        """Lowest total over the degrees credited so far; None if there are none."""
        totals, others = [], {block: size for block, (size, _) in self.blocks.items()}
        for block, own in self.degrees.values():
            if block in self.blocks:
                own += self.blocks[block][1]
                others[block] -= 1
            totals.append(own)
        totals += [self.blocks[block][1] for block, left in others.items() if left]
        return min(totals, default=None)


def gate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Admission decisions for a partition sorted by (student, term), one per request.

    Before a term, a student's gate value is the lowest total over the degrees credited so far
    (no degree yet: everything is admitted).  A student may go on in the next batch.
    """
    student = term = lowest = None
    ledger, gained = StudentLedger(), []
    for batch in batches:
        reasons = []
        columns = [batch.column(c).to_pylist() for c in
                   ("student_id", "term", "course_id", "required_credits", "credits", "listings")]
        for row_student, row_term, course, required, credits, listings in zip(*columns):
            if row_student != student:
                student, term, lowest, ledger, gained = row_student, row_term, None, StudentLedger(), []
            elif row_term != term:
                term = row_term
                if gained:
                    for earned in gained:
                        ledger.add(*earned)
                    lowest, gained = ledger.lowest(), []
            if required is not None and lowest is not None and required > lowest:
                reasons.append("credits")
                continue
            reasons.append(None)
            if listings:
                gained.append((course, credits, listings))
        kept = [batch.column(c) for c in ("enrollment_id", "student_id", "course_id", "term", "total")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(reasons, pa.string())],
                                         ["enrollment_id", "student_id", "course_id", "term", "total", "reason"])


# Ship this module with the mapInArrow step, so executors need not have the
# package installed for the replay to run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
