"""The academic flow as batch operators over whole sets of rows.

enroll: clean the requests, gate them on earned credits, open a grade of 0
per enrollment and one unpassed completion per (course, student).
close:  sum individually truncated activity scores into grades (capped at
100), mark (course, student) passed when any grade reaches 61, and add the
course's credits to every degree that lists it.

All operators take and return DataFrames; ``now`` is always passed in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transcripta.functions.numeric import clamp_max, truncate_to_int
from transcripta.functions.text import fold_text, normalize_term, valid_term
from transcripta.operators.ordering import as_of_join, dense_number

GRADE_CAP = 100
PASS_MARK = 61
FEW_DEGREES = 16
ENROLLMENT_KEY = ["student_id", "course_id", "term"]


def _ts(now) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")


def valid_requests(requests: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Requests with a valid term, a known student and a known, non-NULL course.

    The term comes back normalized.  Both existence tests are semi joins, so
    Spark broadcasts the catalogue side when its size estimate is small and
    falls back to a shuffled join otherwise.  Students are tested last: the rows
    then lie by student, of whom none has many, and not by course, where the
    requests for a popular one would meet in the task that groups them.
    """
    return (requests
            .filter(valid_term("term") & F.col("course_id").isNotNull() & F.col("student_id").isNotNull())
            .withColumn("term", normalize_term("term"))
            .join(courses.select("course_id"), "course_id", "left_semi")
            .join(students.select("student_id"), "student_id", "left_semi"))


def first_per_key(valid: DataFrame, keys: list[str] = ENROLLMENT_KEY,
                  carry: tuple[str, ...] = ("submitted_at",)) -> DataFrame:
    """Keep the lowest ``enrollment_id`` per key (order-independent).

    A hash aggregate with partial aggregation (``min`` and ``min_by`` keep
    fixed-width buffers): repeated deliveries collapse on the map side and no
    key is sorted as a whole.
    """
    return (valid.groupBy(*keys)
            .agg(F.min("enrollment_id").alias("enrollment_id"),
                 *[F.min_by(c, "enrollment_id").alias(c) for c in carry])
            .select("enrollment_id", *keys, *carry))


def clean_enrollments(requests: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """One enrollment per (student, course, normalized term): the lowest request id."""
    kept = first_per_key(valid_requests(requests, students, courses))
    return kept.select("enrollment_id", "student_id", "course_id", "term", "submitted_at")


def open_grades(enrollments: DataFrame) -> DataFrame:
    """A grade of 0 per enrollment, retakes included; the grade id is the enrollment id."""
    return enrollments.select(
        F.col("enrollment_id").alias("grade_id"), "enrollment_id",
        F.lit(0).cast("smallint").alias("total"))


def open_completions(enrollments: DataFrame, now, existing: DataFrame | None = None) -> DataFrame:
    """One unpassed completion per new (course, student), numbered after the existing ids.

    A student who takes one course in several terms gets one row, and pairs
    already present in ``existing`` get none.
    """
    pairs = enrollments.select("course_id", "student_id").distinct()
    start: Column | int = 1
    if existing is not None:
        pairs = pairs.join(existing.select("course_id", "student_id"), ["course_id", "student_id"], "left_anti")
        start = F.coalesce(existing.agg(F.max("completion_id")).scalar(), F.lit(0)) + 1
    numbered = dense_number(pairs, ["course_id", "student_id"], "completion_id", start)
    return numbered.select(
        "completion_id", "course_id", "student_id", F.lit(False).alias("passed"),
        _ts(now).alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("passed_at"))


def distinct_scored(activities: DataFrame) -> DataFrame:
    """Scored activities, each ``activity_id`` once, clustered by ``grade_id``.

    Copies of an activity are identical rows and so share the grade; hashing on
    the grade first lets the de-duplication and the per-grade sums that follow
    run on one shuffle.
    """
    return (activities.filter(F.col("score").isNotNull())
            .select("activity_id", "grade_id", "score")
            .repartition("grade_id")
            .dropDuplicates(["grade_id", "activity_id"]))


def score_sums(activities: DataFrame) -> DataFrame:
    """Per grade: exact score sum, sum of truncated scores, and scored count."""
    return (distinct_scored(activities).groupBy("grade_id").agg(
        F.sum("score").alias("score_sum"),
        F.sum(truncate_to_int("score")).cast("bigint").alias("raw_sum"),
        F.count(F.lit(1)).alias("scored")))


def close_grades(enrollments: DataFrame, activities: DataFrame,
                 grades: DataFrame | None = None, cap: int = GRADE_CAP, carry: tuple[str, ...] = ()) -> DataFrame:
    """Grade totals: sum of individually truncated scores, capped at ``cap``.

    30.50 + 30.50 gives 60.  A grade with no scored activity keeps its stored
    total (0 when ``grades`` is not given) and ``raw_sum`` NULL.  Activities
    whose grade matches no enrollment are dropped by the join.  Returns
    grade_id, enrollment_id, student_id, course_id, raw_sum, total, and the
    columns of ``enrollments`` named in ``carry``.
    """
    base = enrollments.select(F.col("enrollment_id").alias("grade_id"), "enrollment_id",
                              "student_id", "course_id", *carry)
    if grades is not None:
        base = base.join(grades.select("grade_id", F.col("total").alias("_old")), "grade_id", "left")
    else:
        base = base.withColumn("_old", F.lit(0))
    sums = score_sums(activities).select("grade_id", "raw_sum")
    return (base.join(sums, "grade_id", "left")
            .withColumn("total", F.when(F.col("raw_sum").isNull(), F.coalesce("_old", F.lit(0)))
                        .otherwise(clamp_max("raw_sum", cap)).cast("smallint"))
            .drop("_old"))


def close_term(enrollments: DataFrame, activities: DataFrame, now,
               completions: DataFrame | None = None, pass_mark: int = PASS_MARK,
               graded: DataFrame | None = None) -> DataFrame:
    """Completions after closing: passed when any enrollment's total reaches ``pass_mark``.

    A completion already passed in ``completions`` stays passed and keeps its
    date, so closing twice changes nothing; stored pairs without an enrollment
    stay as well.  Returns course_id, student_id,
    passed, passed_at, best_total.
    """
    graded = graded if graded is not None else close_grades(enrollments, activities)
    best = (graded.groupBy("course_id", "student_id")
            .agg(F.max("total").cast("int").alias("best_total")))
    reached = F.col("best_total") >= pass_mark
    if completions is None:
        return best.select("course_id", "student_id", reached.alias("passed"),
                           F.when(reached, _ts(now)).alias("passed_at"), "best_total")
    prior = completions.select("course_id", "student_id", F.col("passed").alias("_was"),
                               F.col("passed_at").alias("_at"))
    joined = best.join(prior, ["course_id", "student_id"], "full")
    was = F.coalesce(F.col("_was"), F.lit(False))
    reached = F.coalesce(reached, F.lit(False))
    return joined.select(
        "course_id", "student_id", (was | reached).alias("passed"),
        F.when(was, F.col("_at")).when(reached, _ts(now)).alias("passed_at"), "best_total")


def credit_routes(courses: DataFrame, degree_courses: DataFrame, degrees: DataFrame) -> DataFrame:
    """(course_id, degree_id, credits) for every distinct listing of a known degree.

    Catalogue-sized: the courses and their listings grow with the catalogue,
    not with the number of students.  NULL credits count as 0.
    """
    listings = (degree_courses.select("course_id", "degree_id").dropDuplicates()
                .join(degrees.select("degree_id"), "degree_id", "left_semi"))
    credits = courses.select("course_id", F.coalesce(F.col("credits").cast("bigint"), F.lit(0)).alias("credits"))
    return listings.join(credits, "course_id", "left").select(
        "course_id", "degree_id", F.coalesce("credits", F.lit(0)).alias("credits"))


def common_courses(routes: DataFrame) -> DataFrame:
    """Courses that more than ``FEW_DEGREES`` degrees list, such as an introductory course that all of them share."""
    return (routes.groupBy("course_id").agg(F.count_distinct("degree_id").alias("_degrees"))
            .where(F.col("_degrees") > FEW_DEGREES).select("course_id"))


def listed_passes(passes: DataFrame, routes: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(student_id, degree_id, credits) for each passed (course, student) pair and each degree that lists the course.

    A pass of a common course becomes a row for every degree.  Its students are
    therefore divided into groups, each of which meets a copy of the course's
    routes, and the number of partitions is fixed: the passes are small before
    the join, and adaptive execution would put them into a few tasks.

    With ``wanted``, only its (student_id, degree_id) pairs get rows.  A pass
    meets the student's wanted degrees before the routes and never becomes a
    row for every degree.
    """
    if wanted is not None:
        pairs = wanted.select("student_id", "degree_id").distinct()
        return (passes.select("course_id", "student_id").join(pairs, "student_id")
                .join(routes, ["course_id", "degree_id"]).select("student_id", "degree_id", "credits"))
    partitions = int(passes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = 4 * partitions  # several for each partition, so that chance evens them out
    common = common_courses(routes).withColumn("_common", F.lit(True))
    grouped = (passes.select("course_id", "student_id").join(common, "course_id", "left")
               .withColumn("_group", F.when(F.col("_common"), F.pmod(F.hash("student_id"), F.lit(groups))).otherwise(0))
               .repartition(partitions, "course_id", "_group"))
    last = F.when(F.col("_common"), groups - 1).otherwise(0)
    copies = (routes.join(common, "course_id", "left")
              .select("course_id", "degree_id", "credits", F.explode(F.sequence(F.lit(0), last)).alias("_group")))
    # Spark takes the copies for no larger than the routes and might broadcast them.
    return grouped.join(copies.hint("merge"), ["course_id", "_group"]).select("student_id", "degree_id", "credits")


def credits_for(passes: DataFrame, routes: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Sum credits of passed (course, student) pairs into (student, degree) totals, of the ``wanted`` pairs if given."""
    return (listed_passes(passes, routes, wanted)
            .groupBy("student_id", "degree_id")
            .agg(F.sum("credits").cast("bigint").alias("total_credits"),
                 F.count(F.lit(1)).alias("courses")))


def earned_credits(completions: DataFrame, courses: DataFrame, degree_courses: DataFrame,
                   degrees: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Ledger from an empty start: credits of passed courses per (student, degree).

    Every degree that lists a passed course receives its credits once; the
    student's own degree and the course's owning degree play no part.  The
    ledger can have students times degrees rows.  A caller that looks up known
    (student_id, degree_id) pairs passes them as ``wanted`` and gets their rows alone.
    """
    passes = completions.filter(F.col("passed"))
    return credits_for(passes, credit_routes(courses, degree_courses, degrees), wanted)


def newly_passed(before: DataFrame, after: DataFrame) -> DataFrame:
    """(course, student) pairs passed in ``after`` and not in ``before``."""
    keys = ["course_id", "student_id"]
    return (after.filter(F.col("passed")).select(*keys)
            .join(before.filter(F.col("passed")).select(*keys), keys, "left_anti"))


def accrue_credits(ledger: DataFrame, passes: DataFrame, courses: DataFrame,
                   degree_courses: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add credits of newly passed pairs to an existing ledger.

    New (student, degree) rows are created as needed and untouched rows keep
    their totals.  The delta is aggregated before it meets the ledger, so two
    first passes for one (student, degree) add up instead of colliding.
    """
    delta = credits_for(passes, credit_routes(courses, degree_courses, degrees))
    keys = ["student_id", "degree_id"]
    merged = (ledger.select(*keys, F.col("total_credits").alias("_old"))
              .join(delta.select(*keys, F.col("total_credits").alias("_add")), keys, "full"))
    return merged.select(*keys, (F.coalesce("_old", F.lit(0)) + F.coalesce("_add", F.lit(0)))
                         .cast("bigint").alias("total_credits"))


def course_requirements(prerequisites: DataFrame) -> DataFrame:
    """Highest non-NULL required credits per course."""
    return (prerequisites.filter(F.col("required_credits").isNotNull())
            .groupBy("course_id").agg(F.max("required_credits").alias("required_credits")))


def check_enrollment_credits(batch: DataFrame, prerequisites: DataFrame, ledger: DataFrame,
                             strict: bool = False, students: DataFrame | None = None) -> DataFrame:
    """Enrollments whose student lacks the course's required credits.

    Default: compare with the student's lowest total over all ledger rows; a
    student with no ledger row passes.  ``strict``: compare with the total in
    the student's own degree, a missing row counting as 0.
    """
    flagged = batch.select("enrollment_id", "student_id", "course_id").join(
        course_requirements(prerequisites), "course_id")
    if not strict:
        lowest = ledger.groupBy("student_id").agg(
            F.min("total_credits").cast("bigint").alias("lowest_credits"))
        return (flagged.join(lowest, "student_id")
                .filter(F.col("required_credits") > F.col("lowest_credits"))
                .select("enrollment_id", "student_id", "course_id", "required_credits", "lowest_credits"))
    if students is None:
        raise ValueError("strict credit check needs the students table")
    own = (students.select("student_id", "degree_id")
           .join(ledger.select("student_id", "degree_id", "total_credits"), ["student_id", "degree_id"])
           .select("student_id", F.col("total_credits").cast("bigint").alias("own_credits")))
    return (flagged.join(own, "student_id", "left")
            .withColumn("own_credits", F.coalesce("own_credits", F.lit(0).cast("bigint")))
            .filter(F.col("required_credits") > F.col("own_credits"))
            .select("enrollment_id", "student_id", "course_id", "required_credits", "own_credits"))


def check_activity_cap(stored: DataFrame, batch: DataFrame, cap: int = GRADE_CAP,
                       strict: bool = False) -> DataFrame:
    """Batch scores that would push their grade's stored exact sum above ``cap``.

    Exactly ``cap`` passes and NULL scores pass.  By default other rows of the
    same batch are not added; ``strict`` adds the batch's own sum per grade.
    Returns activity_id, grade_id, score, stored_sum.
    """
    stored_sums = (distinct_scored(stored).groupBy("grade_id")
                   .agg(F.sum("score").alias("stored_sum")))
    rows = distinct_scored(batch)
    if strict:
        batch_sums = rows.groupBy("grade_id").agg(F.sum("score").alias("_batch_sum"))
        rows = rows.join(batch_sums, "grade_id")
    rows = (rows.join(stored_sums, "grade_id", "left")
            .withColumn("stored_sum", F.coalesce("stored_sum", F.lit(0)).cast("decimal(14,2)")))
    added = F.col("_batch_sum") if strict else F.col("score")
    return (rows.filter(F.col("stored_sum") + added > F.lit(cap))
            .select("activity_id", "grade_id", "score", "stored_sum"))


def seed_prerequisites(prerequisites: DataFrame, courses: DataFrame) -> DataFrame:
    """One row (no required course, 0 credits) per course without a prerequisites row.

    Ids continue densely after the highest existing ``prerequisite_id`` in
    course order; rerunning after appending the rows yields nothing.
    """
    missing = (courses.select("course_id").dropDuplicates()
               .join(prerequisites.select("course_id"), "course_id", "left_anti"))
    start = F.coalesce(prerequisites.agg(F.max("prerequisite_id")).scalar(), F.lit(0)) + 1
    return dense_number(missing, ["course_id"], "prerequisite_id", start).select(
        "prerequisite_id", F.lit(None).cast("bigint").alias("required_course_id"), "course_id",
        F.lit(0).cast("smallint").alias("required_credits"))


def merge_people(students: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join students that share an e-mail into the record with the lowest id.

    Returns the remaining students and all requests under them, with the student who
    was named in the request as ``requested_as``.  E-mails compare ignoring case and trailing
    spaces; students without one stay on their own.
    """
    mail = F.when(F.trim("email") != "", fold_text("email"))
    people = (students.select("student_id", mail.alias("_mail")).where("_mail is not null")
              .groupBy("_mail").agg(F.min("student_id").alias("_stays")))
    moved = (students.select("student_id", mail.alias("_mail")).join(people, "_mail")
             .where("student_id != _stays").select("student_id", "_stays"))
    named = requests.join(moved, "student_id", "left").withColumn("requested_as", F.col("student_id"))
    return (students.join(moved, "student_id", "left_anti"),
            named.withColumn("student_id", F.coalesce("_stays", "student_id")).drop("_stays"))


def passed_courses(scores: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """When each student first passed each course, from its dated scores.

    ``scores`` has student_id, course_id, grade_id, activity_id, score and
    recorded_at.  A course is passed with the first score that brings the running total of
    one of its grades to ``pass_mark``; later scores never take that back.
    """
    in_order = Window.partitionBy("grade_id").orderBy("recorded_at", "activity_id")  # the few scores of one grade
    running = scores.withColumn("_total", F.sum(truncate_to_int("score")).over(in_order))
    return (running.where(F.col("_total") >= pass_mark).groupBy("student_id", "course_id")
            .agg(F.min("recorded_at").alias("passed_at")))


def dated_credits(passes: DataFrame, routes: DataFrame) -> DataFrame:
    """Each pass with every degree that lists the course, and the student's credits in it up to then."""
    so_far = Window.partitionBy("student_id", "degree_id").orderBy("passed_at")  # passes of the same instant count together
    return passes.join(routes, "course_id").select(
        "student_id", "degree_id", "course_id", "passed_at", F.sum("credits").over(so_far).cast("bigint").alias("total_credits"))


def enrollment_facts(enrollments: DataFrame, activities: DataFrame, student_changes: DataFrame) -> DataFrame:
    """Each enrollment with its attempt number, its grade and the student as recorded when the request came in.

    ``attempt`` counts the student's terms in the course so far.  ``version_seq``,
    ``degree_id`` and ``active`` come from the student's latest change up to
    ``submitted_at``; they are NULL if there was none yet or it was a deletion.
    """
    graded = close_grades(enrollments, activities, carry=("term", "submitted_at"))
    terms_so_far = Window.partitionBy("student_id", "course_id").orderBy("term")  # at most one row per term
    attempts = graded.withColumn("attempt", F.row_number().over(terms_so_far))
    known = as_of_join(attempts, student_changes, ["student_id"], ["submitted_at"], ["change_time", "seq"],
                       {"_op": "op", "version_seq": "seq", "degree_id": "degree_id", "active": "active"})
    there = F.lower("_op") == "upsert"
    return known.select("enrollment_id", "student_id", "course_id", "term", "attempt", "total",
                        *[F.when(there, F.col(c)).alias(c) for c in ("version_seq", "degree_id", "active")])
