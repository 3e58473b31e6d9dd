"""The academic and audit jobs fed by Structured Streaming.

Where Spark's own state store expresses the job (de-duplication, running
counts, filters) the stream uses it and the checkpoint makes a restart resume
without double counting.  Where a decision can change when a later row
arrives (a lower request id, an older change), ``foreachBatch`` keeps the
state as a table in buckets by key: each micro-batch rewrites the buckets it
touches under its own version, so a replayed batch rewrites rather than repeats.
All state and checkpoints live under ``state_root``, which must be a shared
folder on a cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.functions.json import json_fields
from transcripta.functions.text import normalize_term, valid_term
from transcripta.operators import academic as ac
from transcripta.operators import governance as gv
from transcripta.operators import history as hi
from transcripta.sources.tables import Tables
from transcripta.streaming.sources import BatchLog, KeyedState, read_stream, run_available

COUNTS_SCHEMA = "course_id bigint, enrollments bigint"
DECISION_SCHEMA = ("enrollment_id bigint, student_id bigint, course_id bigint, term string, "
                   "status string, reason string")
ENROLLED_SCHEMA = "student_id bigint, course_id bigint, term string, enrollment_id bigint"
CHANGE_SCHEMA = ("seq bigint, student_id bigint, op string, change_time timestamp_ntz, first_name string, "
                 "last_name string, email string, age smallint, active boolean, degree_id bigint")
HISTORY_SCHEMA = ("student_id bigint, seq bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                  "first_name string, last_name string, email string, age smallint, active boolean, "
                  "degree_id bigint")
SCORE_SCHEMA = ("activity_id bigint, grade_id bigint, enrollment_id bigint, score decimal(4,2), "
                "recorded_at timestamp_ntz, stored_sum decimal(14,2), status string")
SUMS_SCHEMA = "grade_id bigint, score_sum decimal(14,2)"
DATED_SCORE_SCHEMA = ("student_id bigint, course_id bigint, grade_id bigint, activity_id bigint, score decimal(4,2), "
                      "recorded_at timestamp_ntz")
DATED_LEDGER_SCHEMA = "student_id bigint, degree_id bigint, course_id bigint, passed_at timestamp_ntz, total_credits bigint"
EVENT_SCHEMA = "event_id bigint, payload string, recorded_at timestamp_ntz, is_json boolean, " \
               "event_type string, event_source string"


def _start(df_writer, state_root: str, name: str, available_now: bool = True):
    writer = df_writer.option("checkpointLocation", os.path.join(state_root, "_checkpoints", name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def course_counts(spark: SparkSession, root: str, state_root: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Keep per-course counts of clean enrollments current as requests stream in.

    The stream de-duplicates (student, course, normalized term) in the state
    store and counts per course; each micro-batch merges the updated courses
    into the stored counts.  A repeated request or a resubmission under
    a higher id adds nothing, whatever batch it arrives in.
    """
    t = Tables(spark, root)
    requests = read_stream(spark, root, "enrollments", max_files_per_trigger)
    counts = (ac.valid_requests(requests, t.students, t.courses)
              .dropDuplicates(ac.ENROLLMENT_KEY)
              .groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollments")))
    table = KeyedState(spark, os.path.join(state_root, "course_counts"), COUNTS_SCHEMA, ["course_id"])

    def merge(updated: DataFrame, batch_id: int) -> None:
        updated = updated.persist()
        touched = table.touched(batch_id, updated)
        others = table.before(batch_id, touched).join(updated.select("course_id"), "course_id", "left_anti")
        table.write(others.unionByName(updated), batch_id, touched)
        updated.unpersist()

    query = _start(counts.writeStream.outputMode("update").foreachBatch(merge), state_root,
                   "course_counts", available_now)
    return query, table


def enrollment_admission(spark: SparkSession, root: str, state_root: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Validate requests as they stream in; accept the lowest id per key, quarantine the rest.

    The enrollments table, in buckets by student, holds the accepted id per
    (student, course, normalized term).  When a lower id for a key arrives
    later, it replaces the earlier one, which is appended to the quarantine as
    a duplicate, so the table equals the batch result whatever the arrival
    order.  Also returns the logs of accepted and rejected requests.
    """
    t = Tables(spark, root)
    known_s = t.students.select("student_id", F.lit(True).alias("_ks")).dropDuplicates(["student_id"])
    known_c = t.courses.select("course_id", F.lit(True).alias("_kc")).dropDuplicates(["course_id"])
    enrolled = KeyedState(spark, os.path.join(state_root, "enrollments"), ENROLLED_SCHEMA, ["student_id"])
    accepted_log = BatchLog(spark, os.path.join(state_root, "accepted"), DECISION_SCHEMA)
    quarantine_log = BatchLog(spark, os.path.join(state_root, "quarantine"), DECISION_SCHEMA)
    key = ["student_id", "course_id", "term"]

    def admit(batch: DataFrame, batch_id: int) -> None:
        rows = (batch
                .withColumn("_ok", F.coalesce(valid_term("term"), F.lit(False)))
                .withColumn("term", F.when(F.col("_ok"), normalize_term("term")).otherwise(F.col("term")))
                .join(known_s, "student_id", "left").join(known_c, "course_id", "left"))
        reason = (F.when(~F.col("_ok"), "term").when(F.col("_ks").isNull(), "student")
                  .when(F.col("_kc").isNull(), "course"))
        rows = rows.withColumn("reason", reason).persist()
        valid = rows.filter(F.col("reason").isNull())
        touched = enrolled.touched(batch_id, valid)
        prior = enrolled.before(batch_id, touched)
        lowest = valid.groupBy(*key).agg(F.min("enrollment_id").alias("_new"))
        # Read by all three writes below; persisted (memory, then disk) so the
        # full join with the stored rows runs once per micro-batch.
        merged = (prior.withColumnRenamed("enrollment_id", "_old").join(lowest, key, "full")
                  .withColumn("enrollment_id", F.least("_old", "_new"))).persist()
        decided = (valid.join(merged.select(*key, F.col("enrollment_id").alias("_best")), key)
                   .withColumn("reason", F.when(F.col("enrollment_id") != F.col("_best"), "duplicate")))
        superseded = (merged.filter(F.col("_old").isNotNull() & (F.col("_new") < F.col("_old")))
                      .select(F.col("_old").alias("enrollment_id"), *key, F.lit("duplicate").alias("reason")))
        accepted = decided.filter(F.col("reason").isNull())
        rejected = (rows.filter(F.col("reason").isNotNull()).select("enrollment_id", *key, "reason")
                    .unionByName(decided.filter(F.col("reason").isNotNull()).select("enrollment_id", *key, "reason"))
                    .unionByName(superseded))
        accepted_log.write(accepted.withColumn("status", F.lit("accepted")), batch_id)
        quarantine_log.write(rejected.withColumn("status", F.lit("rejected")), batch_id)
        enrolled.write(merged.select(*key, "enrollment_id"), batch_id, touched)
        merged.unpersist()
        rows.unpersist()

    # Each request id is decided once: ids seen in any earlier micro-batch are
    # dropped by the state store before the batch reaches ``admit``.
    requests = read_stream(spark, root, "enrollments", max_files_per_trigger).dropDuplicates(["enrollment_id"])
    query = _start(requests.writeStream.foreachBatch(admit), state_root, "enrollment_admission", available_now)
    return query, enrolled, accepted_log, quarantine_log


def admission_status(accepted_log: BatchLog, quarantine_log: BatchLog) -> DataFrame:
    """Current decision per request: the latest batch's entry wins."""
    both = accepted_log.upto().unionByName(quarantine_log.upto())
    latest = both.groupBy("enrollment_id").agg(
        F.max_by(F.struct("status", "reason"), "batch_id").alias("_d"))
    return latest.select("enrollment_id", "_d.status", "_d.reason")


def student_history(spark: SparkSession, root: str, state_root: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Maintain row versions from the change feed read as a stream.

    Each micro-batch adds its changes to the stored ones of the same buckets of
    students and rebuilds the versions of just these; a late change is
    therefore placed by its change time, not its arrival.
    """
    changes = KeyedState(spark, os.path.join(state_root, "student_changes"), CHANGE_SCHEMA, ["student_id"])
    history = KeyedState(spark, os.path.join(state_root, "student_history"), HISTORY_SCHEMA, ["student_id"])

    def apply(fresh: DataFrame, batch_id: int) -> None:
        fresh = fresh.persist()
        touched = changes.touched(batch_id, fresh)
        changes.write(changes.before(batch_id, touched).unionByName(fresh.select(*changes.schema.names)), batch_id, touched)
        history.write(hi.version_rows(changes.written_by(batch_id), ["student_id"], hi.STUDENT_VALUES), batch_id, touched)
        fresh.unpersist()

    # Each change is stored once: the state store drops sequence numbers of earlier batches.
    feed = read_stream(spark, root, "student_changes", max_files_per_trigger).dropDuplicates(["seq"])
    query = _start(feed.writeStream.foreachBatch(apply), state_root, "student_history", available_now)
    return query, history


def activity_scores(spark: SparkSession, root: str, state_root: str, cap: int = ac.GRADE_CAP,
                    max_files_per_trigger: int | None = None, available_now: bool = True, since=None):
    """Admit streamed scores against the score sum already stored for their grade.

    A scored row is rejected when the stored exact sum of its grade plus its
    own score exceeds ``cap``; other rows of the same micro-batch are not
    added.  Admitted scores update the stored sums for later batches.  With
    ``since``, scores of the activities table recorded before that time count
    as stored, and only later ones are streamed.
    """
    stored = None if since is None else (
        ac.distinct_scored(Tables(spark, root).activities.filter(F.col("recorded_at") < F.lit(since)))
        .groupBy("grade_id").agg(F.sum("score").cast("decimal(14,2)").alias("score_sum")))
    decisions = BatchLog(spark, os.path.join(state_root, "activity_decisions"), SCORE_SCHEMA)
    sums = KeyedState(spark, os.path.join(state_root, "grade_sums"), SUMS_SCHEMA, ["grade_id"], start=stored)

    def admit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = sums.touched(batch_id, batch)
        prior = sums.before(batch_id, touched)
        checked = (batch.join(prior, "grade_id", "left")
                   .withColumn("stored_sum", F.coalesce("score_sum", F.lit(0)).cast("decimal(14,2)"))
                   .withColumn("status", F.when(F.col("score").isNotNull()
                                                & (F.col("stored_sum") + F.col("score") > F.lit(cap)),
                                                "rejected").otherwise("accepted")))
        decisions.write(checked, batch_id)
        added = (checked.filter((F.col("status") == "accepted") & F.col("score").isNotNull())
                 .groupBy("grade_id").agg(F.sum("score").alias("_add")))
        total = (prior.join(added, "grade_id", "full")
                 .select("grade_id", (F.coalesce("score_sum", F.lit(0)) + F.coalesce("_add", F.lit(0)))
                         .cast("decimal(14,2)").alias("score_sum")))
        sums.write(total, batch_id, touched)
        batch.unpersist()

    # Each activity is decided once: the state store drops ids of earlier batches.
    scores = read_stream(spark, root, "activities", max_files_per_trigger)
    if since is not None:
        scores = scores.filter(F.col("recorded_at") >= F.lit(since))
    scores = scores.dropDuplicates(["activity_id"])
    query = _start(scores.writeStream.foreachBatch(admit), state_root, "activity_scores", available_now)
    return query, decisions


def credit_ledger(spark: SparkSession, root: str, state_root: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Credit a course to all degrees that list it as soon as streamed scores bring a grade to the pass mark.

    Scores are kept in buckets by student.  A micro-batch adds its own and works out the
    passes and credits of the touched buckets anew, so a score that arrives late still
    counts at its own time, and a replayed batch credits nothing twice.
    """
    t = Tables(spark, root)
    routes = ac.credit_routes(t.courses, t.degree_courses, t.degrees)
    grades = ac.clean_enrollments(t.enrollments, t.students, t.courses).select(
        F.col("enrollment_id").alias("grade_id"), "student_id", "course_id")
    scores = KeyedState(spark, os.path.join(state_root, "scores"), DATED_SCORE_SCHEMA, ["student_id"])
    ledger = KeyedState(spark, os.path.join(state_root, "credit_ledger"), DATED_LEDGER_SCHEMA, ["student_id"])

    def credit(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(grades, "grade_id").select(*scores.schema.names).persist()
        touched = scores.touched(batch_id, fresh)
        scores.write(scores.before(batch_id, touched).unionByName(fresh), batch_id, touched)
        passes = ac.passed_courses(scores.written_by(batch_id))
        ledger.write(ac.dated_credits(passes, routes), batch_id, touched)
        fresh.unpersist()

    feed = read_stream(spark, root, "activities", max_files_per_trigger).filter("score is not null").dropDuplicates(["activity_id"])
    return _start(feed.writeStream.foreachBatch(credit), state_root, "credit_ledger", available_now), ledger


def security_audit(spark: SparkSession, root: str, state_root: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Append permission changes and failed logins to the audit table as the log streams in.

    De-duplication by event id lives in the state store and the Parquet file
    sink commits each batch exactly once, so a restart adds no duplicate.
    """
    log = read_stream(spark, root, "security_log", max_files_per_trigger)
    audit = (log.filter(F.col("action_group").isin(gv.AUDITED_GROUPS))
             .dropDuplicates(["event_id"])
             .select("event_id", "event_time", "principal", "action_group",
                     F.upper("action").alias("action"), "target_id"))
    path = os.path.join(state_root, "audit")
    query = _start(audit.writeStream.format("parquet").option("path", path).outputMode("append"),
                   state_root, "security_audit", available_now)
    return query, path


def json_validation(spark: SparkSession, root: str, state_root: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Validate payloads as events stream in; valid events and quarantine are written per batch."""
    valid_log = BatchLog(spark, os.path.join(state_root, "events"), EVENT_SCHEMA)
    quarantine_log = BatchLog(spark, os.path.join(state_root, "events_quarantine"), EVENT_SCHEMA)
    events = read_stream(spark, root, "json_events", max_files_per_trigger)
    checked = events.withColumn("_j", json_fields("payload")).select(
        "event_id", "payload", "recorded_at", "_j.is_json", "_j.event_type", "_j.event_source")

    def split(batch: DataFrame, batch_id: int) -> None:
        good = F.coalesce(F.col("is_json"), F.lit(False))
        valid_log.write(batch.filter(good), batch_id)
        quarantine_log.write(batch.filter(~good), batch_id)

    query = _start(checked.writeStream.foreachBatch(split), state_root, "json_validation", available_now)
    return query, valid_log, quarantine_log
