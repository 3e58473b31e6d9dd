"""Declared schemas of the raw tables the jobs read.

Schemas are fixed and checked on read; nothing is inferred.  Timestamps are
zone-less (``timestamp_ntz``): they hold local wall-clock time as exported.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, LongType, ShortType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LANGUAGE = StructType([StructField("language", StringType()), StructField("level", StringType())])

RAW_SCHEMAS: dict[str, StructType] = {
    "degrees": _schema(("degree_id", LongType()), ("degree_name", StringType())),
    "courses": _schema(
        ("course_id", LongType()), ("course_name", StringType()), ("credits", ShortType()),
        ("course_code", LongType()), ("exam_code", LongType()), ("degree_id", LongType())),
    "degree_courses": _schema(("course_id", LongType()), ("degree_id", LongType())),
    "prerequisites": _schema(
        ("prerequisite_id", LongType()), ("required_course_id", LongType()),
        ("course_id", LongType()), ("required_credits", ShortType())),
    "students": _schema(
        ("student_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("email", StringType()), ("phone", StringType()), ("age", ShortType()),
        ("active", BooleanType()), ("degree_id", LongType()),
        ("languages", ArrayType(LANGUAGE)), ("twitter", StringType()),
        ("instagram", StringType()), ("updated_at", TimestampNTZType())),
    "enrollments": _schema(
        ("enrollment_id", LongType()), ("student_id", LongType()), ("course_id", LongType()),
        ("term", StringType()), ("submitted_at", TimestampNTZType()), ("channel", StringType())),
    "activities": _schema(
        ("activity_id", LongType()), ("activity_name", StringType()), ("description", StringType()),
        ("score", DecimalType(4, 2)), ("started_at", TimestampNTZType()),
        ("ended_at", TimestampNTZType()), ("enrollment_id", LongType()), ("grade_id", LongType()),
        ("recorded_at", TimestampNTZType())),
    "json_events": _schema(
        ("event_id", LongType()), ("payload", StringType()), ("recorded_at", TimestampNTZType())),
    "student_changes": _schema(
        ("seq", LongType()), ("student_id", LongType()), ("op", StringType()),
        ("change_time", TimestampNTZType()), ("first_name", StringType()),
        ("last_name", StringType()), ("email", StringType()), ("age", ShortType()),
        ("active", BooleanType()), ("degree_id", LongType())),
    "security_log": _schema(
        ("event_id", LongType()), ("event_time", TimestampNTZType()), ("principal", StringType()),
        ("action_group", StringType()), ("action", StringType()), ("permission", StringType()),
        ("scope", StringType()), ("target_id", LongType()), ("role", StringType()),
        ("succeeded", BooleanType()), ("client_host", StringType())),
    "db_objects": _schema(
        ("object_id", LongType()), ("schema_id", LongType()), ("schema_name", StringType()),
        ("object_name", StringType()), ("object_type", StringType()),
        ("referenced_ids", ArrayType(LongType()))),
    "terms": _schema(
        ("term_id", LongType()), ("term", StringType()), ("starts_at", TimestampNTZType()),
        ("enroll_until", TimestampNTZType())),
}

# Open end of a validity period (the largest microsecond timestamp of year 9999).
OPEN_END = "9999-12-31 23:59:59.999999"
