"""All named queries: name to a function of (spark, root) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transcripta.plans import academic, changes, events, history, integrity, planning, replay, reports, streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "seed_prerequisites": academic.seed_prerequisites,
    "check_enrollment_credits": academic.check_enrollment_credits,
    "check_enrollment_credits_strict": academic.check_enrollment_credits_strict,
    "open_completions": academic.open_completions,
    "open_grades": academic.open_grades,
    "check_activity_cap": academic.check_activity_cap,
    "close_grades": academic.close_grades,
    "mark_passed": academic.mark_passed,
    "accrue_credits": academic.accrue_credits,
    "enrollments_per_course": academic.enrollments_per_course,
    "delete_students_cascade": changes.delete_students_cascade,
    "delete_by_key_rules": changes.delete_by_key_rules,
    "delete_degrees_set_null": changes.delete_degrees_set_null,
    "raise_course_credits_guarded": changes.raise_course_credits_guarded,
    "staged_credit_corrections": changes.staged_credit_corrections,
    "atomic_credit_raise": changes.atomic_credit_raise,
    "delete_enrollments_by_key": changes.delete_enrollments_by_key,
    "append_new_enrollments": academic.append_new_enrollments,
    "append_batch": changes.append_batch,
    "maintain_course_counts": academic.maintain_course_counts,
    "increment_student_age": changes.increment_student_age,
    "apply_defaults": changes.apply_defaults,
    "assign_student_ids": changes.assign_student_ids,
    "assign_course_codes": changes.assign_course_codes,
    "compute_full_name": changes.compute_full_name,
    "add_column_backfill": changes.add_column_backfill,
    "rename_column_with_check": changes.rename_column_with_check,
    "extract_contacts": changes.extract_contacts,
    "normalize_languages": changes.normalize_languages,
    "extract_socials": changes.extract_socials,
    "active_student_summary": reports.active_student_summary,
    "validate_json_payloads": events.validate_json_payloads,
    "extract_event_fields": events.extract_event_fields,
    "students_as_of": history.students_as_of,
    "check_not_null": integrity.check_not_null,
    "check_primary_keys": integrity.check_primary_keys,
    "check_unique_values": integrity.check_unique_values,
    "check_row_rules": integrity.check_row_rules,
    "check_foreign_keys": integrity.check_foreign_keys,
    "check_domains": integrity.check_domains,
    "validated_enrollment_insert": academic.validated_enrollment_insert,
    "blocked_parent_deletes": integrity.blocked_parent_deletes,
    "tighten_degree_required": integrity.tighten_degree_required,
    "quarantine_activities": integrity.quarantine_activities,
    "clean_enrollments": academic.clean_enrollments,
    "close_term": academic.close_term,
    "earned_credits": academic.earned_credits,
    "enroll_requests": academic.enroll_requests,
    "record_activity_scores": academic.record_activity_scores,
    "ingest_students": integrity.ingest_students,
    "ingest_catalog": integrity.ingest_catalog,
    "merge_student_changes": history.merge_student_changes,
    "build_student_history": history.build_student_history,
    "term_replay": replay.term_replay,
    "scan_table": reports.scan_table,
    "write_clustered_enrollments": reports.write_clustered_enrollments,
    "write_enrollments_for_lookups": reports.write_enrollments_for_lookups,
    "lookup_students": reports.lookup_students,
    "courses_name_contains": reports.courses_name_contains,
    "courses_credit_range": reports.courses_credit_range,
    "scored_activities": reports.scored_activities,
    "students_with_degree": reports.students_with_degree,
    "students_enrolled_in_term": reports.students_enrolled_in_term,
    "students_never_enrolled": reports.students_never_enrolled,
    "grade_score_sums": academic.grade_score_sums,
    "enrollment_counts_by_course_term": academic.enrollment_counts_by_course_term,
    "student_transcript": reports.student_transcript,
    "degree_credit_report": reports.degree_credit_report,
    "course_outcomes": reports.course_outcomes,
    "student_credit_progress": reports.student_credit_progress,
    "enrollment_channel_mix": reports.enrollment_channel_mix,
    "build_enrollment_facts": planning.build_enrollment_facts,
    "prerequisite_chains": planning.prerequisite_chains,
    "plan_course_demand": planning.plan_course_demand,
    "exam_conflicts": planning.exam_conflicts,
    "schedule_exams": planning.schedule_exams,
    "cohort_retention": planning.cohort_retention,
    "enrollment_late_share": planning.enrollment_late_share,
    "merge_duplicate_students": academic.merge_duplicate_students,
    "apply_checked_student_changes": history.apply_checked_student_changes,
    "stream_credit_ledger": streams.stream_credit_ledger,
    "stream_course_counts": streams.stream_course_counts,
    "stream_enrollment_admission": streams.stream_enrollment_admission,
    "stream_student_history": streams.stream_student_history,
    "stream_activity_scores": streams.stream_activity_scores,
    "stream_security_audit": streams.stream_security_audit,
    "stream_json_validation": streams.stream_json_validation,
}
