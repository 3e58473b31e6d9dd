"""Reference SQL for the named queries, gathered from the plan modules.

Each statement runs on DuckDB over views named after the raw tables and states
what the Spark job must return; the tests compare the two.
"""

from __future__ import annotations

from transcripta.plans import academic as ac
from transcripta.plans import changes as ch
from transcripta.plans import history as hi
from transcripta.plans import planning as pl
from transcripta.plans import reports as rp
from transcripta.plans import streams as st
from transcripta.plans import integrity as ic

ORACLE_SQL: dict[str, str] = {
    "merge_duplicate_students": ac.MERGE_DUPLICATE_STUDENTS_SQL,
    "apply_checked_student_changes": hi.APPLY_CHECKED_STUDENT_CHANGES_SQL,
    "stream_credit_ledger": st.STREAM_CREDIT_LEDGER_SQL,
    "build_enrollment_facts": pl.BUILD_ENROLLMENT_FACTS_SQL,
    "prerequisite_chains": pl.PREREQUISITE_CHAINS_SQL,
    "plan_course_demand": pl.PLAN_COURSE_DEMAND_SQL,
    "exam_conflicts": pl.EXAM_CONFLICTS_SQL,
    "cohort_retention": pl.COHORT_RETENTION_SQL,
    "enrollment_late_share": pl.ENROLLMENT_LATE_SHARE_SQL,
    "student_credit_progress": rp.STUDENT_CREDIT_PROGRESS_SQL,
    "enrollment_channel_mix": rp.ENROLLMENT_CHANNEL_MIX_SQL,
    "clean_enrollments": ac.CLEAN_ENROLLMENTS_SQL,
    "open_grades": ac.OPEN_GRADES_SQL,
    "open_completions": ac.OPEN_COMPLETIONS_SQL,
    "close_grades": ac.CLOSE_GRADES_SQL,
    "grade_score_sums": ac.GRADE_SCORE_SUMS_SQL,
    "close_term": ac.CLOSE_TERM_SQL,
    "mark_passed": ac.MARK_PASSED_SQL,
    "earned_credits": ac.EARNED_CREDITS_SQL,
    "check_enrollment_credits": ac.CHECK_ENROLLMENT_CREDITS_SQL,
    "check_enrollment_credits_strict": ac.CHECK_ENROLLMENT_CREDITS_STRICT_SQL,
    "check_activity_cap": ac.CHECK_ACTIVITY_CAP_SQL,
    "record_activity_scores": ac.RECORD_ACTIVITY_SCORES_SQL,
    "seed_prerequisites": ac.SEED_PREREQUISITES_SQL,
    "enrollments_per_course": ac.ENROLLMENTS_PER_COURSE_SQL,
    "enrollment_counts_by_course_term": ac.ENROLLMENT_COUNTS_BY_COURSE_TERM_SQL,
    "append_new_enrollments": ac.APPEND_NEW_ENROLLMENTS_SQL,
    "maintain_course_counts": ac.MAINTAIN_COURSE_COUNTS_SQL,
    "accrue_credits": ac.ACCRUE_CREDITS_SQL,
    "validated_enrollment_insert": ac.VALIDATED_ENROLLMENT_INSERT_SQL,
    "enroll_requests": ac.ENROLL_REQUESTS_SQL,
    "check_not_null": ic.CHECK_NOT_NULL_SQL,
    "check_primary_keys": ic.CHECK_PRIMARY_KEYS_SQL,
    "check_unique_values": ic.CHECK_UNIQUE_VALUES_SQL,
    "check_row_rules": ic.CHECK_ROW_RULES_SQL,
    "check_foreign_keys": ic.CHECK_FOREIGN_KEYS_SQL,
    "check_domains": ic.CHECK_DOMAINS_SQL,
    "blocked_parent_deletes": ic.BLOCKED_PARENT_DELETES_SQL,
    "tighten_degree_required": ic.TIGHTEN_DEGREE_REQUIRED_SQL,
    "quarantine_activities": ic.QUARANTINE_ACTIVITIES_SQL,
    "ingest_students": ic.INGEST_STUDENTS_SQL,
    "ingest_catalog": ic.INGEST_CATALOG_SQL,
    "delete_by_key_rules": ch.DELETE_BY_KEY_RULES_SQL,
    "delete_students_cascade": ch.DELETE_STUDENTS_CASCADE_SQL,
    "delete_degrees_set_null": ch.DELETE_DEGREES_SET_NULL_SQL,
    "raise_course_credits_guarded": ch.RAISE_COURSE_CREDITS_GUARDED_SQL,
    "staged_credit_corrections": ch.STAGED_CREDIT_CORRECTIONS_SQL,
    "atomic_credit_raise": ch.ATOMIC_CREDIT_RAISE_SQL,
    "delete_enrollments_by_key": ch.DELETE_ENROLLMENTS_BY_KEY_SQL,
    "append_batch": ch.APPEND_BATCH_SQL,
    "increment_student_age": ch.INCREMENT_STUDENT_AGE_SQL,
    "apply_defaults": ch.APPLY_DEFAULTS_SQL,
    "assign_student_ids": ch.ASSIGN_STUDENT_IDS_SQL,
    "assign_course_codes": ch.ASSIGN_COURSE_CODES_SQL,
    "compute_full_name": ch.COMPUTE_FULL_NAME_SQL,
    "add_column_backfill": ch.ADD_COLUMN_BACKFILL_SQL,
    "rename_column_with_check": ch.RENAME_COLUMN_WITH_CHECK_SQL,
    "extract_contacts": ch.EXTRACT_CONTACTS_SQL,
    "normalize_languages": ch.NORMALIZE_LANGUAGES_SQL,
    "extract_socials": ch.EXTRACT_SOCIALS_SQL,
    "build_student_history": hi.BUILD_STUDENT_HISTORY_SQL,
    "students_as_of": hi.STUDENTS_AS_OF_SQL,
    "merge_student_changes": hi.MERGE_STUDENT_CHANGES_SQL,
    "scan_table": rp.SCAN_TABLE_SQL,
    "write_clustered_enrollments": rp.WRITE_CLUSTERED_ENROLLMENTS_SQL,
    "lookup_students": rp.LOOKUP_STUDENTS_SQL,
    "courses_name_contains": rp.COURSES_NAME_CONTAINS_SQL,
    "courses_credit_range": rp.COURSES_CREDIT_RANGE_SQL,
    "scored_activities": rp.SCORED_ACTIVITIES_SQL,
    "students_with_degree": rp.STUDENTS_WITH_DEGREE_SQL,
    "students_enrolled_in_term": rp.STUDENTS_ENROLLED_IN_TERM_SQL,
    "students_never_enrolled": rp.STUDENTS_NEVER_ENROLLED_SQL,
    "active_student_summary": rp.ACTIVE_STUDENT_SUMMARY_SQL,
    "student_transcript": rp.STUDENT_TRANSCRIPT_SQL,
    "degree_credit_report": rp.DEGREE_CREDIT_REPORT_SQL,
    "course_outcomes": rp.COURSE_OUTCOMES_SQL,
    "stream_course_counts": st.STREAM_COURSE_COUNTS_SQL,
    "stream_security_audit": st.STREAM_SECURITY_AUDIT_SQL,
    "stream_student_history": st.STREAM_STUDENT_HISTORY_SQL,
    "stream_enrollment_admission": st.STREAM_ENROLLMENT_ADMISSION_SQL,
}
