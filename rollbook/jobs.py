"""Job registry, keyed by name, for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.integrity import checks, gates, identities, inventory, summary
from rollbook.models import anomalies, demand, failure, recommendations, segments
from rollbook.reports import (
    attendance,
    courses,
    enrollment,
    estimates,
    grades,
    standard,
    timetable,
    trail,
    views,
)
from rollbook.streaming import records, requests, sessions
from rollbook.writes import (
    archive,
    audit,
    deletes,
    enroll,
    grading,
    loads,
    maintenance,
    merging,
    registration,
    students,
)
from rollbook.writes.replay import deliveries
from rollbook.writes.replay import job as replay

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    standard.active_enrollments,
    standard.department_faculty_count,
    standard.course_popularity,
    standard.faculty_workload,
    standard.student_roster,
    standard.faculty_roster,
    standard.publish_reports,
    views.student_courses,
    views.department_summary,
    views.sql_views,
    views.run_sql,
    enroll.enroll_outcomes,
    enroll.enroll_students,
    enroll.enroll_apply,
    enroll.offering_waitlist,
    grading.grade_outcomes,
    grading.update_grades,
    grading.grade_apply,
    grading.audit_updates,
    audit.audit_inserts,
    audit.repair_audit_trail,
    deletes.delete_enrollments,
    deletes.audit_deletes,
    deletes.purge_students,
    students.insert_students_atomic,
    students.update_students,
    registration.registration_replay,
    replay.replay_all_changes,
    deliveries.process_deliveries,
    merging.merge_duplicate_students,
    archive.archive_semesters,
    loads.load_database,
    loads.load_students,
    loads.load_table,
    loads.load_enrollments,
    loads.load_attendance,
    loads.apply_defaults,
    loads.assign_ids,
    maintenance.compact_database,
    inventory.scan_table,
    summary.check_database,
    checks.check_primary_key,
    checks.check_unique,
    checks.check_unique_composite,
    checks.check_not_null,
    checks.check_foreign_key,
    checks.check_credits,
    checks.check_email_format,
    checks.check_semester_dates,
    checks.check_grade,
    checks.check_attendance_status,
    checks.check_lengths,
    checks.check_types,
    gates.email_gate_insert,
    gates.email_gate_update,
    gates.restrict_delete,
    identities.duplicate_student_groups,
    enrollment.offering_seat_usage,
    enrollment.enrollment_rollup,
    enrollment.cross_department_teaching,
    enrollment.inactive_students,
    enrollment.cohort_retention,
    courses.course_pairs,
    courses.course_pathway_rank,
    timetable.timetable_clashes,
    timetable.double_bookings,
    timetable.exam_slots,
    grades.student_transcript,
    grades.department_top_students,
    grades.grade_distribution,
    grades.course_retakes,
    grades.overdue_grades,
    attendance.attendance_rates,
    attendance.absence_streaks,
    attendance.weekly_attendance_trend,
    attendance.roll_coverage,
    trail.audit_reconciliation,
    trail.enrollment_as_of,
    trail.enrollment_history,
    trail.offering_seat_timeline,
    trail.late_record_changes,
    trail.audit_sample,
    estimates.approx_attending_students,
    estimates.approx_attendance_quantiles,
    estimates.approx_hot_offerings,
    requests.stream_enrollments,
    requests.stream_grades,
    requests.stream_new_students,
    records.stream_attendance,
    records.stream_audit_activity,
    records.stream_course_popularity,
    sessions.stream_request_sessions,
    failure.predict_course_failure,
    failure.score_course_failure,
    demand.forecast_offering_size,
    recommendations.recommend_courses,
    segments.student_segments,
    anomalies.unusual_audit_activity,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
