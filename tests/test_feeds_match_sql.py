"""Feed, lookup, merge and nested reports equal their plain-SQL statements (DuckDB, same files)."""

from __future__ import annotations

import os

import pytest

from conftest import DATA_ROOT, assert_same
from presswork.plans import dashboard as D
from presswork.plans import ingest as G
from presswork.plans import overtime as O
from presswork.plans import production as P
from presswork.plans import sync as SY

CASES = [
    (O.overtime_weekday_detail, O.OVERTIME_WEEKDAY_DETAIL_SQL),
    (O.division_exceptions, O.DIVISION_EXCEPTIONS_SQL),
    (P.machine_idle, P.MACHINE_IDLE_SQL),
    (SY.export_machine_idle_report, P.MACHINE_IDLE_SQL),
    (P.daily_machine_utilization, P.DAILY_MACHINE_UTILIZATION_SQL),
    (P.overtime_with_jobs, P.OVERTIME_WITH_JOBS_SQL),
    (G.read_attendance_pages, G.READ_ATTENDANCE_PAGES_SQL),
    (G.read_employee_pages, G.READ_EMPLOYEE_PAGES_SQL),
    (G.read_leave_request_pages, G.READ_LEAVE_REQUEST_PAGES_SQL),
    (G.read_leave_balance_pages, G.READ_LEAVE_BALANCE_PAGES_SQL),
    (G.active_employee_records, G.ACTIVE_EMPLOYEE_RECORDS_SQL),
    (G.flatten_employees, G.FLATTEN_EMPLOYEES_SQL),
    (G.explode_leave_requests, G.EXPLODE_LEAVE_REQUESTS_SQL),
    (G.explode_leave_balances, G.EXPLODE_LEAVE_BALANCES_SQL),
    (G.leave_balance_history, G.LEAVE_BALANCE_HISTORY_SQL),
    (G.list_employees, G.LIST_EMPLOYEES_SQL),
    (G.employee_by_id, G.EMPLOYEE_BY_ID_SQL),
    (G.employees_by_machine, G.EMPLOYEES_BY_MACHINE_SQL),
    (G.syncable_employees, G.SYNCABLE_EMPLOYEES_SQL),
    (G.refresh_windows, G.REFRESH_WINDOWS_SQL),
    (G.canonical_divisions, G.CANONICAL_DIVISIONS_SQL),
    (G.normalize_attendance, G.NORMALIZED_ATTENDANCE_SQL),
    (G.split_invalid_attendance, G.SPLIT_INVALID_ATTENDANCE_SQL),
    (G.attendance_sync_counts, G.ATTENDANCE_SYNC_COUNTS_SQL),
    (G.leave_sync_counts, G.LEAVE_SYNC_COUNTS_SQL),
    (G.attendance_feed_quality, G.ATTENDANCE_FEED_QUALITY_SQL),
    (G.apply_employee_requests, SY.APPLY_EMPLOYEE_REQUESTS_SQL),
    (SY.sync_attendance, SY.SYNC_ATTENDANCE_SQL),
    (SY.apply_late_corrections, SY.APPLY_LATE_CORRECTIONS_SQL),
    (SY.attendance_stream_stats, SY.ATTENDANCE_STREAM_STATS_SQL),
    (SY.sync_leave_requests, SY.SYNC_LEAVE_REQUESTS_SQL),
    (SY.sync_leave_balances, SY.SYNC_LEAVE_BALANCES_SQL),
    (SY.sync_leave, SY.SYNC_LEAVE_SQL),
    (SY.sync_employees, SY.SYNC_EMPLOYEES_SQL),
    (SY.machine_daily_runtime, SY.MACHINE_DAILY_RUNTIME_SQL),
    (G.match_by_name, G.MATCH_BY_NAME_SQL),
    (G.match_name_variants, G.MATCH_NAME_VARIANTS_SQL),
    (D.punctuality_trend, D.PUNCTUALITY_TREND_SQL),
    (D.leave_usage_by_type, D.LEAVE_USAGE_BY_TYPE_SQL),
    (P.machine_idle_by_day, P.MACHINE_IDLE_BY_DAY_SQL),
    (D.shift_pattern_changes, D.SHIFT_PATTERN_CHANGES_SQL),
    (P.job_turnaround, P.JOB_TURNAROUND_SQL),
    (G.employee_data_quality, G.EMPLOYEE_DATA_QUALITY_SQL),
    (D.leave_liability, D.LEAVE_LIABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_job_matches_sql(spark, job, sql, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, sql)
