"""Physical plans of the reports: no Python UDFs, no Cartesian products, date filters pushed to the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import DATA_ROOT
from presswork.plans import dashboard as D
from presswork.plans import ingest as G
from presswork.plans import overtime as O
from presswork.plans import production as P

REPORTS = [
    D.attendance_stats, D.present_days, D.absent_days, D.most_late, D.most_late_details, D.daily_attendance_stats,
    D.absence_streaks, D.unexplained_absences, D.orphan_attendance, D.approx_daily_headcount,
    D.late_minutes_quantiles, D.punctuality_trend, D.leave_usage_by_type,
    O.overtime_roster, O.night_shifts, O.overtime_weekday_detail, O.max_overtime_per_floor,
    O.top_attendance_low_hours, O.top_job_titles, O.weekday_absentees, O.division_exceptions,
    O.employee_overtime_history, P.pass_times, P.machine_times, P.machine_pause_reasons, P.production_time,
    P.job_pass_counts, P.employee_utilization, P.overtime_with_jobs, P.machine_idle, P.machine_idle_by_day,
    P.daily_machine_utilization, P.pass_data_quality, P.pass_duration_quantiles,
    G.normalize_attendance, G.flatten_employees, G.attendance_feed_quality, G.match_by_name,
    G.apply_employee_requests, G.attendance_sync_counts, G.leave_sync_counts,
]

DATED = [D.attendance_stats, D.present_days, D.most_late, O.night_shifts, O.top_job_titles, O.overtime_weekday_detail]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_plan_stays_in_the_jvm_and_has_no_cartesian_join(spark, job):
    text = plan_text(job(spark, os.path.join(DATA_ROOT, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize("job", DATED, ids=[j.__name__ for j in DATED])
def test_date_range_reaches_the_attendance_scan(spark, job):
    text = plan_text(job(spark, os.path.join(DATA_ROOT, "sf0.001")))
    assert "GreaterThanOrEqual(attendance_date," in text and "LessThanOrEqual(attendance_date," in text


def test_pass_window_reaches_the_pass_scan(spark):
    text = plan_text(P.production_time(spark, os.path.join(DATA_ROOT, "sf0.001")))
    assert "GreaterThanOrEqual(pass_start," in text and "LessThan(pass_start," in text
