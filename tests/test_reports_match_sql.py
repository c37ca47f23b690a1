"""Each report equals its plain-SQL statement, run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from conftest import assert_same
from presswork.plans import dashboard as D
from presswork.plans import ingest as G
from presswork.plans import overtime as O
from presswork.plans import production as P

CASES = [
    (D.employee_days, D.EMPLOYEE_DAYS_DEFAULT_SQL),
    (D.attendance_stats, D.ATTENDANCE_STATS_SQL),
    (D.present_days, D.PRESENT_DAYS_SQL),
    (D.absent_days, D.ABSENT_DAYS_SQL),
    (D.on_time_days, D.ON_TIME_DAYS_SQL),
    (D.late_days, D.LATE_DAYS_SQL),
    (D.no_clock_out_days, D.NO_CLOCK_OUT_DAYS_SQL),
    (D.most_on_time, D.MOST_ON_TIME_SQL),
    (D.most_missing_clock_out, D.MOST_MISSING_CLOCK_OUT_SQL),
    (D.most_late, D.MOST_LATE_SQL),
    (D.most_late_details, D.MOST_LATE_DETAILS_SQL),
    (D.daily_attendance_stats, D.DAILY_ATTENDANCE_STATS_SQL),
    (D.absence_streaks, D.ABSENCE_STREAKS_SQL),
    (D.unexplained_absences, D.UNEXPLAINED_ABSENCES_SQL),
    (D.orphan_attendance, D.ORPHAN_ATTENDANCE_SQL),
    (D.attendance_by_ids, D.ATTENDANCE_BY_IDS_SQL),
    (D.attendance_in_period, D.ATTENDANCE_IN_PERIOD_SQL),
    (O.overtime_roster, O.OVERTIME_ROSTER_SQL),
    (O.night_shifts, O.NIGHT_SHIFTS_SQL),
    (O.overtime_by_weekday, O.OVERTIME_BY_WEEKDAY_SQL),
    (O.max_overtime_per_floor, O.MAX_OVERTIME_PER_FLOOR_SQL),
    (O.top_attendance_low_hours, O.TOP_ATTENDANCE_LOW_HOURS_SQL),
    (O.top_job_titles, O.TOP_JOB_TITLES_SQL),
    (O.weekday_absentees, O.WEEKDAY_ABSENTEES_SQL),
    (O.overtime_monthly_by_division, O.OVERTIME_MONTHLY_BY_DIVISION_SQL),
    (O.employee_overtime_history, O.EMPLOYEE_OVERTIME_HISTORY_SQL),
    (P.passes_in_period, P.PASSES_IN_PERIOD_SQL),
    (P.machine_keys, P.MACHINE_KEYS_SQL),
    (P.passes_with_pauses, P.PASSES_WITH_PAUSES_SQL),
    (P.pass_times, P.PASS_TIMES_SQL),
    (P.machine_times, P.MACHINE_TIMES_SQL),
    (P.machine_pause_reasons, P.MACHINE_PAUSE_REASONS_SQL),
    (P.production_time, P.PRODUCTION_TIME_SQL),
    (P.job_pass_counts, P.JOB_PASS_COUNTS_SQL),
    (P.gross_hours_by_machine, P.GROSS_HOURS_BY_MACHINE_SQL),
    (P.overtime_by_machine, P.OVERTIME_BY_MACHINE_SQL),
    (P.effective_hours_by_machine, P.EFFECTIVE_HOURS_BY_MACHINE_SQL),
    (P.employee_utilization, P.EMPLOYEE_UTILIZATION_SQL),
    (P.pass_data_quality, P.PASS_DATA_QUALITY_SQL),
    (P.pause_reason_trend, P.PAUSE_REASON_TREND_SQL),
    (P.crew_rotation, P.CREW_ROTATION_SQL),
    (G.attendance_backfill_ranges, G.ATTENDANCE_BACKFILL_RANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, scale):
    import os

    from conftest import DATA_ROOT

    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, sql)
