"""Jobs that account for working time: labour per print job and monthly timesheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.operators import labour, timesheet
from presswork.plans.ingest import SYNCABLE_EMPLOYEES_SQL
from presswork.plans.production import machine_key_sql
from presswork.sources.tables import Tables


def job_labour_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person-hours that each print job took, over the whole history, to cost jobs and see which ones run into overtime."""
    t = Tables(spark, base_dir)
    return labour.job_labour_hours(t.passes, t.jobs, t.crew_days, t.attendance)


def monthly_timesheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month of every employee, closed for payroll: what each calendar day was, and the hours worked."""
    t = Tables(spark, base_dir)
    return timesheet.monthly_timesheet(t.employees, t.attendance, t.leave_requests)


# --- the same results in SQL ------------------------------------------------------------

_OVERLAP = "greatest(0, date_diff('microsecond', greatest(r.pass_start, {since}), least(r.pass_stop, p.stop))) / 3600e6"

JOB_LABOUR_HOURS_SQL = f"""
WITH runs AS (
  SELECT *, {machine_key_sql('machine_used')} AS machine FROM passes
  WHERE pass_stop >= pass_start AND date_diff('microsecond', pass_start, pass_stop) <= 31536000000000),
presences AS (
  SELECT l.machine, first_in_of_the_day_time AS start, last_out_of_the_day_time AS stop, shift_end
  FROM (SELECT DISTINCT employee_id, work_date, {machine_key_sql('machine')} AS machine FROM crew_days WHERE machine IS NOT NULL) l
  JOIN attendance a ON a.employee_id = l.employee_id AND a.attendance_date = l.work_date
  WHERE last_out_of_the_day_time > first_in_of_the_day_time),
worked AS (
  SELECT job_id, sum({_OVERLAP.format(since='p.start')}) AS labour, sum({_OVERLAP.format(since='p.start, p.shift_end')}) AS after
  FROM runs r JOIN presences p ON p.machine = r.machine AND p.start < r.pass_stop AND p.stop > r.pass_start GROUP BY job_id),
printed AS (SELECT job_id, sum(date_diff('microsecond', pass_start, pass_stop)) / 3600e6 AS press FROM runs GROUP BY job_id),
counted AS (SELECT job_id, count(*) AS passes FROM passes GROUP BY job_id)
SELECT c.job_id, j.job_no, c.passes, coalesce(press, 0) AS press_hours, coalesce(labour, 0) AS labour_hours,
       coalesce(after, 0) AS after_shift_hours
FROM counted c LEFT JOIN printed p ON p.job_id IS NOT DISTINCT FROM c.job_id
LEFT JOIN worked w ON w.job_id IS NOT DISTINCT FROM c.job_id LEFT JOIN jobs j ON j.job_id = c.job_id
"""

MONTHLY_TIMESHEET_SQL = f"""
WITH calendar AS (
  SELECT CAST(unnest(generate_series(min(attendance_date), max(attendance_date), INTERVAL 1 DAY)) AS DATE) AS day FROM attendance),
rows AS (
  SELECT employee_id, attendance_date AS day, bool_or(first_in_of_the_day_time IS NOT NULL) AS worked,
         bool_or(coalesce(is_offday, false)) AS off,
         bool_or(first_in_of_the_day_time IS NOT NULL AND last_out_of_the_day_time IS NULL) AS open,
         sum(total_effective_hours) AS effective, sum(total_effective_overtime_duration) AS overtime
  FROM attendance GROUP BY ALL),
days AS (
  SELECT e.employee_id, c.day, r.employee_id IS NOT NULL AS has_row, coalesce(worked, false) AS worked, coalesce(off, false) AS off,
         coalesce(open, false) AS open, effective, overtime,
         EXISTS (SELECT 1 FROM leave_requests l WHERE l.employee_identifier = e.employee_id AND lower(trim(l.status)) = 'approved'
                 AND l.from_date <= c.day AND c.day <= l.to_date) AS leave
  FROM ({SYNCABLE_EMPLOYEES_SQL}) e CROSS JOIN calendar c LEFT JOIN rows r ON r.employee_id = e.employee_id AND r.day = c.day)
SELECT employee_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) FILTER (WHERE worked) AS worked_days,
       count(*) FILTER (WHERE NOT worked AND off) AS off_days, count(*) FILTER (WHERE NOT worked AND NOT off AND leave) AS leave_days,
       count(*) FILTER (WHERE NOT worked AND NOT off AND NOT leave AND has_row) AS absent_days,
       count(*) FILTER (WHERE NOT leave AND NOT has_row) AS unrecorded_days,
       count(*) FILTER (WHERE worked AND leave) AS worked_on_leave_days, count(*) FILTER (WHERE open) AS missing_clock_out_days,
       CAST(coalesce(sum(effective), 0) AS DOUBLE) AS effective_hours, CAST(coalesce(sum(overtime), 0) AS DOUBLE) AS overtime_hours
FROM days GROUP BY ALL
"""
