"""Jobs that publish several reports together, for readers that only show them."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork import config
from presswork.functions import columns as C
from presswork.functions import transforms as TR
from presswork.functions.periods import period_bounds
from presswork.operators import attendance as A
from presswork.operators import overtime as O
from presswork.operators import production as P
from presswork.plans import overtime as OP
from presswork.plans import production as PP
from presswork.plans.dashboard import EMPLOYEE_DAYS_SQL
from presswork.session import new_run_dir
from presswork.sources.packs import current_pack, publish_pack
from presswork.sources.tables import Tables

#: The reports of the production pack: the columns that hold a row's subject and its value.
PACK_ROWS = {
    "utilization": ("machine_key", "utilization"),
    "overtime": ("machine_key", "overtime_hours"),
    "idle": ("machine", "idle_hours"),
    "job titles": ("jobtitle", "total_overtime"),
    "floor maximum": ("floor_key", "total_overtime"),
    "night shifts": ("attendance_date", "shift_duration"),
}


def _production_reports(spark: SparkSession, base_dir: str, lo, hi) -> dict[str, DataFrame]:
    """The press, overtime and night-shift reports of a period, each for all presses at once and ready to display.

    Hours and percentages have two places, dates read DD-MM-YYYY and times HH:mm:ss.
    """
    t = Tables(spark, base_dir)
    presses = config.PRESS_KEYS
    days = A.employee_days(t.employees, t.attendance, lo, hi)
    production = P.production_time(t.passes, lo, hi)
    idle = P.machine_idle(P.machine_times(P.pass_times(t.passes, t.pauses, lo, hi)), days, presses)
    counts = P.job_pass_counts(t.jobs, t.passes, lo, hi, presses)
    reports = {
        "utilization": P.employee_utilization(P.gross_hours_by_machine(days, presses), production, presses),
        "overtime": P.overtime_with_jobs(P.overtime_by_machine(days, presses), counts),
        "idle": P.idle_crew(idle, P.effective_hours_by_machine(days, presses).drop("e")),
        "job titles": OP.top_job_titles(spark, base_dir, lo=lo, hi=hi),
        "floor maximum": OP.max_overtime_per_floor(spark, base_dir, lo=lo, hi=hi),
        "night shifts": OP.night_shifts(spark, base_dir, lo=lo, hi=hi),
    }
    dates = {"attendance_date": "day_first", "shift_start": "time", "shift_end": "time", "first_in": "time", "last_out": "time"}

    def displayed(report: DataFrame) -> DataFrame:
        numbers = {c: "two_places" for c, kind in report.dtypes if kind == "double" or kind.startswith("decimal")}
        times = {c: form for c, form in dates.items() if c in report.columns}
        return report.transform(TR.with_rounded_measures(numbers)).transform(TR.with_display_times(times))

    return {name: displayed(report) for name, report in reports.items()}


def production_report_pack(
    spark: SparkSession, base_dir: str, lo=PP.LO, hi=PP.HI, out_root: str | None = None
) -> DataFrame:
    """Publish the production reports of a period together, and list their figures in one table.

    The reports replace the earlier ones under ``out_root`` all at once
    (``sources.packs.current_pack`` reads them); the written overtime report also carries
    each press's job list. Returns one row per report row, with what it is about and its main figure.
    """
    root = out_root or new_run_dir(spark, "production_report_pack")
    publish_pack(root, _production_reports(spark, base_dir, lo, hi))
    written = current_pack(spark, root)
    nobody = F.lit(None).cast("string")

    def figures(name: str) -> DataFrame:
        report, (subject, value) = written[name], PACK_ROWS[name]
        who = [F.col(c) if c in report.columns else nobody.alias(c) for c in ("employee_id", "name")]
        return report.select(F.lit(name).alias("report"), F.col(subject).alias("subject"), *who, F.col(value).cast("double").alias("value"))

    return reduce(DataFrame.unionByName, map(figures, PACK_ROWS))


def dashboard_snapshot(
    spark: SparkSession, base_dir: str, day="2024-03-20", floor: str = "all", out_root: str | None = None, parallel: int = 4
) -> DataFrame:
    """Publish the whole dashboard of one day and floor together, so readers need not compute it.

    Lists show the day itself. Rankings, their details and the patterns of
    absence and overtime cover the 30 days up to it, and press reports its week
    from Monday to Sunday. Everything about employees keeps to the floor.
    Attendance is scanned once: its 30 days are written first, and the reports
    read those. Returns each report with its folder and number of rows; a later
    run with the same ``out_root`` replaces all of them at once.
    """
    out = out_root or new_run_dir(spark, "dashboard_snapshot")
    t = Tables(spark, base_dir)
    lo, hi = period_bounds("last 30 days", day)
    monday, sunday = period_bounds("this week", day, "mon_sun")
    scanned = new_run_dir(spark, "dashboard_days")
    A.employee_days(t.employees, t.attendance, lo, sunday, floor).write.parquet(scanned)
    days = spark.read.parquet(scanned)
    month = days.where(F.col("attendance_date") <= F.lit(hi))
    today = month.where(F.col("attendance_date") == F.lit(hi))
    week = days.where(F.col("attendance_date").between(F.lit(monday), F.lit(sunday)))
    floors = [floor] if floor.strip().lower() != "all" else config.NIGHT_FLOORS
    shown = month.where(C.matches_any("floor", floors))
    presses = config.PRESS_KEYS
    production = P.production_time(t.passes, monday, sunday)
    jobs = P.job_pass_counts(t.jobs, t.passes, monday, sunday, presses)
    reports = {
        "attendance_stats": A.attendance_stats(t.employees, today, floor),
        "present_days": A.present_days(today),
        "absent_days": A.absent_days(today),
        "on_time_days": A.on_time_days(today),
        "late_days": A.late_days(today),
        "no_clock_out_days": A.no_clock_out_days(today),
        "most_on_time": A.most_on_time(month),
        "most_missing_clock_out": A.most_missing_clock_out(month),
        "most_late": A.most_late(month),
        "most_late_details": A.most_late_details(month),
        "weekday_absentees": O.weekday_absentees(month),
        "division_exceptions": O.division_exceptions(month, hi),
        "overtime_by_weekday": O.overtime_by_weekday(shown),
        "max_overtime_per_floor": O.max_overtime_per_floor(month, floors),
        "night_shifts": O.night_shifts(shown),
        "top_attendance_low_hours": O.top_attendance_low_hours(month),
        "top_job_titles": O.top_job_titles(month),
        "machine_idle": P.machine_idle(P.machine_times(P.pass_times(t.passes, t.pauses, monday, sunday)), week),
        "production_time": production,
        "job_pass_counts": jobs,
        "employee_utilization": P.employee_utilization(P.gross_hours_by_machine(week, presses), production, presses),
        "overtime_with_jobs": P.overtime_with_jobs(P.overtime_by_machine(week, presses), jobs),
    }
    return publish_pack(out, reports, parallel)


# --- the same results in SQL ------------------------------------------------------------


def _in_week(sql: str) -> str:
    """A statement over attendance with the pack's dates in place of its own."""
    return re.sub(r"BETWEEN DATE '[-0-9]+' AND DATE '[-0-9]+'", f"BETWEEN DATE '{PP.LO}' AND DATE '{PP.HI}'", sql)


_PRESS_DAYS = f"""
SELECT employee_id, name, machine, jobtitle, {PP.machine_key_sql('machine')} AS press, gross_hours, effective_hours, overtime_hours
FROM ({_in_week(EMPLOYEE_DAYS_SQL + " WHERE a.attendance_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-01'")})
WHERE {PP.machine_key_sql('machine')} IN ('komori', 'ryobi 2', 'ryobi 3')
"""

PRODUCTION_REPORT_PACK_SQL = f"""
WITH crew AS ({_PRESS_DAYS}),
gross AS (SELECT press, employee_id, name, round(sum(gross_hours) * 60, 0) AS minutes FROM crew GROUP BY press, employee_id, name, machine, jobtitle),
rows AS (
  SELECT 'utilization' AS report, press AS subject, employee_id, name,
         CASE WHEN minutes > 0 THEN least(100.0, total_minutes::DOUBLE / minutes::DOUBLE * 100.0) ELSE 0.0 END AS value
  FROM gross JOIN ({PP.PRODUCTION_TIME_SQL}) made ON made.machine = press
  UNION ALL
  SELECT 'overtime', press, employee_id, name, sum(overtime_hours)::DOUBLE FROM crew WHERE overtime_hours > 0 GROUP BY ALL
  UNION ALL
  SELECT 'idle', press, employee_id, name, effective - productive_hours
  FROM (SELECT press, employee_id, name, sum(coalesce(effective_hours, 0))::DOUBLE AS effective FROM crew GROUP BY ALL)
  JOIN ({PP.MACHINE_IDLE_SQL}) idle ON idle.machine = press WHERE effective > productive_hours
  UNION ALL
  SELECT 'job titles', jobtitle, NULL, NULL, total_overtime FROM ({_in_week(OP.TOP_JOB_TITLES_SQL)})
  UNION ALL
  SELECT 'floor maximum', floor_key, employee_id, name, total_overtime FROM ({_in_week(OP.MAX_OVERTIME_PER_FLOOR_SQL)})
  UNION ALL
  SELECT 'night shifts', strftime(attendance_date, '%d-%m-%Y'), employee_id, name, shift_duration::DOUBLE
  FROM ({_in_week(OP.NIGHT_SHIFTS_SQL)}))
SELECT report, subject, employee_id, name, floor(value * 100 + 0.5) / 100 AS value FROM rows
"""
