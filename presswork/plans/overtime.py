"""Overtime, night-shift and absence-pattern jobs over the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from presswork import config
from presswork.functions.periods import named_period, period_bounds
from presswork.operators import attendance as A
from presswork.operators import overtime as O
from presswork.plans.dashboard import EMPLOYEE_DAYS_SQL
from presswork.sources.tables import Tables


def _days(spark: SparkSession, base_dir: str, lo, hi, floor="all", division="all") -> DataFrame:
    t = Tables(spark, base_dir)
    return A.employee_days(t.employees, t.attendance, lo, hi, floor, division)


def _last_30(as_of) -> tuple[dt.date, dt.date]:
    return period_bounds("last 30 days", as_of)


@named_period("mon_today")
def overtime_roster(spark: SparkSession, base_dir: str, division="all", lo="2024-03-01", hi="2024-03-20") -> DataFrame:
    return O.overtime_roster(_days(spark, base_dir, lo, hi, division=division))


@named_period("mon_today")
def night_shifts(
    spark: SparkSession, base_dir: str, floors: Sequence[str] = config.NIGHT_FLOORS, lo="2024-03-11", hi="2024-03-20"
) -> DataFrame:
    return O.night_shifts(_days(spark, base_dir, lo, hi, floor=floors))


def overtime_weekday_detail(
    spark: SparkSession, base_dir: str, as_of="2024-03-20", floors: Sequence[str] = config.NIGHT_FLOORS
) -> DataFrame:
    lo, hi = _last_30(as_of)
    return O.overtime_weekday_detail(_days(spark, base_dir, lo, hi, floor=floors))


def overtime_by_weekday(
    spark: SparkSession, base_dir: str, as_of="2024-03-20", floors: Sequence[str] = config.NIGHT_FLOORS
) -> DataFrame:
    lo, hi = _last_30(as_of)
    return O.overtime_by_weekday(_days(spark, base_dir, lo, hi, floor=floors))


@named_period("mon_today")
def max_overtime_per_floor(
    spark: SparkSession, base_dir: str, floors: Sequence[str] = config.NIGHT_FLOORS, lo="2024-03-18", hi="2024-03-20"
) -> DataFrame:
    return O.max_overtime_per_floor(_days(spark, base_dir, lo, hi, floor=floors), floors)


def top_attendance_low_hours(
    spark: SparkSession,
    base_dir: str,
    as_of="2024-03-20",
    divisions: Sequence[str] = config.RANKING_DIVISIONS,
    min_days: int = 20,
    k: int = 3,
) -> DataFrame:
    lo, hi = _last_30(as_of)
    return O.top_attendance_low_hours(_days(spark, base_dir, lo, hi), divisions, min_days, k)


def top_job_titles(spark: SparkSession, base_dir: str, lo="2024-02-01", hi="2024-02-29", k: int = 5) -> DataFrame:
    return O.top_job_titles(_days(spark, base_dir, lo, hi), k)


def weekday_absentees(
    spark: SparkSession, base_dir: str, as_of="2024-03-20", weekdays=("Monday", "Friday"), min_days: int = 2
) -> DataFrame:
    lo, hi = _last_30(as_of)
    return O.weekday_absentees(_days(spark, base_dir, lo, hi), weekdays, min_days)


def division_exceptions(
    spark: SparkSession, base_dir: str, as_of="2024-03-20", divisions: Sequence[str] = config.EXCEPTION_DIVISIONS
) -> DataFrame:
    lo, hi = _last_30(as_of)
    return O.division_exceptions(_days(spark, base_dir, lo, hi), hi, divisions)


def overtime_monthly_by_division(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.overtime_monthly_by_division(_days(spark, base_dir, None, None))


def employee_overtime_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.employee_overtime_history(_days(spark, base_dir, None, None))


# --- the same results in SQL ------------------------------------------------------------

_CANON = """coalesce(CASE lower(trim({c}))
  WHEN 'accounts' THEN 'Accounts' WHEN 'admin' THEN 'Admin' WHEN 'admin accounts' THEN 'Admin Accounts'
  WHEN 'ctp' THEN 'CTP' WHEN 'data entry' THEN 'Data Entry' WHEN 'fabricator' THEN 'Fabricator'
  WHEN 'hr admin' THEN 'HR Admin' WHEN 'personal accounts' THEN 'Personal Accounts'
  WHEN 'post press' THEN 'Post Press' WHEN 'pre press' THEN 'Pre Press'
  WHEN 'press, post press' THEN 'Press, Post Press' WHEN 'proof dept' THEN 'Proof Dept'
  WHEN 'silk screen' THEN 'Silk Screen' END, {c})"""


def canonical_sql(c: str) -> str:
    """SQL for the canonical division of column ``c``."""
    return _CANON.format(c=c)


OVERTIME_ROSTER_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-20')
SELECT employee_id, name, floor, division, machine, jobtitle, list_sort(list(attendance_id)) AS attendance_ids,
       count(*) AS overtime_days
FROM days WHERE overtime_hours <> 0 GROUP BY ALL
"""

NIGHT_SHIFTS_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-03-11' AND DATE '2024-03-20')
SELECT employee_id, name, floor, division, machine, attendance_id, attendance_date, shift_start, shift_end,
       shift_duration, first_in, last_out
FROM days
WHERE lower(trim(floor)) IN ('ground floor', '1st floor')
  AND (hour(first_in) >= 20 OR hour(first_in) < 2)
"""

OVERTIME_BY_WEEKDAY_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-02-20' AND DATE '2024-03-20'),
per_date AS (SELECT attendance_date, sum(overtime_hours) AS hours FROM days
             WHERE overtime_hours <> 0 AND lower(trim(floor)) IN ('ground floor', '1st floor') GROUP BY 1),
w AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                            (6, 'Saturday'), (7, 'Sunday')) t(weekday_no, weekday))
SELECT w.weekday_no, w.weekday, coalesce(CAST(sum(p.hours) AS DOUBLE), 0) AS total_overtime
FROM w LEFT JOIN per_date p ON isodow(p.attendance_date) = w.weekday_no
GROUP BY ALL
"""

MAX_OVERTIME_PER_FLOOR_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-03-18' AND DATE '2024-03-20'),
t AS (SELECT CASE lower(trim(floor)) WHEN 'ground floor' THEN 'Ground Floor' WHEN '1st floor' THEN '1st Floor' END AS floor_key,
             employee_id, name, floor, division, machine, sum(overtime_hours) AS total
      FROM days WHERE overtime_hours <> 0 AND lower(trim(floor)) IN ('ground floor', '1st floor') GROUP BY ALL)
SELECT floor_key, employee_id, name, floor, division, machine, CAST(total AS DOUBLE) AS total_overtime
FROM t WHERE total = (SELECT max(total) FROM t t2 WHERE t2.floor_key = t.floor_key)
"""

TOP_ATTENDANCE_LOW_HOURS_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-02-20' AND DATE '2024-03-20'),
r AS (SELECT {canonical_sql('division')} AS division, employee_id, name, effective_hours FROM days
      WHERE present AND NOT coalesce(is_offday, false) AND effective_hours > 0),
g AS (SELECT division, employee_id, name, count(*) AS days, sum(effective_hours) AS total FROM r
      WHERE lower(division) IN ('post press', 'ctp') GROUP BY ALL HAVING count(*) >= 20),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY division ORDER BY days DESC, total, employee_id) AS INTEGER) AS rank FROM g)
SELECT division, rank, employee_id, name, days, CAST(total AS DOUBLE) AS total_hours,
       CAST(total AS DOUBLE) / days AS avg_hours
FROM k WHERE rank <= 3
"""

TOP_JOB_TITLES_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'),
g AS (SELECT CASE WHEN jobtitle IS NULL THEN 0 WHEN trim(jobtitle) = '' THEN 1 ELSE 2 END AS kind,
             lower(trim(jobtitle)) AS k, min(jobtitle) AS spelling, sum(overtime_hours) AS total
      FROM days WHERE overtime_hours <> 0 GROUP BY 1, 2),
s AS (SELECT CASE WHEN kind < 2 THEN 'Unknown' ELSE spelling END AS jobtitle, kind, total FROM g)
SELECT CAST(row_number() OVER (ORDER BY total DESC, jobtitle, kind) AS INTEGER) AS rank, jobtitle,
       CAST(total AS DOUBLE) AS total_overtime
FROM s QUALIFY rank <= 5
"""

WEEKDAY_ABSENTEES_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-02-20' AND DATE '2024-03-20')
SELECT {canonical_sql('division')} AS division, employee_id, name,
       list_sort(list(DISTINCT attendance_date)) AS absent_dates, count(DISTINCT attendance_date) AS absent_count
FROM days
WHERE absent AND isodow(attendance_date) IN (1, 5) AND division IS NOT NULL AND division <> ''
GROUP BY ALL HAVING count(DISTINCT attendance_date) >= 2
"""

OVERTIME_MONTHLY_BY_DIVISION_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL})
SELECT date_trunc('month', attendance_date)::DATE AS month,
       nullif({canonical_sql('division')}, '') AS division,
       CAST(sum(overtime_hours) AS DOUBLE) AS total_overtime, count(DISTINCT employee_id) AS employees,
       count(*) AS days
FROM days WHERE overtime_hours <> 0 GROUP BY 1, 2
"""

EMPLOYEE_OVERTIME_HISTORY_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL})
SELECT employee_id, date_trunc('week', attendance_date)::DATE AS week, min(name) AS name,
       count(*) FILTER (WHERE present) AS present_days, count(*) FILTER (WHERE late) AS late_days,
       CAST(sum(effective_hours) AS DOUBLE) AS effective_hours, CAST(sum(overtime_hours) FILTER (WHERE overtime_hours <> 0) AS DOUBLE) AS overtime_hours,
       count(*) FILTER (WHERE present AND (hour(first_in) >= 20 OR hour(first_in) < 2)) AS night_days
FROM days GROUP BY 1, 2
"""

OVERTIME_WEEKDAY_DETAIL_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-02-20' AND DATE '2024-03-20'),
per_date AS (SELECT attendance_date, sum(overtime_hours) AS hours FROM days
             WHERE overtime_hours <> 0 AND lower(trim(floor)) IN ('ground floor', '1st floor') GROUP BY 1),
w AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                            (6, 'Saturday'), (7, 'Sunday')) t(weekday_no, weekday))
SELECT w.weekday_no, w.weekday, coalesce(CAST(sum(p.hours) AS DOUBLE), 0) AS total_overtime,
       coalesce(list(struct_pack(date := p.attendance_date, hours := CAST(p.hours AS DOUBLE)) ORDER BY p.attendance_date)
                FILTER (WHERE p.attendance_date IS NOT NULL), []) AS dates
FROM w LEFT JOIN per_date p ON isodow(p.attendance_date) = w.weekday_no
GROUP BY ALL
"""


def _exceptions_list_sql(flag: str) -> str:
    return f"""SELECT dk, CAST(sum(len(dates)) AS BIGINT) AS total,
         list(struct_pack(employee_id := employee_id, name := name, dates := dates, days := CAST(len(dates) AS BIGINT))
              ORDER BY len(dates) DESC, employee_id) AS l
  FROM (SELECT dk, employee_id, name, list_sort(list(DISTINCT attendance_date)) AS dates FROM r
        WHERE {flag} GROUP BY dk, employee_id, name) GROUP BY dk"""


DIVISION_EXCEPTIONS_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-02-20' AND DATE '2024-03-20'),
r AS (SELECT CASE lower(trim(division)) WHEN 'proof dept' THEN 'Proof Dept' WHEN 'ctp' THEN 'CTP' END AS dk, *
      FROM days),
la AS ({_exceptions_list_sql("dk IS NOT NULL AND absent")}),
ln AS ({_exceptions_list_sql("dk IS NOT NULL AND no_clock_out AND attendance_date <> DATE '2024-03-20'")})
SELECT d.division, coalesce(la.total, 0) AS total_absent_days, coalesce(ln.total, 0) AS total_no_clock_out_days,
       coalesce(la.l, []) AS absent, coalesce(ln.l, []) AS no_clock_out
FROM (VALUES ('Proof Dept'), ('CTP')) d(division)
LEFT JOIN la ON la.dk = d.division LEFT JOIN ln ON ln.dk = d.division
"""
