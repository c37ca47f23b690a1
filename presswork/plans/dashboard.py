"""Dashboard jobs: attendance reports over the stored tables of one folder.

Each job takes a session, the folder holding the tables and its parameters,
and returns a lazy DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.periods import named_period, period_bounds
from presswork.operators import attendance as A
from presswork.sources.tables import Tables

DAY_LO, DAY_HI = "2024-03-10", "2024-03-16"
RANK_LO, RANK_HI = "2024-03-01", "2024-03-20"


def _days(spark: SparkSession, base_dir: str, lo, hi, floor="all", division="all") -> tuple[Tables, DataFrame]:
    t = Tables(spark, base_dir)
    return t, A.employee_days(t.employees, t.attendance, lo, hi, floor, division)


@named_period("sun_sat")
def employee_days(
    spark: SparkSession, base_dir: str, lo="2024-03-03", hi="2024-03-16", floor="all", division="all"
) -> DataFrame:
    """Attendance joined to current employee attributes, with day status flags."""
    return _days(spark, base_dir, lo, hi, floor, division)[1].select(*A.EMPLOYEE_DAY_COLUMNS)


@named_period("sun_sat")
def attendance_stats(spark: SparkSession, base_dir: str, floor="all", lo=DAY_LO, hi=DAY_HI) -> DataFrame:
    """Headline attendance figures for a floor and date range; always one row."""
    t, days = _days(spark, base_dir, lo, hi, floor)
    return A.attendance_stats(t.employees, days, floor)


@named_period("sun_sat")
def present_days(spark: SparkSession, base_dir: str, floor="all", lo=DAY_LO, hi=DAY_HI) -> DataFrame:
    return A.present_days(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def absent_days(spark: SparkSession, base_dir: str, floor="all", lo=DAY_LO, hi=DAY_HI) -> DataFrame:
    return A.absent_days(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def on_time_days(spark: SparkSession, base_dir: str, floor="all", lo=DAY_LO, hi=DAY_HI) -> DataFrame:
    return A.on_time_days(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def late_days(spark: SparkSession, base_dir: str, floor="all", lo=DAY_LO, hi=DAY_HI) -> DataFrame:
    return A.late_days(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def no_clock_out_days(spark: SparkSession, base_dir: str, floor="all", lo=DAY_LO, hi=DAY_HI) -> DataFrame:
    return A.no_clock_out_days(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def most_on_time(spark: SparkSession, base_dir: str, floor="all", lo=RANK_LO, hi=RANK_HI) -> DataFrame:
    return A.most_on_time(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def most_missing_clock_out(spark: SparkSession, base_dir: str, floor="all", lo=RANK_LO, hi=RANK_HI) -> DataFrame:
    return A.most_missing_clock_out(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def most_late(spark: SparkSession, base_dir: str, floor="all", lo=RANK_LO, hi=RANK_HI) -> DataFrame:
    return A.most_late(_days(spark, base_dir, lo, hi, floor)[1])


@named_period("sun_sat")
def most_late_details(spark: SparkSession, base_dir: str, floor="all", lo=RANK_LO, hi=RANK_HI) -> DataFrame:
    return A.most_late_details(_days(spark, base_dir, lo, hi, floor)[1])


def daily_attendance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status counts per date and floor over the whole history."""
    return A.daily_attendance_stats(_days(spark, base_dir, None, None)[1])


def absence_streaks(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    return A.absence_streaks(_days(spark, base_dir, None, None)[1], min_len)


@named_period("sun_sat")
def unexplained_absences(spark: SparkSession, base_dir: str, lo=RANK_LO, hi=RANK_HI) -> DataFrame:
    t, days = _days(spark, base_dir, lo, hi)
    return A.unexplained_absences(days, t.leave_requests, lo, hi)


def orphan_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.orphan_attendance(t.employees, t.attendance)


def approx_daily_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_daily_headcount(_days(spark, base_dir, None, None)[1])


def late_minutes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.late_minutes_quantiles(_days(spark, base_dir, None, None)[1])


def attendance_by_ids(spark: SparkSession, base_dir: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Attendance rows for a list of record ids.

    Without a list, the ids of the rows dated 2024-03-01 are used, each listed
    twice, to show that repeats do not repeat rows.
    """
    t = Tables(spark, base_dir)
    if ids is None:
        day = t.attendance.where(F.col("attendance_date") == F.lit(dt.date(2024, 3, 1))).select("id")
        id_frame = day.unionAll(day)
    else:
        id_frame = spark.createDataFrame([(i,) for i in ids], "id string")
    return A.attendance_by_ids(t.attendance, id_frame)


def attendance_in_period(
    spark: SparkSession,
    base_dir: str,
    as_of="2024-03-20",
    period="last week",
    week_rule="sun_sat",
    lo=None,
    hi=None,
) -> DataFrame:
    """Attendance rows in a named reporting period as of one day."""
    start, end = period_bounds(period, as_of, week_rule, lo, hi)
    return A.attendance_in_period(Tables(spark, base_dir).attendance, start, end)


# --- the same results in SQL ------------------------------------------------------------

EMPLOYEE_DAYS_SQL = """
SELECT e.employee_id, e.name, e.floor, e.division, e.machine, e.jobtitle,
       a.id AS attendance_id, a.attendance_date, a.shift_start, a.shift_end, a.shift_duration,
       a.first_in_of_the_day_time AS first_in, a.last_out_of_the_day_time AS last_out,
       a.is_offday, a.total_gross_hours AS gross_hours, a.total_effective_hours AS effective_hours,
       a.total_effective_overtime_duration AS overtime_hours, a.total_undertime AS undertime_hours,
       a.late_minutes,
       a.first_in_of_the_day_time IS NOT NULL AS present,
       a.first_in_of_the_day_time IS NULL AND NOT coalesce(a.is_offday, false) AS absent,
       coalesce(a.first_in_of_the_day_time <= a.shift_start, false) AS on_time,
       coalesce(a.first_in_of_the_day_time > a.shift_start, false) AS late,
       a.first_in_of_the_day_time IS NOT NULL AND a.last_out_of_the_day_time IS NULL AS no_clock_out
FROM attendance a JOIN employees e ON a.employee_id = e.employee_id
"""


def _days_sql(lo: str, hi: str) -> str:
    return f"days AS ({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '{lo}' AND DATE '{hi}')"


EMPLOYEE_DAYS_DEFAULT_SQL = f"""
WITH {_days_sql('2024-03-03', '2024-03-16')}
SELECT employee_id, name, floor, division, machine, jobtitle, attendance_id, attendance_date, shift_start,
       first_in, last_out, is_offday, effective_hours, overtime_hours, present, absent, on_time, late, no_clock_out
FROM days
"""

ATTENDANCE_STATS_SQL = f"""
WITH {_days_sql(DAY_LO, DAY_HI)},
c AS (
  SELECT count(*) AS total_days, count(*) FILTER (WHERE present) AS present_count,
         count(*) FILTER (WHERE absent) AS absent_count, count(*) FILTER (WHERE on_time) AS on_time_count,
         count(*) FILTER (WHERE late) AS late_count
  FROM days)
SELECT (SELECT count(*) FROM employees) AS total_employees, total_days, present_count, absent_count,
       on_time_count, late_count,
       CASE WHEN total_days > 0 THEN CAST(floor(present_count::DOUBLE / total_days * 100 + 0.5) AS BIGINT) ELSE 0 END AS present_pct,
       CASE WHEN total_days > 0 THEN CAST(floor(absent_count::DOUBLE / total_days * 100 + 0.5) AS BIGINT) ELSE 0 END AS absent_pct,
       CASE WHEN present_count > 0 THEN CAST(floor(on_time_count::DOUBLE / present_count * 100 + 0.5) AS BIGINT) ELSE 0 END AS on_time_pct,
       CASE WHEN present_count > 0 THEN CAST(floor(late_count::DOUBLE / present_count * 100 + 0.5) AS BIGINT) ELSE 0 END AS late_pct
FROM c
"""

PRESENT_DAYS_SQL = f"""
WITH {_days_sql(DAY_LO, DAY_HI)}
SELECT employee_id, name, floor, division, machine, attendance_id, attendance_date, shift_start, first_in,
       last_out, effective_hours, overtime_hours
FROM days WHERE present
"""

ABSENT_DAYS_SQL = f"""
WITH {_days_sql(DAY_LO, DAY_HI)}
SELECT employee_id, name, floor, division, machine, attendance_id, attendance_date FROM days WHERE absent
"""

ON_TIME_DAYS_SQL = f"""
WITH {_days_sql(DAY_LO, DAY_HI)}
SELECT employee_id, name, floor, attendance_id, attendance_date, shift_start, first_in FROM days WHERE on_time
"""

LATE_DAYS_SQL = f"""
WITH {_days_sql(DAY_LO, DAY_HI)}
SELECT employee_id, name, floor, attendance_id, attendance_date, shift_start, first_in, late_minutes,
       coalesce(overtime_hours = 0 AND undertime_hours > 0, false) AS leave_early
FROM days WHERE late
"""

NO_CLOCK_OUT_DAYS_SQL = f"""
WITH {_days_sql(DAY_LO, DAY_HI)}
SELECT employee_id, name, floor, attendance_id, attendance_date, first_in FROM days WHERE no_clock_out
"""


def _most_sql(flag: str, count_name: str) -> str:
    return f"""
WITH {_days_sql(RANK_LO, RANK_HI)},
c AS (SELECT employee_id, name, floor, division, machine, count(*) AS {count_name}
      FROM days WHERE {flag} GROUP BY ALL)
SELECT employee_id, name, floor, division, machine, {count_name},
       (SELECT max({count_name}) FROM c) AS max_count
FROM c WHERE {count_name} = (SELECT max({count_name}) FROM c)
"""


MOST_ON_TIME_SQL = _most_sql("on_time", "on_time_count")
MOST_MISSING_CLOCK_OUT_SQL = _most_sql("no_clock_out", "no_clock_out_count")
MOST_LATE_SQL = _most_sql("late", "late_count")

MOST_LATE_DETAILS_SQL = f"""
WITH {_days_sql(RANK_LO, RANK_HI)},
c AS (SELECT employee_id, name, floor, division, machine, count(*) AS late_count
      FROM days WHERE late GROUP BY ALL),
w AS (SELECT DISTINCT employee_id, late_count FROM c WHERE late_count = (SELECT max(late_count) FROM c))
SELECT d.employee_id, d.name, d.attendance_date, d.shift_start, d.first_in,
       CAST(floor(date_diff('second', d.shift_start, d.first_in) / 60) AS BIGINT) AS late_minutes, w.late_count
FROM days d JOIN w ON d.employee_id = w.employee_id
WHERE d.late
"""

DAILY_ATTENDANCE_STATS_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL})
SELECT attendance_date, lower(trim(floor)) AS floor_key, count(*) AS total_days,
       count(*) FILTER (WHERE present) AS present_count, count(*) FILTER (WHERE absent) AS absent_count,
       count(*) FILTER (WHERE on_time) AS on_time_count, count(*) FILTER (WHERE late) AS late_count,
       count(*) FILTER (WHERE no_clock_out) AS no_clock_out_count,
       CAST(floor(count(*) FILTER (WHERE present)::DOUBLE / count(*) * 100 + 0.5) AS BIGINT) AS present_pct,
       CASE WHEN count(*) FILTER (WHERE present) > 0
            THEN CAST(floor(count(*) FILTER (WHERE late)::DOUBLE / count(*) FILTER (WHERE present) * 100 + 0.5) AS BIGINT)
            ELSE 0 END AS late_pct
FROM days GROUP BY 1, 2
"""

ABSENCE_STREAKS_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL}),
a AS (SELECT employee_id, attendance_date, min(name) AS name FROM days WHERE absent GROUP BY 1, 2),
g AS (SELECT *, attendance_date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY attendance_date) AS INTEGER) AS island FROM a)
SELECT employee_id, min(name) AS name, min(attendance_date) AS streak_start, max(attendance_date) AS streak_end,
       count(*) AS days
FROM g GROUP BY employee_id, island HAVING count(*) >= 3
"""

UNEXPLAINED_ABSENCES_SQL = f"""
WITH {_days_sql(RANK_LO, RANK_HI)}
SELECT d.employee_id, d.name, d.division, d.attendance_date FROM days d
WHERE d.absent AND NOT EXISTS (
  SELECT 1 FROM leave_requests l
  WHERE l.employee_identifier = d.employee_id AND lower(trim(l.status)) = 'approved'
    AND l.from_date <= d.attendance_date AND d.attendance_date <= l.to_date)
"""

ORPHAN_ATTENDANCE_SQL = """
SELECT employee_id, count(*) AS days, min(attendance_date) AS first_date, max(attendance_date) AS last_date,
       count(first_in_of_the_day_time) AS present_days
FROM attendance a
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = a.employee_id)
GROUP BY employee_id
"""

ATTENDANCE_BY_IDS_SQL = """
SELECT id, employee_id, attendance_date, first_in_of_the_day_time, last_out_of_the_day_time,
       total_effective_hours, total_effective_overtime_duration
FROM attendance WHERE id IN (SELECT id FROM attendance WHERE attendance_date = DATE '2024-03-01')
"""

ATTENDANCE_IN_PERIOD_SQL = """
SELECT id, employee_id, attendance_date, DATE '2024-03-10' AS period_start, DATE '2024-03-16' AS period_end
FROM attendance WHERE attendance_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-16'
"""


def punctuality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly on-time and late shares per canonical division over the whole history."""
    return A.punctuality_trend(_days(spark, base_dir, None, None)[1])


def leave_usage_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved leave per month and type: requests and calendar days inside each month."""
    return A.leave_usage_by_type(Tables(spark, base_dir).leave_requests)


_CANON_DIVISION_SQL = """nullif(coalesce(CASE lower(trim(division))
  WHEN 'accounts' THEN 'Accounts' WHEN 'admin' THEN 'Admin' WHEN 'admin accounts' THEN 'Admin Accounts'
  WHEN 'ctp' THEN 'CTP' WHEN 'data entry' THEN 'Data Entry' WHEN 'fabricator' THEN 'Fabricator'
  WHEN 'hr admin' THEN 'HR Admin' WHEN 'personal accounts' THEN 'Personal Accounts'
  WHEN 'post press' THEN 'Post Press' WHEN 'pre press' THEN 'Pre Press'
  WHEN 'press, post press' THEN 'Press, Post Press' WHEN 'proof dept' THEN 'Proof Dept'
  WHEN 'silk screen' THEN 'Silk Screen' END, division), '')"""

PUNCTUALITY_TREND_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL})
SELECT date_trunc('week', attendance_date)::DATE AS week, {_CANON_DIVISION_SQL} AS division,
       count(*) AS present_days, count(*) FILTER (WHERE on_time) AS on_time_days,
       count(*) FILTER (WHERE late) AS late_days,
       CAST(floor(count(*) FILTER (WHERE on_time)::DOUBLE / count(*) * 100 + 0.5) AS BIGINT) AS on_time_pct,
       CAST(floor(count(*) FILTER (WHERE late)::DOUBLE / count(*) * 100 + 0.5) AS BIGINT) AS late_pct
FROM days WHERE present GROUP BY 1, 2
"""

LEAVE_USAGE_BY_TYPE_SQL = """
WITH ok AS (SELECT * FROM leave_requests WHERE lower(trim(status)) = 'approved' AND from_date IS NOT NULL
            AND to_date IS NOT NULL AND from_date <= to_date),
m AS (SELECT id, leave_type_name, from_date, to_date,
             unnest(generate_series(date_trunc('month', from_date), date_trunc('month', to_date), INTERVAL 1 MONTH))::DATE
               AS month
      FROM ok)
SELECT month, leave_type_name, count(DISTINCT id) AS requests,
       CAST(sum(date_diff('day', greatest(from_date, month), least(to_date, last_day(month))) + 1) AS BIGINT)
         AS calendar_days
FROM m GROUP BY 1, 2
"""


def shift_pattern_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose shift start time changes between consecutive worked days."""
    return A.shift_pattern_changes(_days(spark, base_dir, None, None)[1])


SHIFT_PATTERN_CHANGES_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL}),
w AS (SELECT employee_id, attendance_date, min(name) AS name, min(strftime(shift_start, '%H:%M:%S')) AS start_time
      FROM days WHERE present GROUP BY 1, 2),
s AS (SELECT *, lag(attendance_date) OVER (PARTITION BY employee_id ORDER BY attendance_date) AS previous_date,
             lag(start_time) OVER (PARTITION BY employee_id ORDER BY attendance_date) AS previous_start_time FROM w)
SELECT employee_id, name, previous_date, previous_start_time, attendance_date AS changed_on, start_time AS new_start_time
FROM s WHERE previous_start_time IS NOT NULL AND start_time <> previous_start_time
"""


def leave_liability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave balances per leave type: total, holders and holders below zero."""
    return A.leave_liability(Tables(spark, base_dir).leave_balances)


LEAVE_LIABILITY_SQL = """
SELECT leave_type_name, sum(available_balance) AS total_balance, count(DISTINCT employee_identifier) AS employees,
       count(DISTINCT employee_identifier) FILTER (WHERE available_balance < 0) AS negative_employees
FROM leave_balances GROUP BY leave_type_name
"""
