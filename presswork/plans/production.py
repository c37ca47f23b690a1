"""Press production jobs over the stored tables: times, utilization and idle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from presswork import config
from presswork.functions.periods import named_period, period_bounds
from presswork.operators import attendance as A
from presswork.operators import production as P
from presswork.plans.dashboard import EMPLOYEE_DAYS_SQL
from presswork.sources.tables import Tables

LO, HI = "2024-03-11", "2024-03-17"


def _days(t: Tables, lo, hi):
    return A.employee_days(t.employees, t.attendance, lo, hi)


def passes_in_period(
    spark: SparkSession, base_dir: str, lo=LO, hi=HI, period: str | None = None, as_of=None
) -> DataFrame:
    """Passes starting within a date range, or within a named period (Monday weeks)."""
    if period is not None:
        lo, hi = period_bounds(period, as_of, "mon_sun", lo, hi)
    return P.passes_in_period(Tables(spark, base_dir).passes, lo, hi).select(
        "cid", "job_id", "machine_used", "pass_start", "start_date"
    )


def machine_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.machine_keys(t.passes, t.employees)


@named_period("mon_sun")
def passes_with_pauses(spark: SparkSession, base_dir: str, lo=LO, hi=HI) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.passes_with_pauses(t.passes, t.pauses, lo, hi).select(
        "cid", "machine", "pass_start", "duration_seconds", "reason"
    )


def _pass_times(t: Tables, lo, hi, count_pass_once: bool = False) -> DataFrame:
    return P.pass_times(t.passes, t.pauses, lo, hi, count_pass_once)


@named_period("mon_sun")
def pass_times(spark: SparkSession, base_dir: str, lo=LO, hi=HI, count_pass_once: bool = False) -> DataFrame:
    return _pass_times(Tables(spark, base_dir), lo, hi, count_pass_once)


@named_period("mon_sun")
def machine_times(spark: SparkSession, base_dir: str, lo=LO, hi=HI, count_pass_once: bool = False) -> DataFrame:
    return P.machine_times(_pass_times(Tables(spark, base_dir), lo, hi, count_pass_once))


@named_period("mon_sun")
def machine_pause_reasons(spark: SparkSession, base_dir: str, lo=LO, hi=HI) -> DataFrame:
    return P.machine_pause_reasons(_pass_times(Tables(spark, base_dir), lo, hi))


@named_period("mon_sun")
def production_time(spark: SparkSession, base_dir: str, lo=LO, hi=HI) -> DataFrame:
    return P.production_time(Tables(spark, base_dir).passes, lo, hi)


@named_period("mon_sun")
def job_pass_counts(spark: SparkSession, base_dir: str, lo=LO, hi=HI, machine: str = "all") -> DataFrame:
    t = Tables(spark, base_dir)
    return P.job_pass_counts(t.jobs, t.passes, lo, hi, machine)


@named_period("mon_sun")
def gross_hours_by_machine(spark: SparkSession, base_dir: str, machine="KOMORI", lo=LO, hi=HI) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.gross_hours_by_machine(_days(t, lo, hi), machine).select(
        "employee_id", "name", "machine", "jobtitle", "gross_hours"
    )


@named_period("mon_sun")
def overtime_by_machine(spark: SparkSession, base_dir: str, machine="KOMORI", lo=LO, hi=HI) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.overtime_by_machine(_days(t, lo, hi), machine).drop("machine_key")


@named_period("mon_today")
def effective_hours_by_machine(
    spark: SparkSession, base_dir: str, lo=LO, hi=HI, presses: Sequence[str] = config.PRESS_KEYS
) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.effective_hours_by_machine(_days(t, lo, hi), presses).drop("e")


@named_period("mon_sun")
def employee_utilization(spark: SparkSession, base_dir: str, machine="KOMORI", lo=LO, hi=HI) -> DataFrame:
    t = Tables(spark, base_dir)
    gross = P.gross_hours_by_machine(_days(t, lo, hi), machine)
    return P.employee_utilization(gross, P.production_time(t.passes, lo, hi), machine).drop("machine_key")


@named_period("mon_sun")
def overtime_with_jobs(spark: SparkSession, base_dir: str, machine="KOMORI", lo=LO, hi=HI) -> DataFrame:
    t = Tables(spark, base_dir)
    overtime = P.overtime_by_machine(_days(t, lo, hi), machine)
    jobs = P.job_pass_counts(t.jobs, t.passes, lo, hi, machine)
    return P.overtime_with_jobs(overtime, jobs).drop("machine_key")


@named_period("mon_sun")
def machine_idle(
    spark: SparkSession, base_dir: str, lo=LO, hi=HI, presses: Sequence[str] = config.PRESS_KEYS
) -> DataFrame:
    t = Tables(spark, base_dir)
    times = P.machine_times(_pass_times(t, lo, hi))
    return P.machine_idle(times, _days(t, lo, hi), presses)


def daily_machine_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.daily_machine_utilization(t.passes, _days(t, None, None))


def pass_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.pass_data_quality(t.passes, t.pauses, t.jobs)


def pass_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.pass_duration_quantiles(Tables(spark, base_dir).passes)


# --- the same results in SQL ------------------------------------------------------------

MACHINE_KEY_SQL = """CASE lower(trim({c})) WHEN 'ryobi2' THEN 'ryobi 2' WHEN 'ryobi3' THEN 'ryobi 3'
  ELSE lower(trim({c})) END"""


def machine_key_sql(c: str) -> str:
    """SQL for the machine key of column ``c``."""
    return MACHINE_KEY_SQL.format(c=c)


_IN_WEEK = "p.pass_start >= TIMESTAMP '2024-03-11 00:00:00' AND p.pass_start < TIMESTAMP '2024-03-18 00:00:00'"

PASSES_IN_PERIOD_SQL = f"""
SELECT cid, job_id, machine_used, pass_start, CAST(pass_start AS DATE) AS start_date
FROM passes p WHERE {_IN_WEEK}
"""

MACHINE_KEYS_SQL = f"""
SELECT 'passes' AS source, machine_used AS spelling, {machine_key_sql('machine_used')} AS key, count(*) AS rows
FROM passes WHERE machine_used IS NOT NULL GROUP BY machine_used
UNION ALL
SELECT 'employees', machine, {machine_key_sql('machine')}, count(*)
FROM employees WHERE machine IS NOT NULL GROUP BY machine
"""

PASSES_WITH_PAUSES_SQL = f"""
SELECT p.cid, {machine_key_sql('p.machine_used')} AS machine, p.pass_start, z.duration_seconds, z.reason
FROM passes p LEFT JOIN pauses z ON z.cid = p.cid
WHERE {_IN_WEEK} AND {machine_key_sql('p.machine_used')} IN ('komori', 'ryobi 2', 'ryobi 3')
"""

_PAIRS = f"""
SELECT p.cid, {machine_key_sql('p.machine_used')} AS machine,
       coalesce(date_diff('second', p.pass_start, p.pass_stop), 0) AS ps,
       coalesce(date_diff('second', p.wash_start, p.wash_end), 0)
         + coalesce(date_diff('second', p.post_wash_start, p.post_wash_end), 0) AS ws,
       z.duration_seconds, z.reason
FROM passes p LEFT JOIN pauses z ON z.cid = p.cid
WHERE {_IN_WEEK} AND {machine_key_sql('p.machine_used')} IN ('komori', 'ryobi 2', 'ryobi 3')
"""

PASS_TIMES_SQL = f"""
WITH r AS ({_PAIRS})
SELECT cid, machine, CAST(sum(ps) AS BIGINT) AS pass_seconds, CAST(sum(ws) AS BIGINT) AS wash_seconds,
       CAST(sum(ps + ws) AS BIGINT) AS run_seconds, CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS down_seconds,
       coalesce(list_sort(list(reason) FILTER (WHERE reason IS NOT NULL)), []) AS reasons
FROM r GROUP BY cid, machine
"""

MACHINE_TIMES_SQL = f"""
WITH r AS ({_PAIRS}),
t AS (SELECT cid, machine, sum(ps) AS a, sum(ws) AS b, sum(ps + ws) AS c, coalesce(sum(duration_seconds), 0) AS d
      FROM r GROUP BY cid, machine)
SELECT machine,
       CAST(sum(CASE WHEN a > 31536000 THEN 0 ELSE a END) AS BIGINT) AS pass_seconds,
       CAST(sum(CASE WHEN b > 31536000 THEN 0 ELSE b END) AS BIGINT) AS wash_seconds,
       CAST(sum(CASE WHEN c > 31536000 THEN 0 ELSE c END) AS BIGINT) AS run_seconds,
       CAST(sum(CASE WHEN d > 31536000 THEN 0 ELSE d END) AS BIGINT) AS down_seconds
FROM t GROUP BY machine
"""

MACHINE_PAUSE_REASONS_SQL = f"""
WITH r AS ({_PAIRS}),
m AS (SELECT DISTINCT machine FROM r),
pieces AS (SELECT machine, unnest(string_split(reason, ', ')) AS piece FROM r WHERE reason IS NOT NULL),
d AS (SELECT machine, string_agg(DISTINCT piece, ', ' ORDER BY piece) AS s FROM pieces
      WHERE trim(piece) <> '' GROUP BY machine)
SELECT m.machine, coalesce(d.s, '') AS reasons FROM m LEFT JOIN d USING (machine)
"""

PRODUCTION_TIME_SQL = f"""
WITH g AS (
  SELECT {machine_key_sql('machine_used')} AS machine, CAST(sum(coalesce(pass_minutes, 0)) AS BIGINT) AS P,
         CAST(sum(coalesce(date_diff('second', wash_start, wash_end) // 60, 0)
                  + coalesce(date_diff('second', post_wash_start, post_wash_end) // 60, 0)) AS BIGINT) AS W
  FROM passes p WHERE {_IN_WEEK} AND machine_used IS NOT NULL GROUP BY 1),
t AS (SELECT *, CAST(60 * floor(abs(P + abs(W)) / 60) + ((abs(P) + abs(W)) % 60) AS BIGINT) AS T FROM g)
SELECT machine, P AS pass_minutes, W AS wash_minutes, T AS total_minutes,
       CAST(abs(P) // 60 AS VARCHAR) || 'h ' || CAST(abs(P) % 60 AS VARCHAR) || 'm' AS pass_text,
       CAST(abs(W) // 60 AS VARCHAR) || 'h ' || CAST(abs(W) % 60 AS VARCHAR) || 'm' AS wash_text,
       CAST(abs(T) // 60 AS VARCHAR) || 'h ' || CAST(abs(T) % 60 AS VARCHAR) || 'm' AS total_text
FROM t
"""

JOB_PASS_COUNTS_SQL = f"""
SELECT j.job_no, j.job_name, {machine_key_sql('p.machine_used')} AS machine, count(DISTINCT p.cid) AS passes
FROM passes p JOIN jobs j ON j.job_id = p.job_id
WHERE {_IN_WEEK}
GROUP BY 1, 2, 3
"""

_WEEK_DAYS = f"({EMPLOYEE_DAYS_SQL} WHERE a.attendance_date BETWEEN DATE '2024-03-11' AND DATE '2024-03-17')"

GROSS_HOURS_BY_MACHINE_SQL = f"""
WITH days AS {_WEEK_DAYS}
SELECT employee_id, name, machine, jobtitle, CAST(sum(gross_hours) AS DOUBLE) AS gross_hours
FROM days WHERE {machine_key_sql('machine')} = 'komori' GROUP BY ALL
"""

OVERTIME_BY_MACHINE_SQL = f"""
WITH days AS {_WEEK_DAYS}
SELECT employee_id, name, CAST(sum(effective_hours) AS DOUBLE) AS effective_hours,
       CAST(sum(overtime_hours) AS DOUBLE) AS overtime_hours
FROM days WHERE {machine_key_sql('machine')} = 'komori' AND overtime_hours > 0 GROUP BY ALL
"""

EFFECTIVE_HOURS_BY_MACHINE_SQL = f"""
WITH days AS {_WEEK_DAYS}
SELECT {machine_key_sql('machine')} AS machine, employee_id, name,
       CAST(sum(coalesce(effective_hours, 0)) AS DOUBLE) AS effective_hours
FROM days WHERE {machine_key_sql('machine')} IN ('komori', 'ryobi 2', 'ryobi 3') GROUP BY ALL
"""

EMPLOYEE_UTILIZATION_SQL = f"""
WITH days AS {_WEEK_DAYS},
g AS (SELECT employee_id, name, sum(gross_hours) AS gross FROM days
      WHERE {machine_key_sql('machine')} = 'komori' GROUP BY employee_id, name, machine, jobtitle),
pt AS ({PRODUCTION_TIME_SQL})
SELECT g.employee_id, g.name, CAST(g.gross AS DOUBLE) AS gross_hours, pt.total_minutes AS production_minutes,
       CASE WHEN round(g.gross * 60, 0) > 0
            THEN least(100.0, pt.total_minutes::DOUBLE / CAST(round(g.gross * 60, 0) AS BIGINT)::DOUBLE * 100.0)
            ELSE 0.0 END AS utilization
FROM g JOIN pt ON pt.machine = 'komori'
"""

PASS_DATA_QUALITY_SQL = f"""
SELECT {machine_key_sql('machine_used')} AS machine, count(*) AS passes,
       count(*) FILTER (WHERE pass_stop IS NULL) AS open,
       count(*) FILTER (WHERE pass_stop < pass_start) AS reversed,
       count(*) FILTER (WHERE date_diff('second', pass_start, pass_stop) > 31536000) AS over_year,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = p.job_id)) AS unknown_job,
       count(*) FILTER (WHERE pass_minutes IS NOT NULL AND pass_stop IS NOT NULL
                        AND pass_minutes <> date_diff('second', pass_start, pass_stop) // 60) AS minutes_mismatch
FROM passes p GROUP BY 1
UNION ALL
SELECT 'orphan pauses', count(*), 0, 0, 0, 0, 0 FROM pauses z
WHERE NOT EXISTS (SELECT 1 FROM passes p WHERE p.cid = z.cid)
"""

_PRESSES = "('komori', 'ryobi 2', 'ryobi 3')"

MACHINE_IDLE_SQL = f"""
WITH mt AS ({MACHINE_TIMES_SQL}),
days AS {_WEEK_DAYS},
crew AS (SELECT {machine_key_sql('machine')} AS machine, employee_id, name, sum(coalesce(effective_hours, 0)) AS e
         FROM days WHERE {machine_key_sql('machine')} IN {_PRESSES} GROUP BY ALL),
m AS (SELECT * FROM (VALUES ('komori'), ('ryobi 2'), ('ryobi 3')) v(machine)),
t AS (SELECT m.machine, greatest(0.0, coalesce(mt.run_seconds, 0) / 3600.0) AS run_hours,
             greatest(0.0, coalesce(mt.down_seconds, 0) / 3600.0) AS down_hours
      FROM m LEFT JOIN mt ON mt.machine = m.machine)
SELECT t.machine, run_hours, down_hours, greatest(0.0, run_hours - down_hours) AS productive_hours,
       coalesce(CAST(sum(c.e) AS DOUBLE), 0.0) AS crew_hours, count(c.employee_id) AS crew_count,
       count(c.employee_id) FILTER (WHERE CAST(c.e AS DOUBLE) - greatest(0.0, run_hours - down_hours) > 0) AS idle_count
FROM t LEFT JOIN crew c ON c.machine = t.machine
GROUP BY t.machine, run_hours, down_hours
"""

DAILY_MACHINE_UTILIZATION_SQL = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL}),
prod AS (SELECT {machine_key_sql('machine_used')} AS machine, CAST(pass_start AS DATE) AS day,
                CAST(sum(coalesce(pass_minutes, 0)) AS BIGINT) AS pm
         FROM passes WHERE {machine_key_sql('machine_used')} IN {_PRESSES} GROUP BY 1, 2),
crew AS (SELECT {machine_key_sql('machine')} AS machine, attendance_date AS day, sum(gross_hours) AS g
         FROM days WHERE {machine_key_sql('machine')} IN {_PRESSES} GROUP BY 1, 2),
j AS (SELECT coalesce(p.machine, c.machine) AS machine, coalesce(p.day, c.day) AS day, coalesce(p.pm, 0) AS pm,
             coalesce(c.g, 0) AS g
      FROM prod p FULL OUTER JOIN crew c ON p.machine = c.machine AND p.day = c.day)
SELECT machine, day, pm AS production_minutes, CAST(g AS DOUBLE) AS crew_gross_hours,
       CASE WHEN round(g * 60, 0) > 0
            THEN least(100.0, pm::DOUBLE / CAST(round(g * 60, 0) AS BIGINT)::DOUBLE * 100.0) ELSE 0.0 END AS utilization
FROM j
"""

OVERTIME_WITH_JOBS_SQL = f"""
WITH o AS ({OVERTIME_BY_MACHINE_SQL}),
jp AS ({JOB_PASS_COUNTS_SQL}),
jl AS (SELECT list(struct_pack(job_no := job_no, job_name := job_name, passes := passes)
                   ORDER BY job_no NULLS FIRST, job_name NULLS FIRST, passes) AS jobs
       FROM jp WHERE machine = 'komori')
SELECT o.employee_id, o.name, o.effective_hours, o.overtime_hours, coalesce((SELECT jobs FROM jl), []) AS jobs FROM o
"""


def machine_idle_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run, down and productive hours against crew hours per press and day, over the whole history."""
    t = Tables(spark, base_dir)
    return P.machine_idle_by_day(t.passes, t.pauses, _days(t, None, None))


MACHINE_IDLE_BY_DAY_SQL = f"""
WITH pairs AS (
  SELECT p.cid, {machine_key_sql('p.machine_used')} AS machine, CAST(p.pass_start AS DATE) AS day,
         coalesce(date_diff('second', p.pass_start, p.pass_stop), 0)
           + coalesce(date_diff('second', p.wash_start, p.wash_end), 0)
           + coalesce(date_diff('second', p.post_wash_start, p.post_wash_end), 0) AS rs,
         z.duration_seconds
  FROM passes p LEFT JOIN pauses z ON z.cid = p.cid
  WHERE {machine_key_sql('p.machine_used')} IN {_PRESSES}),
per AS (SELECT cid, machine, day, sum(rs) AS run, coalesce(sum(duration_seconds), 0) AS down FROM pairs
        GROUP BY cid, machine, day),
t AS (SELECT machine, day,
             greatest(0.0, sum(CASE WHEN run > 31536000 THEN 0 ELSE run END) / 3600.0) AS run_hours,
             greatest(0.0, sum(CASE WHEN down > 31536000 THEN 0 ELSE down END) / 3600.0) AS down_hours
      FROM per GROUP BY machine, day),
days AS ({EMPLOYEE_DAYS_SQL}),
crew AS (SELECT {machine_key_sql('machine')} AS machine, attendance_date AS day, employee_id, name,
                sum(coalesce(effective_hours, 0)) AS e
         FROM days WHERE {machine_key_sql('machine')} IN {_PRESSES} GROUP BY ALL),
keys AS (SELECT machine, day FROM t UNION SELECT machine, day FROM crew)
SELECT k.machine, k.day, coalesce(t.run_hours, 0.0) AS run_hours, coalesce(t.down_hours, 0.0) AS down_hours,
       greatest(0.0, coalesce(t.run_hours, 0.0) - coalesce(t.down_hours, 0.0)) AS productive_hours,
       coalesce(CAST(sum(c.e) AS DOUBLE), 0.0) AS crew_hours, count(c.employee_id) AS crew_count,
       count(c.employee_id) FILTER (
         WHERE CAST(c.e AS DOUBLE) - greatest(0.0, coalesce(t.run_hours, 0.0) - coalesce(t.down_hours, 0.0)) > 0)
         AS idle_count
FROM keys k LEFT JOIN t USING (machine, day) LEFT JOIN crew c USING (machine, day)
GROUP BY k.machine, k.day, t.run_hours, t.down_hours
"""


def pause_reason_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pauses and their seconds per press, week and reason, to see which stoppages grow."""
    t = Tables(spark, base_dir)
    return P.pause_reason_trend(t.passes, t.pauses)


PAUSE_REASON_TREND_SQL = f"""
WITH z AS (SELECT cid, coalesce(duration_seconds, 0) AS s, unnest(list_distinct(string_split(reason, ', '))) AS reason
           FROM pauses WHERE reason IS NOT NULL)
SELECT {machine_key_sql('p.machine_used')} AS machine, CAST(date_trunc('week', p.pass_start) AS DATE) AS week, z.reason,
       count(*) AS pauses, CAST(sum(z.s) AS BIGINT) AS pause_seconds
FROM z JOIN passes p ON p.cid = z.cid
WHERE p.machine_used IS NOT NULL AND regexp_matches(z.reason, '\\S') GROUP BY 1, 2, 3
"""


def crew_rotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per press and week, who worked on it and how many of them also worked on another press."""
    return P.crew_rotation(Tables(spark, base_dir).crew_days)


CREW_ROTATION_SQL = f"""
WITH w AS (SELECT DISTINCT {machine_key_sql('machine')} AS machine, CAST(date_trunc('week', work_date) AS DATE) AS week, employee_id
           FROM crew_days WHERE machine IS NOT NULL),
n AS (SELECT *, count(*) OVER (PARTITION BY week, employee_id) AS presses FROM w)
SELECT machine, week, coalesce(list(employee_id ORDER BY employee_id) FILTER (WHERE employee_id IS NOT NULL), []) AS employees,
       count(employee_id) AS crew_count, count(employee_id) FILTER (WHERE presses > 1) AS rotating_count
FROM n GROUP BY machine, week
"""


def job_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job number: first start, last stop, passes, presses used and hours from first start to last stop."""
    t = Tables(spark, base_dir)
    return P.job_turnaround(t.jobs, t.passes)


JOB_TURNAROUND_SQL = f"""
SELECT j.job_no, min(p.pass_start) AS first_start, max(p.pass_stop) AS last_stop, count(DISTINCT p.cid) AS passes,
       array_to_string(list_sort(list(DISTINCT {machine_key_sql('p.machine_used')})), ', ') AS presses,
       date_diff('second', min(p.pass_start), max(p.pass_stop)) / 3600.0 AS turnaround_hours
FROM passes p JOIN jobs j ON j.job_id = p.job_id
GROUP BY j.job_no
"""
