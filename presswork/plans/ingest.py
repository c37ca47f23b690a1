"""Feed and employee-table jobs: page readers, conversions, lookups and merge previews.

Page tables live beside the stored tables as ``<name>_pages.parquet`` (one row
per landed page, with its ``file_name``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork import schemas
from presswork.operators import employees as E
from presswork.operators import ingest as I
from presswork.operators import merge as M
from presswork.sources import pages as PG
from presswork.session import new_run_dir
from presswork.sources.export import write_replacing
from presswork.sources.tables import Tables


# --- page readers ------------------------------------------------------------------------


def read_attendance_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of succeeded attendance pages."""
    return PG.attendance_records(Tables(spark, base_dir).attendance_pages)


def read_employee_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per employee record of every page."""
    return PG.employee_record_view(PG.employee_records(Tables(spark, base_dir).employee_pages))


def read_leave_request_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return PG.leave_request_records(Tables(spark, base_dir).leave_request_pages)


def read_leave_balance_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return PG.leave_balance_records(Tables(spark, base_dir).leave_balance_pages)


# --- conversions -------------------------------------------------------------------------


def _normalized(t: Tables) -> DataFrame:
    return I.normalize_attendance(PG.attendance_records(t.attendance_pages), t.employees)


def normalize_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _normalized(Tables(spark, base_dir))


def split_invalid_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.split_invalid_attendance(_normalized(Tables(spark, base_dir))).select(
        "file_name", "position", "id", "employee_id", "valid", "reason"
    )


def flatten_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.flatten_employees(PG.employee_records(Tables(spark, base_dir).employee_pages))


def active_employee_records(spark: SparkSession, base_dir: str) -> DataFrame:
    records = PG.employee_records(Tables(spark, base_dir).employee_pages)
    return I.active_employee_records(records).select("file_name", "position", F.col("id").alias("employee_id"))


def explode_leave_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.explode_leave_requests(PG.leave_request_records(Tables(spark, base_dir).leave_request_pages))


def explode_leave_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.explode_leave_balances(PG.leave_balance_records(Tables(spark, base_dir).leave_balance_pages))


def attendance_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return I.attendance_feed_quality(t.attendance_pages, t.employees)


# --- employee lookups ----------------------------------------------------------------------


def list_employees(spark: SparkSession, base_dir: str, floor: str = "1st Floor") -> DataFrame:
    return E.list_employees(Tables(spark, base_dir).employees, floor)


def employee_by_id(spark: SparkSession, base_dir: str, ids: Iterable[int] | None = None) -> DataFrame:
    """Employees by surrogate id; without a list, every id divisible by 97."""
    emp = Tables(spark, base_dir).employees
    if ids is None:
        id_frame = emp.where(F.col("id") % 97 == 0).select("id")
    else:
        id_frame = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    return E.employee_by_id(emp, id_frame)


def employees_by_machine(spark: SparkSession, base_dir: str, machine: str = "KOMORI") -> DataFrame:
    return E.employees_by_machine(Tables(spark, base_dir).employees, machine)


def syncable_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.syncable_employees(Tables(spark, base_dir).employees)


def refresh_windows(spark: SparkSession, base_dir: str, as_of="2024-03-24") -> DataFrame:
    t = Tables(spark, base_dir)
    return E.refresh_windows(t.employees, t.attendance, as_of)


def attendance_backfill_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges that were never synced for an employee, and the days of them that the regular sync won't reach."""
    t = Tables(spark, base_dir)
    return E.attendance_backfill_ranges(t.employees, t.attendance)


def canonical_divisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.canonical_divisions(Tables(spark, base_dir).employees)


def match_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.match_by_name(t.employees, PG.employee_records(t.employee_pages))


def match_name_variants(spark: SparkSession, base_dir: str, variants: Iterable[Iterable[str]] = ()) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.match_name_variants(t.employees, PG.employee_records(t.employee_pages), variants)


def apply_employee_requests(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the admin request log to the employees table and write the new table.

    The result goes to ``<out_root>/employees`` (a fresh run folder by
    default) and is returned read back; attendance is not touched.
    """
    t = Tables(spark, base_dir)
    out = f"{out_root or new_run_dir(spark, 'apply_employee_requests')}/employees"
    write_replacing(M.apply_employee_requests(t.employees, t.employee_requests), out)
    return spark.read.schema(schemas.EMPLOYEES).parquet(out)


# --- merge previews ------------------------------------------------------------------------


def attendance_sync_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.attendance_sync_counts(t.attendance, I.split_invalid_attendance(_normalized(t)))


def leave_sync_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted and updated request rows, and balance rows and cleared employees, of the landed pages."""
    t = Tables(spark, base_dir)
    rows = I.explode_leave_requests(PG.leave_request_records(t.leave_request_pages))
    return M.leave_sync_counts(t.leave_requests, rows, PG.leave_balance_records(t.leave_balance_pages))


def leave_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.leave_balance_history(t.leave_balances, PG.leave_balance_records(t.leave_balance_pages))


def late_correction_plan(attendance: DataFrame, employees: DataFrame, converted: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Valid converted records marked ``applied`` when their date is inside the employee's refresh window."""
    windows = E.refresh_windows(employees, attendance, as_of)
    valid = converted.where("valid")
    j = valid.join(windows, "employee_id", "left")
    applied = F.coalesce(
        F.col("attendance_date").between(F.col("window_start"), F.col("window_end")), F.lit(False)
    )
    return j.withColumn("applied", applied)


# --- the same results in SQL ------------------------------------------------------------


def records_sql(table: str, succeeded_only: bool = False) -> str:
    """SQL for one row per element of a page table's ``data``, with its 0-based position."""
    ok = "succeeded AND " if succeeded_only else ""
    return (
        f"SELECT file_name, CAST(position AS INTEGER) AS position, rec FROM ("
        f"SELECT file_name, unnest(range(len(data))) AS position, unnest(data) AS rec FROM {table} "
        f"WHERE {ok}data IS NOT NULL)"
    )


def iso_date_sql(c: str) -> str:
    """SQL for the date before the first ``T`` of a text, NULL unless YYYY-MM-DD and valid."""
    head = f"split_part({c}, 'T', 1)"
    return f"CASE WHEN regexp_matches({head}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast({head} AS DATE) END"


def instant_sql(c: str) -> str:
    """SQL for an ISO instant text as TIMESTAMPTZ (UTC when it has no zone), NULL if unparsable."""
    t = f"trim({c})"
    zoned = f"CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {t} ELSE {t} || 'Z' END"
    return f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({zoned} AS TIMESTAMPTZ) END"


def local_sql(c: str) -> str:
    """SQL for an ISO instant as local wall-clock time (UTC + 05:30, whole seconds)."""
    return f"date_trunc('second', ({instant_sql(c)} AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE)"


def hours_sql(c: str) -> str:
    return f"coalesce(try_cast({c} AS DECIMAL(12,6)), CAST(0 AS DECIMAL(12,6)))"


READ_ATTENDANCE_PAGES_SQL = f"""
SELECT file_name, position, rec.id, rec.employeeIdentifier, rec.attendanceDate, rec.shiftStartTime, rec.shiftEndTime,
       rec.shiftDuration, rec.firstInOfTheDay."timestamp" AS first_in_text, rec.lastOutOfTheDay."timestamp" AS last_out_text,
       rec.totalGrossHours, rec.totalBreakDuration, rec.totalEffectiveHours, rec.totalEffectiveOvertimeDuration
FROM ({records_sql('attendance_pages', succeeded_only=True)})
"""

READ_EMPLOYEE_PAGES_SQL = f"""
SELECT file_name, position, rec.id, rec.firstName, rec.lastName, rec.displayName, rec.joiningDate,
       rec.resignationSubmittedDate, list_transform(rec.groups, lambda g: g.groupType) AS group_types,
       list_transform(rec.groups, lambda g: g.title) AS group_titles, rec.reportsTo.firstName AS manager_first,
       rec.reportsTo.lastName AS manager_last, rec.jobTitle.title AS job_title, rec.department.name AS department,
       rec.departmentName, rec.workLocation.id AS work_location_id, rec.workLocation.name AS work_location_name,
       rec.workPhone, rec.mobilePhone
FROM ({records_sql('employee_pages')})
"""

READ_LEAVE_REQUEST_PAGES_SQL = f"""
SELECT file_name, position, rec.employeeIdentifier, rec.employeeNumber, rec.fromDate, rec.toDate, rec.note,
       rec.status, rec.selection
FROM ({records_sql('leave_request_pages')})
"""

READ_LEAVE_BALANCE_PAGES_SQL = f"""
SELECT file_name, position, rec.employeeIdentifier, rec.employeeNumber, rec.employeeName, rec.leaveBalance
FROM ({records_sql('leave_balance_pages')})
"""

ACTIVE_EMPLOYEE_RECORDS_SQL = f"""
SELECT file_name, position, rec.id AS employee_id FROM ({records_sql('employee_pages')})
WHERE rec.resignationSubmittedDate IS NULL
"""

_NZ = "nullif({}, '')"


def _nz(c: str) -> str:
    return _NZ.format(c)


FLATTEN_EMPLOYEES_SQL = f"""
WITH r AS ({records_sql('employee_pages')}),
g AS (SELECT *, list_filter(rec.groups, lambda x: x.groupType = 2)[1] AS g2, list_filter(rec.groups, lambda x: x.groupType = 3)[1] AS g3,
             list_filter(rec.groups, lambda x: x.groupType = 4)[1] AS g4 FROM r)
SELECT file_name, position, {_nz('rec.id')} AS employee_id, {_nz('rec.displayName')} AS name,
       coalesce({_nz('g2.title')}, {_nz('rec.department.name')}, {_nz('rec.departmentName')}) AS division,
       coalesce({_nz('g2.title')}, {_nz('rec.department.name')}, {_nz('rec.departmentName')}) AS group_name,
       coalesce({_nz('g3.id')}, {_nz('rec.workLocation.id')}) AS location_id,
       coalesce({_nz('g3.title')}, {_nz('rec.workLocation.name')}) AS location_name,
       {_nz('g4.title')} AS machine, {_nz('rec.jobTitle.title')} AS jobtitle,
       coalesce({_nz('rec.mobilePhone')}, {_nz('rec.workPhone')}) AS phone,
       CASE WHEN rec.reportsTo IS NOT NULL THEN
         nullif(trim(concat_ws(' ', {_nz('rec.reportsTo.firstName')}, {_nz('rec.reportsTo.lastName')})), '') END AS manager_name,
       {iso_date_sql(_nz('rec.joiningDate'))} AS joining_date
FROM g
"""

EXPLODE_LEAVE_REQUESTS_SQL = f"""
WITH r AS ({records_sql('leave_request_pages')}),
e AS (SELECT file_name, position, rec, CAST(entry AS INTEGER) AS entry, sel FROM (
        SELECT file_name, position, rec, unnest(range(len(rec.selection))) AS entry, unnest(rec.selection) AS sel
        FROM r WHERE rec.selection IS NOT NULL))
SELECT file_name, position, entry,
       md5(coalesce(rec.employeeIdentifier, 'null') || '_' || coalesce(rec.fromDate, 'null') || '_'
           || coalesce(sel.leaveTypeName, 'null')) AS id,
       rec.employeeIdentifier AS employee_identifier, rec.employeeNumber AS employee_number,
       {iso_date_sql('rec.fromDate')} AS from_date, {iso_date_sql('rec.toDate')} AS to_date,
       sel.leaveTypeName AS leave_type_name, sel."count" AS leave_days, nullif(rec.note, '') AS reason, rec.status
FROM e
"""

EXPLODE_LEAVE_BALANCES_SQL = f"""
WITH r AS ({records_sql('leave_balance_pages')})
SELECT file_name, position, CAST(entry AS INTEGER) AS entry, rec.employeeIdentifier AS employee_identifier,
       rec.employeeNumber AS employee_number, rec.employeeName AS employee_name, b.leaveTypeName AS leave_type_name,
       b.availableBalance AS available_balance
FROM (SELECT file_name, position, rec, unnest(range(len(rec.leaveBalance))) AS entry, unnest(rec.leaveBalance) AS b
      FROM r WHERE rec.leaveBalance IS NOT NULL)
"""

LEAVE_BALANCE_HISTORY_SQL = f"""
WITH r AS ({records_sql('leave_balance_pages')})
SELECT CAST(NULL AS VARCHAR) AS as_of_file, employee_identifier, leave_type_name, available_balance FROM leave_balances
UNION ALL
SELECT file_name, rec.employeeIdentifier, b.leaveTypeName, b.availableBalance
FROM (SELECT file_name, rec, unnest(rec.leaveBalance) AS b FROM r WHERE len(rec.leaveBalance) > 0)
UNION ALL
SELECT file_name, rec.employeeIdentifier, NULL, NULL FROM r WHERE coalesce(len(rec.leaveBalance), 0) = 0
"""

LIST_EMPLOYEES_SQL = """
SELECT id, employee_id, name, floor, division, machine, jobtitle, offdays FROM employees
WHERE lower(trim(floor)) = '1st floor'
"""

EMPLOYEE_BY_ID_SQL = "SELECT id, employee_id, name, floor, division FROM employees WHERE id % 97 = 0"

EMPLOYEES_BY_MACHINE_SQL = """
SELECT id, employee_id, name, machine FROM employees
WHERE CASE lower(trim(machine)) WHEN 'ryobi2' THEN 'ryobi 2' WHEN 'ryobi3' THEN 'ryobi 3' ELSE lower(trim(machine)) END = 'komori'
"""

SYNCABLE_EMPLOYEES_SQL = """
SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL AND employee_id <> ''
"""

REFRESH_WINDOWS_SQL = f"""
SELECT s.employee_id,
       CASE WHEN EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = s.employee_id
                         AND a.attendance_date = DATE '2024-03-24') THEN DATE '2024-03-23' ELSE DATE '2024-03-10' END
         AS window_start,
       DATE '2024-03-24' AS window_end
FROM ({SYNCABLE_EMPLOYEES_SQL}) s
"""

CANONICAL_DIVISIONS_SQL = """
SELECT division, coalesce(CASE lower(trim(division))
  WHEN 'accounts' THEN 'Accounts' WHEN 'admin' THEN 'Admin' WHEN 'admin accounts' THEN 'Admin Accounts'
  WHEN 'ctp' THEN 'CTP' WHEN 'data entry' THEN 'Data Entry' WHEN 'fabricator' THEN 'Fabricator'
  WHEN 'hr admin' THEN 'HR Admin' WHEN 'personal accounts' THEN 'Personal Accounts'
  WHEN 'post press' THEN 'Post Press' WHEN 'pre press' THEN 'Pre Press'
  WHEN 'press, post press' THEN 'Press, Post Press' WHEN 'proof dept' THEN 'Proof Dept'
  WHEN 'silk screen' THEN 'Silk Screen' END, division) AS canonical, count(*) AS rows
FROM employees GROUP BY division
"""

NORMALIZED_ATTENDANCE_SQL = f"""
WITH r AS ({READ_ATTENDANCE_PAGES_SQL}),
o AS (SELECT DISTINCT employee_id, d FROM (
        SELECT employee_id, lower(trim(unnest(string_split(offdays, ',')))) AS d
        FROM employees WHERE employee_id IS NOT NULL AND offdays IS NOT NULL) WHERE d <> ''),
n AS (
  SELECT file_name, position, id, employeeIdentifier AS employee_id, {iso_date_sql('attendanceDate')} AS attendance_date,
         {local_sql('shiftStartTime')} AS shift_start, {local_sql('shiftEndTime')} AS shift_end,
         {hours_sql('shiftDuration')} AS shift_duration,
         {local_sql('first_in_text')} AS first_in_of_the_day_time, {local_sql('last_out_text')} AS last_out_of_the_day_time,
         {hours_sql('totalGrossHours')} AS total_gross_hours, {hours_sql('totalBreakDuration')} AS total_break_duration,
         {hours_sql('totalEffectiveHours')} AS total_effective_hours,
         {hours_sql('totalEffectiveOvertimeDuration')} AS total_effective_overtime_duration,
         CAST(coalesce(greatest(0, floor((epoch_us({instant_sql('first_in_text')}) - epoch_us({instant_sql('shiftStartTime')}))
                                          / 60000000)), 0) AS BIGINT) AS late_minutes
  FROM r)
SELECT file_name, position, id, n.employee_id, attendance_date, shift_start, shift_end, shift_duration,
       first_in_of_the_day_time, last_out_of_the_day_time, total_gross_hours, total_break_duration, total_effective_hours,
       total_effective_overtime_duration,
       CAST(greatest(shift_duration - total_effective_hours, 0) AS DECIMAL(12,6)) AS total_undertime,
       EXISTS (SELECT 1 FROM o WHERE o.employee_id = n.employee_id AND o.d = lower(dayname(n.attendance_date))) AS is_offday,
       late_minutes
FROM n
"""

SPLIT_INVALID_ATTENDANCE_SQL = f"""
WITH n AS ({NORMALIZED_ATTENDANCE_SQL})
SELECT file_name, position, id, employee_id,
       shift_start IS NOT NULL AND shift_end IS NOT NULL AS valid,
       CASE WHEN shift_start IS NULL THEN 'shift_start' WHEN shift_end IS NULL THEN 'shift_end' END AS reason
FROM n
"""

ATTENDANCE_SYNC_COUNTS_SQL = f"""
WITH n AS ({NORMALIZED_ATTENDANCE_SQL}),
v AS (SELECT *, row_number() OVER (PARTITION BY employee_id, attendance_date ORDER BY file_name, position) AS rn
      FROM n WHERE shift_start IS NOT NULL AND shift_end IS NOT NULL),
k AS (SELECT v.rn = 1 AND NOT EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = v.employee_id
                                       AND a.attendance_date = v.attendance_date) AS is_new FROM v)
SELECT (SELECT count(*) FROM k WHERE is_new) AS new_count, (SELECT count(*) FROM k WHERE NOT is_new) AS updated_count,
       (SELECT count(*) FROM n WHERE shift_start IS NULL OR shift_end IS NULL) AS rejected_count
"""

LEAVE_SYNC_COUNTS_SQL = f"""
WITH x AS ({EXPLODE_LEAVE_REQUESTS_SQL}),
v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, position, entry) AS rn FROM x),
k AS (SELECT rn = 1 AND id NOT IN (SELECT id FROM leave_requests) AS is_new FROM v),
r AS ({records_sql('leave_balance_pages')}),
l AS (SELECT * FROM (SELECT rec, row_number() OVER (PARTITION BY rec.employeeIdentifier ORDER BY file_name DESC, position DESC) AS rn
                     FROM r WHERE rec.employeeIdentifier IS NOT NULL) WHERE rn = 1)
SELECT (SELECT count(*) FROM k WHERE is_new) AS inserted, (SELECT count(*) FROM k WHERE NOT is_new) AS updated,
       (SELECT CAST(coalesce(sum(coalesce(len(rec.leaveBalance), 0)), 0) AS BIGINT) FROM l) AS balance_rows,
       (SELECT count(*) FROM l WHERE coalesce(len(rec.leaveBalance), 0) = 0) AS cleared_employees
"""

ATTENDANCE_FEED_QUALITY_SQL = f"""
WITH r AS ({READ_ATTENDANCE_PAGES_SQL}),
per AS (SELECT file_name, count(*) AS records,
               count(*) FILTER (WHERE {instant_sql('shiftStartTime')} IS NULL OR {instant_sql('shiftEndTime')} IS NULL) AS rejected,
               count(*) - count(DISTINCT coalesce(id, chr(0))) AS repeated,
               count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employeeIdentifier))
                 AS unknown_employee,
               count(*) FILTER (WHERE (first_in_text IS NOT NULL AND {instant_sql('first_in_text')} IS NULL)
                                   OR (last_out_text IS NOT NULL AND {instant_sql('last_out_text')} IS NULL)) AS bad_punch
        FROM r GROUP BY file_name)
SELECT p.file_name, p.succeeded, coalesce(records, 0) AS records, coalesce(rejected, 0) AS rejected,
       coalesce(repeated, 0) AS repeated, coalesce(unknown_employee, 0) AS unknown_employee, coalesce(bad_punch, 0) AS bad_punch
FROM attendance_pages p LEFT JOIN per USING (file_name)
"""

# Whitespace as the name rules define it, in DuckDB's regular-expression syntax.
_WS_SQL = r"[\s\x{0b}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]+"


def name_key_sql(c: str) -> str:
    """SQL for the matching key of a name: trimmed, lower-cased, spaces collapsed, ASCII word characters kept."""
    trimmed = f"regexp_replace({c}, '^{_WS_SQL}|{_WS_SQL}$', '', 'g')"
    collapsed = f"regexp_replace(lower({trimmed}), '{_WS_SQL}', ' ', 'g')"
    return f"coalesce(regexp_replace({collapsed}, '[^A-Za-z0-9_ ]', '', 'g'), '')"


def fold_name_sql(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '{_WS_SQL}', ' ', 'g'))"


_FEED_FIRST = f"""SELECT rec.id AS fid, first(rec.displayName ORDER BY file_name, position) AS dn,
         first(file_name ORDER BY file_name, position) AS ff, first(position ORDER BY file_name, position) AS fp
  FROM ({records_sql('employee_pages')}) WHERE rec.id IS NOT NULL GROUP BY rec.id"""

MATCH_BY_NAME_SQL = f"""
WITH c AS (SELECT id, name, {name_key_sql('name')} AS key FROM employees WHERE employee_id IS NULL OR employee_id = ''),
f AS (SELECT fid, {name_key_sql('dn')} AS key, ff, fp FROM ({_FEED_FIRST})
      WHERE fid NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)),
cn AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY id) AS k FROM c WHERE key <> ''),
fn AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ff, fp) AS k FROM f WHERE key <> '')
SELECT cn.id, cn.name, fn.fid AS matched_employee_id FROM cn JOIN fn ON cn.key = fn.key AND cn.k = fn.k
"""

MATCH_NAME_VARIANTS_SQL = f"""
WITH f AS ({_FEED_FIRST})
SELECT e.id, e.name, f.fid AS feed_employee_id, f.dn AS feed_name
FROM employees e JOIN f ON {fold_name_sql('e.name')} = {fold_name_sql('f.dn')}
WHERE {fold_name_sql('e.name')} <> ''
"""


def employee_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of suspect employee rows per check, to monitor the HR table."""
    return E.employee_data_quality(Tables(spark, base_dir).employees)


EMPLOYEE_DATA_QUALITY_SQL = """
WITH e AS (SELECT *, list_transform(string_split(offdays, ','), lambda x: lower(trim(x))) AS entries FROM employees),
c AS (SELECT
  count(*) FILTER (WHERE employee_id IS NULL) AS missing_employee_id,
  count(*) FILTER (WHERE employee_id = '') AS empty_employee_id,
  count(*) FILTER (WHERE trim(division) <> '' AND lower(trim(division)) NOT IN ('accounts', 'admin', 'admin accounts',
    'ctp', 'data entry', 'fabricator', 'hr admin', 'personal accounts', 'post press', 'pre press', 'press, post press',
    'proof dept', 'silk screen')) AS unknown_division,
  count(*) FILTER (WHERE len(list_filter(entries, lambda x: x <> '' AND x NOT IN ('monday', 'tuesday', 'wednesday',
    'thursday', 'friday', 'saturday', 'sunday'))) > 0) AS unmatched_offday,
  count(*) FILTER (WHERE regular_shift_start = '00:00:00' AND regular_shift_end = '00:00:00') AS new_hire_shift,
  count(*) FILTER (WHERE jobtitle IS NULL OR trim(jobtitle) = '') AS blank_job_title
  FROM e),
s AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows FROM (
        SELECT employee_id, count(*) AS n FROM employees WHERE employee_id IS NOT NULL AND employee_id <> ''
        GROUP BY employee_id))
SELECT 'missing_employee_id' AS "check", missing_employee_id AS rows FROM c
UNION ALL SELECT 'empty_employee_id', empty_employee_id FROM c
UNION ALL SELECT 'unknown_division', unknown_division FROM c
UNION ALL SELECT 'unmatched_offday', unmatched_offday FROM c
UNION ALL SELECT 'new_hire_shift', new_hire_shift FROM c
UNION ALL SELECT 'blank_job_title', blank_job_title FROM c
UNION ALL SELECT 'shared_employee_id', CAST(rows AS BIGINT) FROM s
"""

ATTENDANCE_BACKFILL_RANGES_SQL = f"""
WITH b AS (SELECT min(attendance_date) AS f, max(attendance_date) AS l FROM attendance),
e AS (SELECT s.employee_id, coalesce(min(a.attendance_date), (SELECT f FROM b)) AS f,
             CASE WHEN max(a.attendance_date) = (SELECT l FROM b) THEN 1 ELSE 14 END AS back
      FROM ({SYNCABLE_EMPLOYEES_SQL}) s LEFT JOIN attendance a ON a.employee_id = s.employee_id GROUP BY s.employee_id),
d AS (SELECT employee_id, back, CAST(unnest(generate_series(f, (SELECT l FROM b), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
m AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY day) AS INTEGER) AS island FROM d
      WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = d.employee_id AND a.attendance_date = d.day))
SELECT employee_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days,
       count(*) FILTER (WHERE day < (SELECT l FROM b) - CAST(back AS INTEGER)) AS days_out_of_reach
FROM m GROUP BY employee_id, island
"""
