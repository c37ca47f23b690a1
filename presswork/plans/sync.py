"""Writing jobs: streaming syncs, the scheduled HR run and report exports.

Each job writes under a fresh folder in the session's work folder (the shared
``spark.checkpoint.dir``) and returns the written result read back, so the
caller sees exactly what other readers will see.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork import schemas
from presswork.operators import ingest as I
from presswork.operators import merge as M
from presswork.plans import ingest as G
from presswork.plans import production as P
from presswork.session import new_run_dir
from presswork.sources import pages as PG
from presswork.sources.export import export_report, write_replacing
from presswork.sources.tables import Tables
from presswork.streaming import stats as ST
from presswork.streaming import sync as SY
from presswork.streaming.store import VersionedTable, in_values

log = logging.getLogger(__name__)


def sync_attendance(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge the landed attendance pages into attendance; the resulting table."""
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "sync_attendance")
    table, _ = SY.sync_attendance(spark, t.path("attendance_pages"), t.employees, t.attendance, out)
    return table


def sync_employees(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "sync_employees")
    table, _ = SY.sync_employees(spark, t.path("employee_pages"), t.employees, out)
    return table


def sync_leave_requests(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "sync_leave_requests")
    table, _ = SY.sync_leave_requests(spark, t.path("leave_request_pages"), t.leave_requests, out)
    return table


def sync_leave_balances(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "sync_leave_balances")
    table, _ = SY.sync_leave_balances(spark, t.path("leave_balance_pages"), t.leave_balances, out)
    return table


def sync_leave(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "sync_leave")
    return SY.sync_leave(
        spark, t.path("leave_request_pages"), t.leave_requests, t.path("leave_balance_pages"), t.leave_balances, out
    )


HR_RUN_SCHEMA = "table_name string, rows bigint, changed bigint, succeeded boolean"


def hr_sync_run(
    spark: SparkSession, base_dir: str, out_root: str | None = None, parallel: int = 3, max_files: int = 1_000_000
) -> DataFrame:
    """The scheduled HR run: employees, then attendance against them, then leave.

    Every step is a streaming sync with its own checkpoint under ``out_root``:
    a stopped run resumes with the steps' unprocessed files, and a second run
    on the same landed files processes nothing and changes nothing. Employees
    go first because attendance off-days read them; attendance and the two
    leave feeds then run as concurrent streaming queries. Each merge counts the
    rows it changes as it writes them; up to ``max_files`` files are one merge, in
    which a row counts once. A failing step leaves its table at its last committed batch and is
    reported with ``succeeded`` false; the other steps go on.
    """
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "hr_sync_run")

    def step(name: str, table: DataFrame, store, sync, *sources) -> tuple[str, int, int, bool]:
        try:
            changed, done = sync(spark, t.path(sources[0]), *sources[1:], table, out, max_files=max_files)[1].total("changed"), True
        except Exception:
            log.exception("the sync of %s failed", name)
            changed, done = 0, False
        return name, store(spark, out).current(table).count(), changed, done

    rows = [step("employees", t.employees, SY.employees_store, SY.sync_employees, "employee_pages")]
    employees = SY.employees_store(spark, out).current(t.employees)
    later = [
        ("attendance", t.attendance, SY.attendance_store, SY.sync_attendance, "attendance_pages", employees),
        ("leave_requests", t.leave_requests, SY.leave_requests_store, SY.sync_leave_requests, "leave_request_pages"),
        ("leave_balances", t.leave_balances, SY.leave_balances_store, SY.sync_leave_balances, "leave_balance_pages"),
    ]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows += pool.map(lambda args: step(*args), later)
    return spark.createDataFrame(rows, HR_RUN_SCHEMA)


def apply_late_corrections(spark: SparkSession, base_dir: str, as_of="2024-03-31", out_root: str | None = None) -> DataFrame:
    """Apply restated records inside each employee's refresh window; list every valid record.

    The decision per record is computed once and written to
    ``out_root/records``; the merged attendance table (only touched dates
    rewritten) goes to ``out_root/attendance`` and the records set aside to
    ``out_root/out_of_range``, both derived from that written table.
    """
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "apply_late_corrections")
    converted = I.split_invalid_attendance(
        I.normalize_attendance(PG.attendance_records(t.attendance_pages), t.employees)
    )
    plan = G.late_correction_plan(t.attendance, t.employees, converted, as_of)
    write_replacing(plan.drop("window_start", "window_end", "reason", "valid"), f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    store = VersionedTable(spark, f"{out}/attendance", schemas.ATTENDANCE, "attendance_date")
    applied = records.where("applied")
    touched = applied.select("attendance_date").distinct()
    rows = t.attendance.where(in_values("attendance_date", [r["attendance_date"] for r in touched.collect()]))
    store.write(M.upsert_attendance(rows, applied), 0, touched)
    write_replacing(records.where(~F.col("applied")), f"{out}/out_of_range")
    return records.select("id", "employee_id", "attendance_date", "file_name", "applied")


def export_machine_idle_report(
    spark: SparkSession, base_dir: str, lo=P.LO, hi=P.HI, out_path: str | None = None
) -> DataFrame:
    """Write the machine idle report as JSON lines (NULL fields kept); the rows written."""
    out = out_path or f"{new_run_dir(spark, 'machine_idle_report')}/report"
    export_report(P.machine_idle(spark, base_dir, lo, hi), out, "json")
    return spark.read.schema(
        "machine string, run_hours double, down_hours double, productive_hours double, crew_hours double, "
        "crew_count bigint, idle_count bigint"
    ).json(out)


def attendance_stream_stats(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "attendance_stream_stats")
    return ST.attendance_stream_stats(spark, t.path("attendance_pages"), t.employees, out)


def machine_daily_runtime(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "machine_daily_runtime")
    return ST.machine_daily_runtime(spark, t.path("passes"), out)


# --- the same results in SQL ------------------------------------------------------------

_ATT_COLS = ", ".join(schemas.ATTENDANCE_COLUMNS)

SYNC_ATTENDANCE_SQL = f"""
WITH n AS ({G.NORMALIZED_ATTENDANCE_SQL}),
u AS (SELECT 0 AS p, CAST(NULL AS VARCHAR) AS f, CAST(NULL AS INTEGER) AS q, {_ATT_COLS} FROM attendance
      UNION ALL
      SELECT 1, file_name, position, {_ATT_COLS} FROM n WHERE shift_start IS NOT NULL AND shift_end IS NOT NULL)
SELECT {_ATT_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id, attendance_date ORDER BY p DESC, f DESC, q DESC) AS rk FROM u)
WHERE rk = 1
"""

APPLY_LATE_CORRECTIONS_SQL = f"""
WITH n AS ({G.NORMALIZED_ATTENDANCE_SQL}),
w AS (SELECT s.employee_id,
             CASE WHEN EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = s.employee_id
                               AND a.attendance_date = DATE '2024-03-31') THEN DATE '2024-03-30' ELSE DATE '2024-03-17' END
               AS lo
      FROM ({G.SYNCABLE_EMPLOYEES_SQL}) s)
SELECT n.id, n.employee_id, n.attendance_date, n.file_name,
       coalesce(n.attendance_date BETWEEN w.lo AND DATE '2024-03-31', false) AS applied
FROM n LEFT JOIN w ON w.employee_id = n.employee_id
WHERE n.shift_start IS NOT NULL AND n.shift_end IS NOT NULL
"""

ATTENDANCE_STREAM_STATS_SQL = f"""
WITH n AS ({G.NORMALIZED_ATTENDANCE_SQL}),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id, attendance_date ORDER BY file_name DESC, position DESC) AS rk
        FROM n WHERE shift_start IS NOT NULL AND shift_end IS NOT NULL) WHERE rk = 1)
SELECT attendance_date, count(*) AS records,
       count(*) FILTER (WHERE first_in_of_the_day_time IS NOT NULL) AS present,
       count(*) FILTER (WHERE first_in_of_the_day_time IS NULL AND NOT coalesce(is_offday, false)) AS absent,
       count(*) FILTER (WHERE coalesce(first_in_of_the_day_time > shift_start, false)) AS late,
       count(*) FILTER (WHERE first_in_of_the_day_time IS NOT NULL AND last_out_of_the_day_time IS NULL) AS no_clock_out
FROM l GROUP BY attendance_date
"""

SYNC_LEAVE_REQUESTS_SQL = f"""
WITH x AS ({G.EXPLODE_LEAVE_REQUESTS_SQL}),
u AS (SELECT 0 AS p, CAST(NULL AS VARCHAR) AS f, CAST(NULL AS INTEGER) AS q, CAST(NULL AS INTEGER) AS e, id,
             employee_identifier, employee_number, from_date, to_date, leave_type_name, leave_days, reason, status
      FROM leave_requests
      UNION ALL
      SELECT 1, file_name, position, entry, id, employee_identifier, employee_number, from_date, to_date,
             leave_type_name, leave_days, reason, status
      FROM x)
SELECT id, first(employee_identifier ORDER BY p, f, q, e) AS employee_identifier,
       first(employee_number ORDER BY p, f, q, e) AS employee_number, first(from_date ORDER BY p, f, q, e) AS from_date,
       first(to_date ORDER BY p, f, q, e) AS to_date, first(leave_type_name ORDER BY p, f, q, e) AS leave_type_name,
       last(leave_days ORDER BY p, f, q, e) AS leave_days, last(reason ORDER BY p, f, q, e) AS reason,
       last(status ORDER BY p, f, q, e) AS status
FROM u GROUP BY id
"""

SYNC_LEAVE_BALANCES_SQL = f"""
WITH r AS ({G.records_sql('leave_balance_pages')}),
l AS (SELECT rec FROM (
        SELECT rec, row_number() OVER (PARTITION BY rec.employeeIdentifier ORDER BY file_name DESC, position DESC) AS rn
        FROM r WHERE rec.employeeIdentifier IS NOT NULL) WHERE rn = 1)
SELECT employee_identifier, employee_number, employee_name, leave_type_name, available_balance FROM leave_balances
WHERE employee_identifier NOT IN (SELECT rec.employeeIdentifier FROM l)
UNION ALL
SELECT rec.employeeIdentifier, rec.employeeNumber, rec.employeeName, b.leaveTypeName, b.availableBalance
FROM (SELECT rec, unnest(rec.leaveBalance) AS b FROM l WHERE len(rec.leaveBalance) > 0)
"""

SYNC_LEAVE_SQL = f"""
WITH x AS ({G.EXPLODE_LEAVE_REQUESTS_SQL}),
rb AS ({G.records_sql('leave_balance_pages')}),
l AS (SELECT rec FROM (
        SELECT rec, row_number() OVER (PARTITION BY rec.employeeIdentifier ORDER BY file_name DESC, position DESC) AS rn
        FROM rb WHERE rec.employeeIdentifier IS NOT NULL) WHERE rn = 1)
SELECT 'requests' AS feed, (SELECT count(*) FROM x) AS rows_written, 0 AS failed_records, true AS succeeded
UNION ALL
SELECT 'balances', (SELECT CAST(coalesce(sum(coalesce(len(rec.leaveBalance), 0)), 0) AS BIGINT) FROM l),
       (SELECT count(*) FROM rb WHERE rec.employeeIdentifier IS NULL), true
"""

MACHINE_DAILY_RUNTIME_SQL = f"""
SELECT {P.machine_key_sql('machine_used')} AS machine, CAST(pass_start AS DATE) AS day, count(*) AS passes,
       CAST(sum(coalesce(pass_minutes, 0)) AS BIGINT) AS pass_minutes, count(*) FILTER (WHERE pass_stop IS NULL) AS open_passes
FROM passes WHERE machine_used IS NOT NULL GROUP BY 1, 2
"""

_SETTABLE = [c for c in schemas.EMPLOYEE_COLUMNS if c not in ("id", "employee_id")]
_TYPES = {f.name: f.dataType.simpleString().upper() for f in schemas.EMPLOYEES.fields}


def _patched_sql(c: str) -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM last_update l WHERE l.employee_id = e.employee_id AND l.col = '{c}') "
        f"THEN (SELECT try_cast(l.value AS {_TYPES[c]}) FROM last_update l WHERE l.employee_id = e.employee_id "
        f"AND l.col = '{c}') ELSE e.{c} END AS {c}"
    )


def _created_sql(c: str) -> str:
    named = f"list_filter(fields, lambda f: f.name = '{c}')"
    return f"try_cast(CASE WHEN len({named}) > 0 THEN {named}[-1].value END AS {_TYPES[c]}) AS {c}"


APPLY_EMPLOYEE_REQUESTS_SQL = f"""
WITH upd AS (SELECT employee_id, requested_at, request_id, f.name AS col, f.value AS value FROM (
               SELECT employee_id, requested_at, request_id, unnest(fields) AS f FROM employee_requests
               WHERE action = 'update' AND employee_id IS NOT NULL AND employee_id <> '')),
last_update AS (SELECT employee_id, col, last(value ORDER BY requested_at, request_id) AS value FROM upd
                WHERE col IN ({", ".join(f"'{c}'" for c in _SETTABLE)}) GROUP BY employee_id, col),
kept AS (SELECT * FROM employees e WHERE NOT EXISTS (
           SELECT 1 FROM employee_requests r WHERE r.action = 'delete' AND r.employee_id = e.employee_id)),
top AS (SELECT coalesce(max(id), 0) AS m FROM employees)
SELECT id, employee_id, {", ".join(_patched_sql(c) for c in _SETTABLE)} FROM kept e
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY requested_at, request_id), CAST(NULL AS VARCHAR),
       {", ".join(_created_sql(c) for c in _SETTABLE)}
FROM employee_requests WHERE action = 'create'
"""

_SYNCED = ("name", "jobtitle", "joining_date", "manager_name", "group_name", "division", "location_id", "location_name", "phone")

SYNC_EMPLOYEES_SQL = f"""
WITH f AS (SELECT x.* FROM ({G.FLATTEN_EMPLOYEES_SQL}) x
           JOIN ({G.ACTIVE_EMPLOYEE_RECORDS_SQL}) a USING (file_name, position)
           WHERE x.employee_id IS NOT NULL),
lat AS (SELECT employee_id, {", ".join(f"last({c} ORDER BY file_name, position) AS {c}" for c in _SYNCED)},
               last(machine ORDER BY file_name, position) FILTER (WHERE machine IS NOT NULL) AS new_machine,
               first(file_name ORDER BY file_name, position) AS ff, first(position ORDER BY file_name, position) AS fp
        FROM f GROUP BY employee_id),
top AS (SELECT coalesce(max(id), 0) AS m FROM employees)
SELECT e.id, e.employee_id,
       CASE WHEN l.employee_id IS NOT NULL THEN l.name ELSE e.name END AS name, e.floor,
       CASE WHEN l.employee_id IS NOT NULL THEN l.division ELSE e.division END AS division,
       coalesce(l.new_machine, e.machine) AS machine,
       CASE WHEN l.employee_id IS NOT NULL THEN l.jobtitle ELSE e.jobtitle END AS jobtitle,
       e.regular_shift_start, e.regular_shift_end, e.offdays,
       CASE WHEN l.employee_id IS NOT NULL THEN l.joining_date ELSE e.joining_date END AS joining_date,
       CASE WHEN l.employee_id IS NOT NULL THEN l.manager_name ELSE e.manager_name END AS manager_name,
       CASE WHEN l.employee_id IS NOT NULL THEN l.group_name ELSE e.group_name END AS group_name,
       CASE WHEN l.employee_id IS NOT NULL THEN l.location_id ELSE e.location_id END AS location_id,
       CASE WHEN l.employee_id IS NOT NULL THEN l.location_name ELSE e.location_name END AS location_name,
       CASE WHEN l.employee_id IS NOT NULL THEN l.phone ELSE e.phone END AS phone
FROM employees e LEFT JOIN lat l ON l.employee_id = e.employee_id
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY ff, fp, employee_id), employee_id, name, NULL, division,
       new_machine, jobtitle, '00:00:00', '00:00:00', NULL, joining_date, manager_name, group_name, location_id,
       location_name, phone
FROM lat WHERE employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
"""
