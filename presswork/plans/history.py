"""Jobs that keep histories of the HR feeds as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.operators.history import TRACKED
from presswork.plans import ingest as G
from presswork.session import new_run_dir
from presswork.sources.tables import Tables
from presswork.streaming import history as ST


def employee_history(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Who worked where, under whom and as what, from which employee sweep to which.

    With a fixed ``out_root``, each run takes up only the pages landed since the last.
    """
    t = Tables(spark, base_dir)
    out = out_root or new_run_dir(spark, "employee_history")
    return ST.employee_history(spark, t.path("employee_pages"), t.employees, out)


def leave_request_timeline(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """How each leave request went from its first read to its latest: status, status changes and end date.

    With a fixed ``out_root``, each run takes up only the pages landed since the last.
    """
    out = out_root or new_run_dir(spark, "leave_request_timeline")
    return ST.leave_request_timeline(spark, Tables(spark, base_dir).path("leave_request_pages"), out)


# --- the same results in SQL ------------------------------------------------------------

_ORDER = "PARTITION BY employee_id ORDER BY file_name NULLS FIRST, position"
_OTHERS = [c for c in TRACKED if c != "machine"]

EMPLOYEE_HISTORY_SQL = f"""
WITH stored AS (
  SELECT employee_id, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS INTEGER) AS position, {", ".join(TRACKED)}
  FROM employees WHERE employee_id <> '' QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY id) = 1),
fed AS (
  SELECT x.employee_id, file_name, position, {", ".join(f"x.{c}" for c in TRACKED)}
  FROM ({G.FLATTEN_EMPLOYEES_SQL}) x JOIN ({G.ACTIVE_EMPLOYEE_RECORDS_SQL}) USING (file_name, position)
  WHERE x.employee_id IS NOT NULL),
states AS (
  SELECT employee_id, file_name, position, {", ".join(_OTHERS)}, last_value(machine IGNORE NULLS) OVER ({_ORDER}) AS machine
  FROM (SELECT * FROM stored UNION ALL SELECT * FROM fed)),
changes AS (
  SELECT * FROM states QUALIFY row_number() OVER ({_ORDER}) = 1
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER ({_ORDER})" for c in TRACKED)})
SELECT employee_id, row_number() OVER ({_ORDER}) AS version, {", ".join(TRACKED)}, file_name AS valid_from_file,
       lead(file_name) OVER ({_ORDER}) AS valid_to_file
FROM changes
"""

_READS = "PARTITION BY id ORDER BY file_name, position, entry"

LEAVE_REQUEST_TIMELINE_SQL = f"""
WITH reads AS (
  SELECT *, row_number() OVER ({_READS}) AS no, lag(status) OVER ({_READS}) AS status_before FROM ({G.EXPLODE_LEAVE_REQUESTS_SQL}))
SELECT id, arg_min_null(employee_identifier, no) AS employee_identifier, arg_min_null(leave_type_name, no) AS leave_type_name,
       arg_min_null(from_date, no) AS from_date, count(*) AS reads, min(file_name) AS first_file, max(file_name) AS last_file,
       arg_min_null(status, no) AS first_status, arg_max_null(status, no) AS last_status,
       count(*) FILTER (WHERE no > 1 AND status IS DISTINCT FROM status_before) AS status_changes,
       arg_min_null(to_date, no) AS first_to_date, arg_max_null(to_date, no) AS last_to_date
FROM reads GROUP BY id
"""
