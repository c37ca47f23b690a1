"""Structured Streaming sync jobs: landed HR feed pages merged into the tables.

Each job reads its landing area as a file stream with a declared schema, so
every new page file is processed exactly once and a restarted job resumes
from its checkpoint. ``foreachBatch`` turns each micro-batch into a merge
whose result goes to a ``VersionedTable`` (replay-safe, see ``store``).

Records are ordered by file name and place in the file, but a file stream
hands files over by the time they were written. So every job also stores when
its records arrived, and a file that is read late never undoes a later one:
the table is the same however the files are split into micro-batches.

Landing areas are folders of JSON page files (``source_format="json"``) or
Parquet copies of page tables with a ``file_name`` column
(``source_format="parquet"``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork import schemas
from presswork.operators import ingest as I
from presswork.operators import merge as M
from presswork.sources import pages as PG
from presswork.streaming.keyed import KeyedTable
from presswork.streaming.store import VersionedTable, stream_source

log = logging.getLogger(__name__)

#: From the employees and the attendance stored so far, the dates that may change per employee.
Windows = Callable[[DataFrame, DataFrame], DataFrame]


def page_stream(
    spark: SparkSession, path: str, page_schema: T.StructType, source_format: str = "parquet", max_files: int = 1000
) -> DataFrame:
    """A stream of landed pages, one row per page, with ``file_name``.

    At most ``max_files`` new files are read per micro-batch.
    """
    if source_format == "json":
        return PG.landed_pages_stream(spark, path, page_schema, max_files)
    reader = spark.readStream.schema(page_schema).option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_source(spark, path, page_schema))


def run_available(stream: DataFrame, process, checkpoint: str, interval: str | None = None):
    """Run the merge over landed pages.

    Without ``interval`` every page landed so far is processed in micro-batches
    and the call returns when done. With an interval such as ``"5 minutes"``
    the query keeps polling the landing area and its handle is returned for
    the caller to monitor or stop.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def _frame(source) -> DataFrame:
    """A table given as a DataFrame, or as a function that reads its current state."""
    return source() if callable(source) else source


def remember_records(
    root: str, rows: DataFrame, batch_id: int, parts: list[int], key: str, order: list[str], last_with: str | None = None
) -> DataFrame:
    """Add a micro-batch to the stored records that decide a merge, and return those of its ``parts`` (see ``deciding_records``)."""
    store = KeyedTable(rows.sparkSession, root, rows.schema, key)
    none = rows.limit(0)
    known = store.current(none, before=batch_id, only=parts)
    store.write_parts(M.deciding_records(known.unionByName(rows), key, order, last_with), batch_id, parts)
    return store.current(none, before=batch_id + 1, only=parts)


def count_changes(merged: DataFrame, before: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write merged rows and return how many of them are new or differ from ``before``, counted on the way."""
    seen = Observation()
    write(M.with_changes(merged, before).observe(seen, F.count_if("changed").alias("changed")))
    return seen.get["changed"]


@dataclass
class SyncReport:
    """Counts gathered while a sync job ran (one entry per micro-batch)."""

    batches: list[dict] = field(default_factory=list)

    def total(self, key: str) -> int:
        return int(sum(b.get(key, 0) for b in self.batches))


# --- attendance --------------------------------------------------------------------------


def attendance_store(spark: SparkSession, out_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_root}/attendance", schemas.ATTENDANCE, "attendance_date", schemas.ARRIVAL)


def merge_attendance_batch(
    store: VersionedTable,
    base: DataFrame,
    employees: DataFrame,
    pages: DataFrame,
    batch_id: int,
    out_root: str,
    windows: Windows | None = None,
) -> dict:
    """Merge one micro-batch of attendance pages into the versioned table.

    Rejected records go to ``<out_root>/rejected`` with their reason, and those
    outside their employee's window to ``<out_root>/held_back``. Only the
    dates the batch touches are read back and rewritten.
    """
    people = _frame(employees)
    flagged = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(pages), people))
    inside = F.lit(True)
    if windows is not None:
        bounds = windows(people, store.current(base, before=batch_id))
        flagged = flagged.join(bounds.select("employee_id", "window_start", "window_end"), "employee_id", "left")
        inside = F.coalesce(F.col("attendance_date").between(F.col("window_start"), F.col("window_end")), F.lit(False))
    flagged = flagged.withColumn("in_window", inside).drop("window_start", "window_end").persist()
    try:
        flagged.where(~F.col("valid")).drop("in_window").write.mode("overwrite").parquet(f"{out_root}/rejected/batch_id={batch_id}")
        if windows is not None:
            held = flagged.where(F.col("valid") & ~F.col("in_window"))
            held.drop("in_window").write.mode("overwrite").parquet(f"{out_root}/held_back/batch_id={batch_id}")
        valid = flagged.where(F.col("valid") & F.col("in_window"))
        touched = valid.select("attendance_date").distinct()
        # A batch touches a handful of dates; as literals they prune the stored table's partitions.
        dates = [r["attendance_date"] for r in touched.collect()]
        touched_rows = store.current(base, before=batch_id, only=dates, beside=True)
        # Counted before the write, which is the commit: a failed count must not leave a changed table behind.
        counts = flagged.agg(
            F.count_if("valid").alias("valid"),
            F.count_if(~F.col("valid")).alias("rejected"),
            F.count_if(F.col("valid") & ~F.col("in_window")).alias("held_back"),
        ).first().asDict()
        merged = M.upsert_attendance(touched_rows, valid)
        before = touched_rows.select(*schemas.ATTENDANCE_COLUMNS)
        return counts | {"changed": count_changes(merged, before, lambda rows: store.write(rows, batch_id, touched))}
    finally:
        flagged.unpersist()


def sync_attendance(
    spark: SparkSession,
    pages_path: str,
    employees,
    attendance: DataFrame,
    out_root: str,
    source_format: str = "parquet",
    max_files: int = 1000,
    windows: Windows | None = None,
) -> tuple[DataFrame, SyncReport]:
    """Merge every landed attendance page into attendance; returns the table and counts.

    Records of failed pages are skipped, invalid ones quarantined, and the
    rest merged on (employee_id, attendance_date) with the last arrival
    winning. Re-running on the same landing area changes nothing.
    ``employees`` is a DataFrame, or a function returning the current one
    (read again for every micro-batch).

    ``windows`` limits which dates may change: for each micro-batch it gets the
    employees and the attendance table so far and returns each employee's
    ``window_start`` and ``window_end`` (such as ``refresh_windows`` does). Valid
    records outside them are held back (see ``held_back_attendance``).
    """
    store = attendance_store(spark, out_root)
    report = SyncReport()

    def process(pages: DataFrame, batch_id: int) -> None:
        report.batches.append(
            merge_attendance_batch(store, attendance, employees, pages, batch_id, out_root, windows)
        )

    stream = page_stream(spark, pages_path, schemas.ATTENDANCE_PAGES, source_format, max_files)
    run_available(stream, process, f"{out_root}/_checkpoints/attendance")
    return store.current(attendance), report


def start_attendance_sync(
    spark: SparkSession,
    pages_path: str,
    employees,
    attendance: DataFrame,
    out_root: str,
    interval: str = "5 minutes",
    source_format: str = "json",
    windows: Windows | None = None,
):
    """Keep merging newly landed attendance pages every ``interval``; returns the running query.

    The merged table is ``attendance_store(spark, out_root).current(attendance)``
    at any time; stopping and restarting resumes from the checkpoint.
    """
    store = attendance_store(spark, out_root)

    def process(pages: DataFrame, batch_id: int) -> None:
        merge_attendance_batch(store, attendance, employees, pages, batch_id, out_root, windows)

    stream = page_stream(spark, pages_path, schemas.ATTENDANCE_PAGES, source_format)
    return run_available(stream, process, f"{out_root}/_checkpoints/attendance", interval)


def rejected_attendance(spark: SparkSession, out_root: str) -> DataFrame:
    """The quarantined attendance records of every batch so far."""
    return spark.read.parquet(f"{out_root}/rejected")


def held_back_attendance(spark: SparkSession, out_root: str) -> DataFrame:
    """The valid attendance records of every batch so far that lay outside their employee's window."""
    return spark.read.parquet(f"{out_root}/held_back")


# --- employees ---------------------------------------------------------------------------


def employees_store(spark: SparkSession, out_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_root}/employees", schemas.EMPLOYEES, "employee_id")


def sync_employees(
    spark: SparkSession,
    pages_path: str,
    employees: DataFrame,
    out_root: str,
    source_format: str = "parquet",
    max_files: int = 1000,
) -> tuple[DataFrame, SyncReport]:
    """Apply every new sweep of employee pages to the employees table.

    Resigned people are skipped; the rest are flattened and upserted by
    employee id. Each sweep (micro-batch) rewrites the parts of the table that
    hold its employees.
    """
    store = employees_store(spark, out_root)
    report = SyncReport()

    def process(pages: DataFrame, batch_id: int) -> None:
        records = I.active_employee_records(PG.employee_records(pages))
        flat = I.flatten_employees(records)
        parts, counts = store.parts_of(flat), {"records": flat.count()}
        current = store.current(employees, before=batch_id, only=parts)
        known = remember_records(
            f"{out_root}/employee_records", flat, batch_id, parts, "employee_id", ["file_name", "position"], last_with="machine"
        )
        merged = M.upsert_employees(current, known, M.max_id(store.current(employees, before=batch_id)))
        counts["changed"] = count_changes(merged, current, lambda rows: store.write_parts(rows, batch_id, parts))
        report.batches.append(counts)

    stream = page_stream(spark, pages_path, schemas.EMPLOYEE_PAGES, source_format, max_files)
    run_available(stream, process, f"{out_root}/_checkpoints/employees")
    return store.current(employees), report


# --- leave ---------------------------------------------------------------------------------


def leave_requests_store(spark: SparkSession, out_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_root}/leave_requests", schemas.LEAVE_REQUESTS, "id")


def leave_balances_store(spark: SparkSession, out_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_root}/leave_balances", schemas.LEAVE_BALANCES, "employee_identifier")


def sync_leave_requests(
    spark: SparkSession,
    pages_path: str,
    table: DataFrame,
    out_root: str,
    source_format: str = "parquet",
    max_files: int = 1000,
) -> tuple[DataFrame, SyncReport]:
    """Upsert every landed leave request (one row per leave type) by its stable key.

    The key takes a missing employee identifier, date or leave type as the
    text ``null``, so every row can be written and no record fails.
    """
    store = leave_requests_store(spark, out_root)
    report = SyncReport()

    def process(pages: DataFrame, batch_id: int) -> None:
        rows = I.explode_leave_requests(PG.leave_request_records(pages))
        parts, counts = store.parts_of(rows), {"rows_written": rows.count(), "failed_records": 0}
        known = remember_records(f"{out_root}/leave_request_records", rows, batch_id, parts, "id", ["file_name", "position", "entry"])
        merged = M.upsert_leave_requests(store.base_parts(table, parts), known)
        current = store.current(table, before=batch_id, only=parts)
        counts["changed"] = count_changes(merged, current, lambda rows: store.write_parts(rows, batch_id, parts))
        report.batches.append(counts)

    stream = page_stream(spark, pages_path, schemas.LEAVE_REQUEST_PAGES, source_format, max_files)
    run_available(stream, process, f"{out_root}/_checkpoints/leave_requests")
    return store.current(table), report


def sync_leave_balances(
    spark: SparkSession,
    pages_path: str,
    table: DataFrame,
    out_root: str,
    source_format: str = "parquet",
    max_files: int = 1000,
) -> tuple[DataFrame, SyncReport]:
    """Replace each fed employee's balances with the list of their latest record."""
    store = leave_balances_store(spark, out_root)
    report = SyncReport()

    def process(pages: DataFrame, batch_id: int) -> None:
        records = PG.leave_balance_records(pages)
        c = M.leave_balance_counts(records).first()
        failed = records.where(F.col("employeeIdentifier").isNull()).count()
        parts = store.parts_of(records.select(F.col("employeeIdentifier").alias("employee_identifier")))
        known = remember_records(
            f"{out_root}/leave_balance_records", records, batch_id, parts, "employeeIdentifier", ["file_name", "position"]
        )
        merged = M.replace_leave_balances(store.base_parts(table, parts), known)
        current = store.current(table, before=batch_id, only=parts)
        changed = count_changes(merged, current, lambda rows: store.write_parts(rows, batch_id, parts))
        report.batches.append({"rows_written": c["balance_rows"], "failed_records": failed, "changed": changed})

    stream = page_stream(spark, pages_path, schemas.LEAVE_BALANCE_PAGES, source_format, max_files)
    run_available(stream, process, f"{out_root}/_checkpoints/leave_balances")
    return store.current(table), report


LEAVE_RESULT_SCHEMA = "feed string, rows_written bigint, failed_records bigint, succeeded boolean"


def sync_leave(
    spark: SparkSession,
    request_pages: str,
    requests: DataFrame,
    balance_pages: str,
    balances: DataFrame,
    out_root: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Run both leave syncs independently; a failure in one does not stop the other.

    Returns one row per feed with the rows it wrote, the records it could not
    write and whether it succeeded.
    """
    rows = []
    for feed, job, path, table in (
        ("requests", sync_leave_requests, request_pages, requests),
        ("balances", sync_leave_balances, balance_pages, balances),
    ):
        try:
            _, report = job(spark, path, table, out_root, source_format)
            rows.append((feed, report.total("rows_written"), report.total("failed_records"), True))
        except Exception:
            log.exception("the sync of leave %s failed", feed)
            rows.append((feed, 0, 0, False))
    return spark.createDataFrame(rows, LEAVE_RESULT_SCHEMA)
