"""Streams that keep histories of the HR feeds: employee versions and leave-request timelines.

Each micro-batch logs what it read and extends the histories of the keys it
names. Keys are spread over a fixed number of parts, and only the parts with
new records are rewritten. The log is read only for keys that got a file late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork import schemas
from presswork.operators import history as H
from presswork.operators import ingest as I
from presswork.sources import pages as PG
from presswork.streaming.keyed import PART, KeyedTable
from presswork.streaming.store import in_values
from presswork.streaming.sync import page_stream, run_available

@dataclass
class KeptHistory:
    """A history per key, stored under ``root`` and extended batch by batch.

    ``extend`` merges stored rows and new ones, and ``overtaken`` finds the keys
    whose new rows belong before some already merged. Those start again from
    their rows in ``base``, which ``is_base`` tells from the others, and from
    everything logged.
    """

    spark: SparkSession
    root: str
    key: str
    schema: T.StructType
    base: DataFrame
    is_base: Column
    extend: Callable[[DataFrame, DataFrame], DataFrame]
    overtaken: Callable[[DataFrame, DataFrame], DataFrame]
    beside: T.StructType | None = None

    def __post_init__(self) -> None:
        self.store = KeyedTable(self.spark, f"{self.root}/histories", self.schema, self.key, self.beside)

    def current(self) -> DataFrame:
        return self.store.current(self.base)

    def add(self, fresh: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Doing it again after a failure gives the same result."""
        log = f"{self.root}/log"
        fresh = self.store.parted(fresh).persist()
        try:
            fresh.write.mode("overwrite").partitionBy(PART.name).parquet(f"{log}/batch_id={batch_id}")
            parts = self.store.parts_of(fresh)
            if not parts:
                return
            known = self.store.current(self.base, before=batch_id, only=parts, beside=True)
            late = self.overtaken(known, fresh)
            late_parts = self.store.parts_of(late)
            rows = fresh
            if late_parts:
                late = late.select(self.key, F.lit(True).alias("late"))
                fields = [*fresh.schema.fields, T.StructField("batch_id", T.LongType())]
                logged = self.spark.read.schema(T.StructType(fields)).parquet(log)
                earlier = logged.where((F.col("batch_id") < batch_id) & in_values(PART.name, late_parts)).drop("batch_id")
                rows = fresh.unionByName(earlier.join(late, self.key, "left_semi"))
                known = known.join(late, self.key, "left").where(F.col("late").isNull() | self.is_base).drop("late")
            self.store.write_parts(self.extend(known, rows.drop(PART.name)), batch_id, parts)
        finally:
            fresh.unpersist()


def _keep(history: KeptHistory, stream: DataFrame, rows: Callable[[DataFrame], DataFrame], interval: str | None):
    query = run_available(
        stream, lambda pages, batch_id: history.add(rows(pages), batch_id), f"{history.root}/_checkpoint", interval
    )
    return query if interval else history.current()


def employee_history(
    spark: SparkSession,
    pages_path: str,
    employees: DataFrame,
    out_root: str,
    source_format: str = "parquet",
    max_files: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Every version of each employee's tracked attributes, kept up to date from the employee sweeps.

    Returns the history once all landed pages are in it. With an ``interval``
    such as ``"1 hour"`` the stream keeps running and its query is returned.
    Ids without a feed record have the version of their stored row.
    """
    history = KeptHistory(
        spark, f"{out_root}/employee_history", "employee_id", H.EMPLOYEE_VERSIONS, H.first_versions(employees),
        F.col("valid_from_file").isNull(), H.extend_versions, H.overtaken_employees, schemas.ARRIVAL,
    )

    def records(pages: DataFrame) -> DataFrame:
        flat = I.flatten_employees(I.active_employee_records(PG.employee_records(pages)))
        return flat.where(F.col("employee_id").isNotNull()).select("employee_id", *H.TRACKED, "file_name", "position")

    return _keep(history, page_stream(spark, pages_path, schemas.EMPLOYEE_PAGES, source_format, max_files), records, interval)


def leave_request_timeline(
    spark: SparkSession,
    pages_path: str,
    out_root: str,
    source_format: str = "parquet",
    max_files: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """First and latest state of each leave request and how often its status changed, kept up to date from the feed.

    Returns the timelines once all landed pages are in them, or the running
    query if an ``interval`` is given.
    """
    history = KeptHistory(
        spark, f"{out_root}/leave_timelines", "id", H.LEAVE_TIMELINES, spark.createDataFrame([], H.LEAVE_TIMELINES),
        F.lit(False), lambda known, pieces: H.join_timelines(known.unionByName(pieces)), H.overtaken_requests,
    )

    def pieces(pages: DataFrame) -> DataFrame:
        return H.reads_per_file(I.explode_leave_requests(PG.leave_request_records(pages)))

    return _keep(history, page_stream(spark, pages_path, schemas.LEAVE_REQUEST_PAGES, source_format, max_files), pieces, interval)
