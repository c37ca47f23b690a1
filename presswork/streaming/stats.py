"""Streaming statistics kept up to date as feed pages and press logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork import schemas
from presswork.functions import columns as C
from presswork.operators import ingest as I
from presswork.operators import merge as M
from presswork.sources import pages as PG
from presswork.streaming.store import VersionedTable, stream_source
from presswork.streaming.sync import page_stream, run_available

ATTENDANCE_STATS = T.StructType(
    [
        T.StructField("attendance_date", T.DateType()),
        T.StructField("records", T.LongType()),
        T.StructField("present", T.LongType()),
        T.StructField("absent", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("no_clock_out", T.LongType()),
    ]
)


def day_stats(latest: DataFrame) -> DataFrame:
    """Per date: keys, present, absent, late and no-clock-out counts of the latest records."""
    first_in, last_out = F.col("first_in_of_the_day_time"), F.col("last_out_of_the_day_time")
    return latest.groupBy("attendance_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(C.is_present(first_in)).alias("present"),
        F.count_if(C.is_absent(first_in, "is_offday")).alias("absent"),
        F.count_if(C.is_late(first_in, "shift_start")).alias("late"),
        F.count_if(C.is_no_clock_out(first_in, last_out)).alias("no_clock_out"),
    )


def attendance_stream_stats(
    spark: SparkSession,
    pages_path: str,
    employees: DataFrame,
    out_root: str,
    source_format: str = "parquet",
    max_files: int = 1000,
) -> DataFrame:
    """Per-date attendance counts maintained from the attendance feed stream.

    State is the latest valid record per (employee, date), kept in a
    date-partitioned versioned table; each micro-batch merges its records
    into the dates it touches and recounts only those dates, so a later
    correction replaces the earlier read in the counts. Replays and restarts
    leave the result unchanged.
    """
    latest_store = VersionedTable(spark, f"{out_root}/latest", schemas.ATTENDANCE, "attendance_date", schemas.ARRIVAL)
    stats_store = VersionedTable(spark, f"{out_root}/stats", ATTENDANCE_STATS, "attendance_date")
    empty = spark.createDataFrame([], schemas.ATTENDANCE)
    empty_stats = spark.createDataFrame([], ATTENDANCE_STATS)

    def process(pages: DataFrame, batch_id: int) -> None:
        flagged = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(pages), employees))
        valid = flagged.where("valid").persist()
        try:
            touched = valid.select("attendance_date").distinct()
            dates = [r["attendance_date"] for r in touched.collect()]
            current = latest_store.current(empty, before=batch_id, only=dates, beside=True)
            latest_store.write(M.upsert_attendance(current, valid), batch_id, touched)
            fresh = latest_store.current(empty, before=batch_id + 1, only=dates)
            stats_store.write(day_stats(fresh), batch_id, touched)
        finally:
            valid.unpersist()

    stream = page_stream(spark, pages_path, schemas.ATTENDANCE_PAGES, source_format, max_files)
    run_available(stream, process, f"{out_root}/_checkpoints/attendance_stats")
    return stats_store.current(empty_stats)


RUNTIME = T.StructType(
    [
        T.StructField("machine", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("passes", T.LongType()),
        T.StructField("pass_minutes", T.LongType()),
        T.StructField("open_passes", T.LongType()),
    ]
)


def machine_daily_runtime(spark: SparkSession, passes_path: str, out_root: str) -> DataFrame:
    """Per machine key and day: passes, press minutes and open passes, from a pass stream.

    A stateful streaming aggregation: Spark keeps the running counts per
    (machine, day) in its checkpointed state store, so a restart resumes
    without double counting. Each micro-batch emits only the groups it
    changed; they replace their days in a versioned table.
    """
    store = VersionedTable(spark, f"{out_root}/runtime", RUNTIME, "day")
    empty = spark.createDataFrame([], RUNTIME)
    passes = spark.readStream.schema(schemas.PASSES).parquet(stream_source(spark, passes_path, schemas.PASSES))
    agg = (
        passes.where(F.col("machine_used").isNotNull())
        .groupBy(C.machine_key("machine_used").alias("machine"), F.to_date("pass_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("passes"),
            F.sum(F.coalesce(F.col("pass_minutes"), F.lit(0))).cast("bigint").alias("pass_minutes"),
            F.count_if(F.col("pass_stop").isNull()).alias("open_passes"),
        )
    )

    def process(updated: DataFrame, batch_id: int) -> None:
        updated = updated.persist()
        try:
            touched = updated.select("day").distinct()
            current = store.current(empty, before=batch_id, only=[r["day"] for r in touched.collect()])
            keep = current.join(updated.select("machine", "day"), ["machine", "day"], "left_anti")
            store.write(keep.unionByName(updated.select(*RUNTIME.fieldNames())), batch_id, touched)
        finally:
            updated.unpersist()

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{out_root}/_checkpoints/runtime")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.current(empty)
