"""Labour hours of print jobs: how long people were present on a press while it ran.

Passes and presences are intervals on the same press. Pairing each pass with
each person present would grow with the square of a busy press, and so would a
range join. Instead both are cut at midnight, and the hours worked on a press so
far are a running sum over its day. A pass gets what that sum grew by while it ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork import config
from presswork.functions import columns as C

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000.0


def _micros(start: str | Column, stop: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", C.col(start), C.col(stop))


def pieces_by_day(spans: DataFrame) -> DataFrame:
    """Cut spans from ``start`` to ``stop`` at midnight: one row per ``day``, with ``begin`` and ``end`` in microseconds of that day."""
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("stop"))))
    midnight = F.col("day").cast("timestamp_ntz")
    return days.select(
        "*",
        F.greatest(F.lit(0), _micros(midnight, "start")).alias("begin"),
        F.least(F.lit(DAY_MICROS), _micros(midnight, "stop")).alias("end"),
    ).drop("start", "stop")


def press_presences(crew_log: DataFrame, attendance: DataFrame) -> DataFrame:
    """Who was present on which press, from clock-in to clock-out: ``machine``, ``start``, ``stop`` and ``shift_end``.

    A person logged on several presses that day is present on each; repeated log entries count once.
    """
    logged = crew_log.where(F.col("machine").isNotNull()).select(
        "employee_id", F.col("work_date").alias("attendance_date"), C.machine_key("machine").alias("machine")
    )
    days = attendance.where(F.col("last_out_of_the_day_time") > F.col("first_in_of_the_day_time")).select(
        "employee_id", "attendance_date", F.col("first_in_of_the_day_time").alias("start"),
        F.col("last_out_of_the_day_time").alias("stop"), "shift_end",
    )
    return logged.distinct().join(days, ["employee_id", "attendance_date"]).select("machine", "start", "stop", "shift_end")


def job_labour_hours(
    passes: DataFrame, jobs: DataFrame, crew_log: DataFrame, attendance: DataFrame, limit: int = config.ONE_YEAR_SECONDS
) -> DataFrame:
    """Per job: its passes, press hours, the hours of everyone present meanwhile, and how many of them fell after shift end.

    Overlapping passes each count in full, as do overlapping presences. Passes
    that are open, reversed or longer than ``limit`` seconds add no hours.
    """
    length = _micros("pass_start", "pass_stop")
    ran = (length >= 0) & (length <= limit * 1_000_000)
    counted = passes.select(
        "job_id", F.lit(1).alias("passes"), F.when(ran, length).alias("press"), *(F.lit(0).cast("bigint").alias(c) for c in ("labour", "after"))
    )

    present = press_presences(crew_log, attendance)
    late = present.where(F.col("stop") > F.col("shift_end")).withColumn("start", F.greatest("start", "shift_end"))
    spans = present.withColumn("after", F.lit(0)).unionByName(late.withColumn("after", F.lit(1)))
    people = pieces_by_day(spans.select("machine", "start", "stop", "after"))
    runs = pieces_by_day(
        passes.where(ran & F.col("machine_used").isNotNull()).select(
            "job_id", C.machine_key("machine_used").alias("machine"), F.col("pass_start").alias("start"), F.col("pass_stop").alias("stop")
        )
    )

    def edges(pieces: DataFrame, *cols: Column) -> DataFrame:
        ends = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("side")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("side")))
        return pieces.select("machine", "day", *cols, F.inline(ends))

    no_job, nobody = F.lit(None).cast("bigint").alias("job_id"), F.lit(None).cast("int").alias("after")
    events = edges(people, no_job, F.col("after")).unionByName(edges(runs, F.col("job_id"), nobody))
    # Up to time t, people who came at a and left at b have worked (t - a) - (t - b): counts times t less the sum of times.
    # Whatever happens at t itself adds nothing, so the order of equal times doesn't matter.
    so_far = Window.partitionBy("machine", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def worked(after: int) -> Column:
        side = F.when(F.col("after") == after, F.col("side"))
        total = F.sum(side).over(so_far) * F.col("at") - F.sum(side * F.col("at")).over(so_far)
        return -F.col("side") * F.coalesce(total, F.lit(0))

    shares = events.select("*", worked(0).alias("_labour"), worked(1).alias("_after")).where(F.col("after").isNull())
    shares = shares.select("job_id", F.lit(0).alias("passes"), F.lit(None).cast("bigint").alias("press"),
                           F.col("_labour").alias("labour"), F.col("_after").alias("after"))
    totals = counted.unionByName(shares).groupBy("job_id").agg(
        F.sum("passes").alias("passes"),
        *(
            (F.coalesce(F.sum(c), F.lit(0)) / HOUR_MICROS).alias(name)
            for c, name in (("press", "press_hours"), ("labour", "labour_hours"), ("after", "after_shift_hours"))
        ),
    )
    return totals.join(jobs.select("job_id", "job_no"), "job_id", "left").select(
        "job_id", "job_no", "passes", "press_hours", "labour_hours", "after_shift_hours"
    )
