"""Attendance reports over the employee-day join.

``employee_days`` is the base of every report here: attendance rows of a date
range inner-joined to the employees' current attributes, with the five day
status flags. Each report is a filter, an aggregate or a ranking on top of it.

Scale notes. Attendance is the fact table and employees a dimension; the join
carries no hint, so Spark broadcasts employees only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by
AQE) and otherwise shuffles both sides. Rankings never use an unpartitioned
window: counts are aggregated per employee (with map-side partial
aggregation), their maximum is a one-row global aggregate, and the ties are an
equi-join against that single row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import columns as C
from presswork.functions.periods import date_range, in_dates

EMP5 = ("employee_id", "name", "floor", "division", "machine")


def employee_days(
    employees: DataFrame,
    attendance: DataFrame,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
    floor: str | Iterable[str] | None = "all",
    division: str | Iterable[str] | None = "all",
) -> DataFrame:
    """Attendance rows joined to current employee attributes, with status flags.

    Rows dated ``lo``..``hi`` (all dates when both are None) are inner-joined on
    equal ``employee_id``: NULL ids never match, an id held by several employee
    rows joins each of them, and attendance of unknown people drops out. Floor
    and division filters ignore case and surrounding spaces; ``all`` keeps NULLs.
    """
    att = attendance
    if lo is not None or hi is not None:
        att = att.where(in_dates("attendance_date", lo, hi))
    days = att.select(
        "employee_id",
        F.col("id").alias("attendance_id"),
        "attendance_date",
        "shift_start",
        "shift_end",
        "shift_duration",
        F.col("first_in_of_the_day_time").alias("first_in"),
        F.col("last_out_of_the_day_time").alias("last_out"),
        "is_offday",
        F.col("total_gross_hours").alias("gross_hours"),
        F.col("total_effective_hours").alias("effective_hours"),
        F.col("total_effective_overtime_duration").alias("overtime_hours"),
        F.col("total_undertime").alias("undertime_hours"),
        "late_minutes",
    )
    emp = employees.where(
        F.col("employee_id").isNotNull() & C.matches_any("floor", floor) & C.matches_any("division", division)
    ).select(*EMP5, "jobtitle")
    joined = days.join(emp, "employee_id", "inner")
    return joined.select(
        *EMP5,
        "jobtitle",
        "attendance_id",
        "attendance_date",
        "shift_start",
        "shift_end",
        "shift_duration",
        "first_in",
        "last_out",
        "is_offday",
        "gross_hours",
        "effective_hours",
        "overtime_hours",
        "undertime_hours",
        "late_minutes",
        C.is_present().alias("present"),
        C.is_absent().alias("absent"),
        C.is_on_time().alias("on_time"),
        C.is_late().alias("late"),
        C.is_no_clock_out().alias("no_clock_out"),
    )


EMPLOYEE_DAY_COLUMNS = (
    "employee_id", "name", "floor", "division", "machine", "jobtitle", "attendance_id",
    "attendance_date", "shift_start", "first_in", "last_out", "is_offday", "effective_hours",
    "overtime_hours", "present", "absent", "on_time", "late", "no_clock_out",
)


# --- day lists ---------------------------------------------------------------


def present_days(days: DataFrame) -> DataFrame:
    """Every present employee-day, off-days worked included."""
    return days.where("present").select(
        *EMP5, "attendance_id", "attendance_date", "shift_start", "first_in", "last_out",
        "effective_hours", "overtime_hours",
    )


def absent_days(days: DataFrame) -> DataFrame:
    """Every absent employee-day: no clock-in on a working day."""
    return days.where("absent").select(*EMP5, "attendance_id", "attendance_date")


def on_time_days(days: DataFrame) -> DataFrame:
    """Every day clocked in at or before shift start."""
    return days.where("on_time").select(
        "employee_id", "name", "floor", "attendance_id", "attendance_date", "shift_start", "first_in"
    )


def late_days(days: DataFrame) -> DataFrame:
    """Every late day, and whether the employee also left early that day.

    Leaving early means zero overtime and positive undertime; a NULL in either
    gives false.
    """
    leave_early = F.coalesce((F.col("overtime_hours") == 0) & (F.col("undertime_hours") > 0), F.lit(False))
    return days.where("late").select(
        "employee_id", "name", "floor", "attendance_id", "attendance_date", "shift_start", "first_in",
        "late_minutes", leave_early.alias("leave_early"),
    )


def no_clock_out_days(days: DataFrame) -> DataFrame:
    """Every day with a clock-in and no clock-out, the last day of the range included."""
    return days.where("no_clock_out").select(
        "employee_id", "name", "floor", "attendance_id", "attendance_date", "first_in"
    )


# --- headline figures ------------------------------------------------------------


def attendance_stats(employees: DataFrame, days: DataFrame, floor: str | Iterable[str] | None = "all") -> DataFrame:
    """Headcount, status day counts and whole-number percentages; always one row.

    Headcount counts employee rows on the floor whatever the dates. Present and
    absent percentages divide by all day rows, off-days included; on-time and
    late percentages divide by present days. Both inputs feed one global
    aggregate through a union, so no join of partial results is needed.
    """
    heads = employees.where(C.matches_any("floor", floor)).select(
        F.lit(1).alias("is_head"), *(F.lit(False).alias(c) for c in ("present", "absent", "on_time", "late"))
    )
    rows = days.select(F.lit(0).alias("is_head"), "present", "absent", "on_time", "late")
    both = heads.unionByName(rows)
    agg = both.agg(
        F.sum("is_head").alias("total_employees"),
        F.count_if(F.col("is_head") == 0).alias("total_days"),
        F.count_if("present").alias("present_count"),
        F.count_if("absent").alias("absent_count"),
        F.count_if("on_time").alias("on_time_count"),
        F.count_if("late").alias("late_count"),
    )
    return agg.select(
        F.coalesce(F.col("total_employees"), F.lit(0)).cast("bigint").alias("total_employees"),
        "total_days", "present_count", "absent_count", "on_time_count", "late_count",
        C.whole_pct("present_count", "total_days").alias("present_pct"),
        C.whole_pct("absent_count", "total_days").alias("absent_pct"),
        C.whole_pct("on_time_count", "present_count").alias("on_time_pct"),
        C.whole_pct("late_count", "present_count").alias("late_pct"),
    )


def daily_attendance_stats(days: DataFrame) -> DataFrame:
    """Status counts and percentages per date and normalised floor, in one pass."""
    g = days.withColumn("floor_key", C.norm("floor")).groupBy("attendance_date", "floor_key").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if("present").alias("present_count"),
        F.count_if("absent").alias("absent_count"),
        F.count_if("on_time").alias("on_time_count"),
        F.count_if("late").alias("late_count"),
        F.count_if("no_clock_out").alias("no_clock_out_count"),
    )
    return g.select(
        "*",
        C.whole_pct("present_count", "total_days").alias("present_pct"),
        C.whole_pct("late_count", "present_count").alias("late_pct"),
    )


# --- rankings -------------------------------------------------------------------


def top_tied(counts: DataFrame, value: str, max_name: str = "max_count") -> DataFrame:
    """Rows of ``counts`` whose ``value`` equals its global maximum, with that maximum.

    The maximum is a one-row global aggregate, joined back by equality; an
    empty input gives no rows.
    """
    top = counts.agg(F.max(value).alias(max_name))
    return counts.join(F.broadcast(top), F.col(value) == F.col(max_name), "inner")


def _most(days: DataFrame, flag: str, count_name: str) -> DataFrame:
    counts = days.where(flag).groupBy(*EMP5).agg(F.count(F.lit(1)).alias(count_name))
    return top_tied(counts, count_name).select(*EMP5, count_name, "max_count")


def most_on_time(days: DataFrame) -> DataFrame:
    """All employees tied for the most on-time days."""
    return _most(days, "on_time", "on_time_count")


def most_missing_clock_out(days: DataFrame) -> DataFrame:
    """All employees tied for the most days without a clock-out."""
    return _most(days, "no_clock_out", "no_clock_out_count")


def most_late(days: DataFrame) -> DataFrame:
    """All employees tied for the most late days."""
    return _most(days, "late", "late_count")


def most_late_details(days: DataFrame) -> DataFrame:
    """Each late day of the most-late winners, with minutes late recomputed.

    Minutes are whole minutes from shift start to clock-in, rounded down, so a
    day 30 seconds late shows 0. If employee rows share an id, each of their
    days shows once, under its own name.
    """
    winners = most_late(days).groupBy("employee_id").agg(F.max("late_count").alias("late_count"))
    late = days.where("late").select("employee_id", "name", "attendance_date", "shift_start", "first_in")
    minutes = F.floor(C.whole_seconds_between("shift_start", "first_in") / 60).cast("bigint")
    return late.join(winners, "employee_id").select(
        "employee_id", "name", "attendance_date", "shift_start", "first_in", minutes.alias("late_minutes"), "late_count"
    )


# --- history-wide reports -------------------------------------------------------


def absence_streaks(days: DataFrame, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive calendar days absent, per employee.

    Distinct absent dates per employee are numbered in order; a date minus its
    number is constant along a run of consecutive dates (gaps and islands).
    The window is partitioned by employee, so no partition holds more than one
    person's history.
    """
    absent = days.where("absent").groupBy("employee_id", "attendance_date").agg(F.min("name").alias("name"))
    w = Window.partitionBy("employee_id").orderBy("attendance_date")
    islands = absent.withColumn(
        "island", F.date_sub(F.col("attendance_date"), F.row_number().over(w).cast("int"))
    )
    streaks = islands.groupBy("employee_id", "island").agg(
        F.min("name").alias("name"),
        F.min("attendance_date").alias("streak_start"),
        F.max("attendance_date").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
    )
    return streaks.where(F.col("days") >= min_len).select("employee_id", "name", "streak_start", "streak_end", "days")


def approved_leave_days(
    leave_requests: DataFrame, lo: dt.date | str | None = None, hi: dt.date | str | None = None
) -> DataFrame:
    """Distinct (employee, day) pairs covered by an approved leave request, optionally within lo..hi.

    Each request is expanded to its days (clipped to the range), so covering a
    day becomes an equality on (employee, day) instead of a range test
    against every request of the employee. NULL or reversed bounds cover
    nothing.
    """
    ok = leave_requests.where(
        (C.norm("status") == F.lit("approved")) & F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    )
    start, stop = F.col("from_date"), F.col("to_date")
    if lo is not None:
        start = F.greatest(start, F.lit(date_range(lo, hi)[0]))
    if hi is not None:
        stop = F.least(stop, F.lit(date_range(lo, hi)[1]))
    clipped = ok.select(F.col("employee_identifier").alias("employee_id"), start.alias("s"), stop.alias("e")).where(
        F.col("s") <= F.col("e")
    )
    return clipped.select("employee_id", F.explode(F.sequence("s", "e")).alias("attendance_date")).distinct()


def unexplained_absences(
    days: DataFrame, leave_requests: DataFrame, lo: dt.date | str | None = None, hi: dt.date | str | None = None
) -> DataFrame:
    """Absent days not covered by an approved leave request of that employee.

    An anti-join on (employee, day) against the approved leave days; ``lo``
    and ``hi`` (the range of ``days``) bound how far requests are expanded.
    """
    absent = days.where("absent").select("employee_id", "name", "division", "attendance_date")
    covered = approved_leave_days(leave_requests, lo, hi)
    return absent.join(covered, ["employee_id", "attendance_date"], "left_anti").select(
        "employee_id", "name", "division", "attendance_date"
    )


def orphan_attendance(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Attendance of employee ids that no employee row carries."""
    known = employees.where(F.col("employee_id").isNotNull()).select("employee_id")
    orphans = attendance.join(known, "employee_id", "left_anti")
    return orphans.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("attendance_date").alias("first_date"),
        F.max("attendance_date").alias("last_date"),
        F.count_if(F.col("first_in_of_the_day_time").isNotNull()).alias("present_days"),
    )


#: Headcounts estimated below this are counted exactly; well above the 100 under which no error is allowed.
EXACT_HEADCOUNT = 120


def approx_daily_headcount(days: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct employees present per day and canonical division.

    Uses mergeable HyperLogLog sketches: each task builds one small sketch per
    group and only sketches are shuffled, never the employee ids. With
    ``lg_config_k=14`` (8 KB per sketch) the relative standard error is about
    0.8 %, six standard errors inside a 5 % bound. Groups with an estimate
    below ``EXACT_HEADCOUNT`` are counted exactly: their ids are few, so only
    a small part of the rows takes that second path.
    """
    present = days.where("present").select(
        "attendance_date", C.division_group("division").alias("division"), "employee_id"
    )
    keys = ["attendance_date", "division"]
    estimated = present.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_config_k)).cast("bigint").alias("present_employees")
    )
    small = estimated.where(F.col("present_employees") < EXACT_HEADCOUNT).select(*(F.col(k).alias(f"_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    exact = present.join(small, same, "left_semi").groupBy(*keys).agg(F.count_distinct("employee_id").alias("present_employees"))
    return estimated.where(F.col("present_employees") >= EXACT_HEADCOUNT).unionByName(exact)


def late_minutes_quantiles(days: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile of stored minutes late per division and month.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error
    about 1 / accuracy) and merges summaries across tasks.
    """
    late = days.where("late").select(
        C.month_start("attendance_date").alias("month"),
        C.division_group("division").alias("division"),
        "late_minutes",
    )
    q = late.groupBy("month", "division").agg(
        F.count(F.lit(1)).alias("late_days"),
        F.percentile_approx("late_minutes", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "month", "division", "late_days",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


# --- lookups on attendance --------------------------------------------------------


def attendance_by_ids(attendance: DataFrame, ids: DataFrame) -> DataFrame:
    """Attendance rows whose id is in ``ids`` (a one-column frame named ``id``).

    A left semi-join: repeated ids do not repeat rows and no ids give no rows.
    """
    return attendance.join(ids.select("id"), "id", "left_semi").select(
        "id", "employee_id", "attendance_date", "first_in_of_the_day_time", "last_out_of_the_day_time",
        "total_effective_hours", "total_effective_overtime_duration",
    )


def attendance_in_period(attendance: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Attendance rows dated within ``lo``..``hi``, with the bounds."""
    lo, hi = date_range(lo, hi)
    return attendance.where(in_dates("attendance_date", lo, hi)).select(
        "id", "employee_id", "attendance_date", F.lit(lo).alias("period_start"), F.lit(hi).alias("period_end")
    )


def punctuality_trend(days: DataFrame) -> DataFrame:
    """Weekly on-time and late shares of present days per canonical division."""
    g = days.where("present").groupBy(
        C.week_monday("attendance_date").alias("week"), C.division_group("division").alias("division")
    ).agg(
        F.count(F.lit(1)).alias("present_days"),
        F.count_if("on_time").alias("on_time_days"),
        F.count_if("late").alias("late_days"),
    )
    return g.select(
        "*",
        C.whole_pct("on_time_days", "present_days").alias("on_time_pct"),
        C.whole_pct("late_days", "present_days").alias("late_pct"),
    )


def leave_usage_by_type(leave_requests: DataFrame) -> DataFrame:
    """Approved leave per month and leave type: requests touching the month and their calendar days in it.

    Each request is expanded to the months it spans (not to its days), and the
    days inside each month come from date arithmetic on the overlap.
    """
    ok = leave_requests.where(
        (C.norm("status") == F.lit("approved"))
        & F.col("from_date").isNotNull()
        & F.col("to_date").isNotNull()
        & (F.col("from_date") <= F.col("to_date"))
    )
    months = ok.select(
        "id", "leave_type_name", "from_date", "to_date",
        F.explode(
            F.sequence(F.trunc("from_date", "month"), F.trunc("to_date", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    overlap = F.datediff(F.least(F.col("to_date"), F.last_day("month")), F.greatest(F.col("from_date"), F.col("month"))) + 1
    return months.groupBy("month", "leave_type_name").agg(
        F.count_distinct("id").alias("requests"), F.sum(overlap).cast("bigint").alias("calendar_days")
    )


def shift_pattern_changes(days: DataFrame) -> DataFrame:
    """Worked days whose shift start time of day differs from the employee's previous worked day.

    Worked days are present days; the previous one is found with ``lag`` in a
    window partitioned by employee, so each partition holds one person's
    history.
    """
    worked = days.where("present").groupBy("employee_id", "attendance_date").agg(
        F.min("name").alias("name"), F.min(F.date_format("shift_start", "HH:mm:ss")).alias("start_time")
    )
    w = Window.partitionBy("employee_id").orderBy("attendance_date")
    seq = worked.select(
        "employee_id", "name", "attendance_date", "start_time",
        F.lag("attendance_date").over(w).alias("previous_date"),
        F.lag("start_time").over(w).alias("previous_start_time"),
    )
    return seq.where(F.col("previous_start_time").isNotNull() & (F.col("start_time") != F.col("previous_start_time"))).select(
        "employee_id", "name", "previous_date", "previous_start_time",
        F.col("attendance_date").alias("changed_on"), F.col("start_time").alias("new_start_time"),
    )


def leave_liability(leave_balances: DataFrame) -> DataFrame:
    """Per leave type: total available balance, employees holding it and employees below zero."""
    return leave_balances.groupBy("leave_type_name").agg(
        F.sum("available_balance").alias("total_balance"),
        F.count_distinct("employee_identifier").alias("employees"),
        F.count_distinct(F.when(F.col("available_balance") < 0, F.col("employee_identifier"))).alias(
            "negative_employees"
        ),
    )
