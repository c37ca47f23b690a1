"""Overtime, night-shift and absence-pattern reports over ``employee_days``.

Hour figures are summed as exact decimals and turned into doubles only at the
end, so ties (for example the largest overtime per floor) are found on exact
values. Nested results are built last, from per-employee rows, and keyed by a
bounded list of divisions or weekdays given as parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork import config
from presswork.functions import columns as C
from presswork.operators.attendance import EMP5


def _nonzero_overtime(days: DataFrame) -> DataFrame:
    return days.where(F.col("overtime_hours") != 0)


def _spark(df: DataFrame):
    return df.sparkSession


def overtime_roster(days: DataFrame) -> DataFrame:
    """Employees with overtime, with the sorted ids of their overtime days.

    Negative overtime counts; NULL does not.
    """
    return _nonzero_overtime(days).groupBy(*EMP5, "jobtitle").agg(
        F.array_sort(F.collect_list("attendance_id")).alias("attendance_ids"),
        F.count(F.lit(1)).alias("overtime_days"),
    )


def night_shifts(days: DataFrame) -> DataFrame:
    """Days whose clock-in is at or after 20:00 or before 02:00."""
    return days.where(C.is_night_clock_in("first_in")).select(
        *EMP5, "attendance_id", "attendance_date", "shift_start", "shift_end", "shift_duration", "first_in", "last_out"
    )


def _weekdays(df: DataFrame) -> DataFrame:
    """The seven weekdays, Monday = 1, as a literal seven-row frame."""
    names = F.array(*(F.lit(n) for n in config.WEEKDAY_NAMES))
    return (
        _spark(df)
        .range(1, 8)
        .select(F.col("id").cast("int").alias("weekday_no"))
        .withColumn("weekday", F.element_at(names, F.col("weekday_no")))
    )


def overtime_weekday_detail(days: DataFrame) -> DataFrame:
    """Overtime per weekday with each weekday's per-date totals; always seven rows."""
    per_date = _nonzero_overtime(days).groupBy("attendance_date").agg(F.sum("overtime_hours").alias("hours"))
    per_day = per_date.groupBy((F.weekday("attendance_date") + 1).cast("int").alias("weekday_no")).agg(
        F.sum("hours").alias("total"),
        F.array_sort(
            F.collect_list(F.struct(F.col("attendance_date").alias("date"), C.hours_double("hours").alias("hours")))
        ).alias("dates"),
    )
    out = _weekdays(days).join(F.broadcast(per_day), "weekday_no", "left")
    empty = F.array().cast("array<struct<date:date,hours:double>>")
    return out.select(
        "weekday_no",
        "weekday",
        F.coalesce(C.hours_double("total"), F.lit(0.0)).alias("total_overtime"),
        F.coalesce(F.col("dates"), empty).alias("dates"),
    )


def overtime_by_weekday(days: DataFrame) -> DataFrame:
    """Total overtime per weekday; always seven rows."""
    per_date = _nonzero_overtime(days).groupBy("attendance_date").agg(F.sum("overtime_hours").alias("hours"))
    per_day = per_date.groupBy((F.weekday("attendance_date") + 1).cast("int").alias("weekday_no")).agg(
        F.sum("hours").alias("total")
    )
    out = _weekdays(days).join(F.broadcast(per_day), "weekday_no", "left")
    return out.select("weekday_no", "weekday", F.coalesce(C.hours_double("total"), F.lit(0.0)).alias("total_overtime"))


def _parameter_key(c: str | Column, values: Sequence[str]) -> Column:
    """The parameter spelling whose normalised form equals ``c``'s, else NULL."""
    out = F.lit(None).cast("string")
    for v in reversed(list(values)):
        out = F.when(C.norm(c) == F.lit(v.strip().lower()), F.lit(v)).otherwise(out)
    return out


def max_overtime_per_floor(days: DataFrame, floors: Sequence[str] = config.NIGHT_FLOORS) -> DataFrame:
    """Per chosen floor, the employees tied for the largest total overtime.

    Totals are per employee; the per-floor maxima (one row per chosen floor,
    so bounded by the parameter) are joined back by equality. There is no
    window partitioned by floor, which would put a whole floor in one task.
    """
    rows = _nonzero_overtime(days).withColumn("floor_key", _parameter_key("floor", floors)).where(
        F.col("floor_key").isNotNull()
    )
    totals = rows.groupBy("floor_key", *EMP5).agg(F.sum("overtime_hours").alias("total"))
    tops = totals.groupBy("floor_key").agg(F.max("total").alias("top"))
    return totals.join(F.broadcast(tops), "floor_key").where(F.col("total") == F.col("top")).select(
        "floor_key", *EMP5, C.hours_double("total").alias("total_overtime")
    )


def top_attendance_low_hours(
    days: DataFrame,
    divisions: Iterable[str] = config.RANKING_DIVISIONS,
    min_days: int = 20,
    k: int = 3,
) -> DataFrame:
    """Per division, the ``k`` employees with most worked days, fewest hours breaking ties.

    Worked days are present, not off-days, with positive effective hours.
    The per-division ranking runs on per-employee totals, and ``row_number``
    with a rank limit lets Spark keep only the top rows per task before the
    shuffle.
    """
    wanted = sorted({d.strip().lower() for d in divisions})
    rows = days.where(
        F.col("present") & ~F.coalesce(F.col("is_offday"), F.lit(False)) & (F.col("effective_hours") > 0)
    ).withColumn("division", C.canonical_division("division"))
    rows = rows.where(F.lower(F.col("division")).isin(wanted))
    per = rows.groupBy("division", "employee_id", "name").agg(
        F.count(F.lit(1)).alias("days"), F.sum("effective_hours").alias("total")
    ).where(F.col("days") >= min_days)
    per = per.select(
        "division", "employee_id", "name", "days",
        C.hours_double("total").alias("total_hours"),
        (C.hours_double("total") / F.col("days")).alias("avg_hours"),
        "total",
    )
    w = Window.partitionBy("division").orderBy(
        F.desc("days"), F.asc("total"), F.asc("avg_hours"), F.asc("employee_id")
    )
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("division", "rank", "employee_id", "name", "days", "total_hours", "avg_hours")


def top_job_titles(days: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` job titles with the most overtime.

    Titles group ignoring case and surrounding spaces and show their smallest
    spelling; NULL and empty titles are separate groups, both shown as
    ``Unknown``. The top ``k`` is taken with a bounded ordered take, so only
    ``k`` rows per task reach the final sort.
    """
    key = C.norm("jobtitle")
    kind = F.when(F.col("jobtitle").isNull(), F.lit(0)).when(key == F.lit(""), F.lit(1)).otherwise(F.lit(2))
    rows = _nonzero_overtime(days).select(key.alias("title_key"), kind.alias("kind"), "jobtitle", "overtime_hours")
    g = rows.groupBy("kind", "title_key").agg(
        F.min("jobtitle").alias("spelling"), F.sum("overtime_hours").alias("total")
    )
    g = g.withColumn("jobtitle", F.when(F.col("kind") < 2, F.lit("Unknown")).otherwise(F.col("spelling")))
    order = [F.desc("total"), F.asc("jobtitle"), F.asc("kind")]
    top = g.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "jobtitle", C.hours_double("total").alias("total_overtime"))


def weekday_absentees(
    days: DataFrame,
    weekdays: Iterable[str] = ("Monday", "Friday"),
    min_days: int = 2,
) -> DataFrame:
    """Per division, employees absent on at least ``min_days`` of the given weekdays."""
    numbers = sorted(config.WEEKDAY_NAMES.index(w.strip().capitalize()) for w in weekdays)
    rows = days.where(
        F.col("absent")
        & F.weekday("attendance_date").isin(numbers)
        & F.col("division").isNotNull()
        & (F.col("division") != "")
    ).withColumn("division", C.canonical_division("division"))
    g = rows.groupBy("division", "employee_id", "name").agg(
        F.array_sort(F.collect_set("attendance_date")).alias("absent_dates")
    )
    return g.withColumn("absent_count", F.size("absent_dates").cast("bigint")).where(
        F.col("absent_count") >= min_days
    )


def _by_days_then_id(a: Column, b: Column) -> Column:
    return (
        F.when(a["days"] > b["days"], F.lit(-1))
        .when(a["days"] < b["days"], F.lit(1))
        .when(a["employee_id"] < b["employee_id"], F.lit(-1))
        .when(a["employee_id"] > b["employee_id"], F.lit(1))
        .otherwise(F.lit(0))
    )


def division_exceptions(
    days: DataFrame,
    as_of: dt.date | str,
    divisions: Sequence[str] = config.EXCEPTION_DIVISIONS,
) -> DataFrame:
    """Per listed division, who was absent and who failed to clock out; one row each.

    Both lists come from one pass: per employee the distinct absent dates and
    the distinct no-clock-out dates before ``as_of`` are collected together,
    then nested per division as the last step. Divisions are matched ignoring
    case and surrounding spaces; a placeholder row per listed division gives
    every one of them a row without a join.
    """
    as_of = dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, dt.date) else as_of
    rows = days.withColumn("division_key", _parameter_key("division", divisions)).where(
        F.col("division_key").isNotNull() & (F.col("absent") | F.col("no_clock_out"))
    )
    per = rows.groupBy("division_key", "employee_id", "name").agg(
        F.array_sort(F.collect_set(F.when(F.col("absent"), F.col("attendance_date")))).alias("absent_dates"),
        F.array_sort(
            F.collect_set(
                F.when(F.col("no_clock_out") & (F.col("attendance_date") != F.lit(as_of)), F.col("attendance_date"))
            )
        ).alias("nco_dates"),
    )

    def entry(dates: str) -> Column:
        return F.when(
            F.size(dates) > 0,
            F.struct(
                F.col("employee_id"), F.col("name"), F.col(dates).alias("dates"),
                F.size(dates).cast("bigint").alias("days"),
            ),
        )

    spark = _spark(days)
    # One placeholder row per listed division (no entries) keeps empty divisions in the result.
    listed = spark.createDataFrame([(d_,) for d_ in divisions], "division_key string")
    item = "struct<employee_id:string,name:string,dates:array<date>,days:bigint>"
    none = F.lit(None).cast(item)
    entries = per.select("division_key", entry("absent_dates").alias("a"), entry("nco_dates").alias("n")).unionByName(
        listed.select("division_key", none.alias("a"), none.alias("n"))
    )
    nested = entries.groupBy("division_key").agg(
        F.array_sort(F.collect_list("a"), _by_days_then_id).alias("absent"),
        F.array_sort(F.collect_list("n"), _by_days_then_id).alias("no_clock_out"),
    )
    absent, nco = F.col("absent"), F.col("no_clock_out")
    return nested.select(
        F.col("division_key").alias("division"),
        F.aggregate(absent, F.lit(0).cast("bigint"), lambda acc, x: acc + x["days"]).alias("total_absent_days"),
        F.aggregate(nco, F.lit(0).cast("bigint"), lambda acc, x: acc + x["days"]).alias("total_no_clock_out_days"),
        absent.alias("absent"),
        nco.alias("no_clock_out"),
    )


def overtime_monthly_by_division(days: DataFrame) -> DataFrame:
    """Monthly overtime per canonical division: hours, people and days."""
    rows = _nonzero_overtime(days).select(
        C.month_start("attendance_date").alias("month"),
        C.division_group("division").alias("division"),
        "employee_id",
        "overtime_hours",
    )
    g = rows.groupBy("month", "division").agg(
        F.sum("overtime_hours").alias("total"),
        F.count_distinct("employee_id").alias("employees"),
        F.count(F.lit(1)).alias("days"),
    )
    return g.select("month", "division", C.hours_double("total").alias("total_overtime"), "employees", "days")


def employee_overtime_history(days: DataFrame) -> DataFrame:
    """Per employee and ISO week: worked days, late days, hours, overtime and night shifts.

    Overtime sums the non-zero values (negatives included), so a week without
    any shows NULL.
    """
    g = days.groupBy("employee_id", C.week_monday("attendance_date").alias("week")).agg(
        F.min("name").alias("name"),
        F.count_if("present").alias("present_days"),
        F.count_if("late").alias("late_days"),
        F.sum("effective_hours").alias("effective"),
        F.sum(F.when(F.col("overtime_hours") != 0, F.col("overtime_hours"))).alias("overtime"),
        F.count_if(F.col("present") & C.is_night_clock_in("first_in")).alias("night_days"),
    )
    return g.select(
        "employee_id", "week", "name", "present_days", "late_days",
        C.hours_double("effective").alias("effective_hours"),
        C.hours_double("overtime").alias("overtime_hours"),
        "night_days",
    )
