"""Monthly timesheets for payroll: every calendar day of every employee, in exactly one class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import columns as C
from presswork.operators.attendance import approved_leave_days
from presswork.operators.employees import syncable_employees

TIMESHEET = (
    "employee_id string, month date, worked_days bigint, off_days bigint, leave_days bigint, absent_days bigint, "
    "unrecorded_days bigint, worked_on_leave_days bigint, missing_clock_out_days bigint, effective_hours double, overtime_hours double"
)


def monthly_timesheet(employees: DataFrame, attendance: DataFrame, leave_requests: DataFrame) -> DataFrame:
    """Days worked, off, on leave, absent and unrecorded per employee and month, with the month's hours.

    A day counts as the first of these that fits: someone clocked in, it is an
    off-day, approved leave covers it, it has a row, it has none. Only days with a
    row or leave are looked at; the rest of the month, from the table's first to
    its last day, is what remains of its length. Without attendance there are no rows.
    """
    spark = employees.sparkSession
    first, last = attendance.agg(F.min("attendance_date"), F.max("attendance_date")).first()
    if first is None:
        return spark.createDataFrame([], TIMESHEET)

    clocked_in = F.col("first_in_of_the_day_time").isNotNull()
    rows = attendance.select(
        "employee_id", "attendance_date", clocked_in.alias("worked"), F.coalesce("is_offday", F.lit(False)).alias("off"),
        F.lit(False).alias("leave"), (clocked_in & F.col("last_out_of_the_day_time").isNull()).alias("open"),
        F.col("total_effective_hours").alias("effective"), F.col("total_effective_overtime_duration").alias("overtime"),
    )
    leave = approved_leave_days(leave_requests, first, last).withColumn("leave", F.lit(True))
    days = rows.unionByName(leave, allowMissingColumns=True).groupBy("employee_id", "attendance_date").agg(
        *(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("worked", "off", "leave", "open")),
        F.sum("effective").alias("effective"),
        F.sum("overtime").alias("overtime"),
    )
    worked, off, on_leave = F.col("worked"), F.col("off"), F.col("leave")
    counts = {
        "worked_days": worked,
        "off_days": ~worked & off,
        "leave_days": ~worked & ~off & on_leave,
        "absent_days": ~worked & ~off & ~on_leave,
        "worked_on_leave_days": worked & on_leave,
        "missing_clock_out_days": F.col("open"),
    }
    months = days.groupBy("employee_id", C.month_start("attendance_date").alias("month")).agg(
        *(F.count_if(when).alias(name) for name, when in counts.items()),
        C.hours_double(F.sum("effective")).alias("effective_hours"),
        C.hours_double(F.sum("overtime")).alias("overtime_hours"),
    )

    start, stop = F.lit(first), F.lit(last)
    calendar = F.sequence(F.trunc(start, "month"), stop, F.expr("INTERVAL 1 MONTH"))
    people = syncable_employees(employees).select("employee_id", F.explode(calendar).alias("month"))
    length = F.date_diff(F.least(F.last_day("month"), stop), F.greatest(F.col("month"), start)) + 1
    sheet = people.join(months, ["employee_id", "month"], "left").fillna(0)
    recorded = F.col("worked_days") + F.col("off_days") + F.col("leave_days") + F.col("absent_days")
    sheet = sheet.withColumn("unrecorded_days", (length - recorded).cast("bigint"))
    return sheet.select(*spark.createDataFrame([], TIMESHEET).columns)
