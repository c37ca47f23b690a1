"""Feed records to table rows: conversion, validation, flattening and explosion.

Every step is a projection (plus, for off-days, a join to the employees'
off-day lists), so they run as one pipelined stage per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions import columns as C


def _nz(c: str | Column) -> Column:
    """Empty text as NULL."""
    x = C.col(c)
    return F.when(x != F.lit(""), x)


def offday_names(employees: DataFrame) -> DataFrame:
    """Distinct (employee_id, lower-case weekday name) pairs from the off-day lists."""
    return (
        employees.where(F.col("employee_id").isNotNull() & F.col("offdays").isNotNull())
        .select("employee_id", F.explode(F.split("offdays", ",")).alias("day"))
        .select("employee_id", F.lower(F.trim("day")).alias("day"))
        .where(F.col("day") != "")
        .distinct()
    )


def normalize_attendance(records: DataFrame, employees: DataFrame) -> DataFrame:
    """Each attendance feed record as an attendance table row; nothing is dropped.

    Times become local wall-clock (UTC + 05:30, whole seconds); the date is
    the text before ``T``; missing hour figures become 0; lateness is taken on
    the instants with their fractions; the off-day flag comes from the
    employee's off-day list (any employee row with that id).
    """
    base = records.select(
        "file_name",
        "position",
        "id",
        F.col("employeeIdentifier").alias("employee_id"),
        C.iso_date("attendanceDate").alias("attendance_date"),
        C.local_time("shiftStartTime").alias("shift_start"),
        C.local_time("shiftEndTime").alias("shift_end"),
        C.hours_decimal("shiftDuration").alias("shift_duration"),
        C.local_time("first_in_text").alias("first_in_of_the_day_time"),
        C.local_time("last_out_text").alias("last_out_of_the_day_time"),
        C.hours_decimal("totalGrossHours").alias("total_gross_hours"),
        C.hours_decimal("totalBreakDuration").alias("total_break_duration"),
        C.hours_decimal("totalEffectiveHours").alias("total_effective_hours"),
        C.hours_decimal("totalEffectiveOvertimeDuration").alias("total_effective_overtime_duration"),
        C.late_minutes_from_text("first_in_text", "shiftStartTime").alias("late_minutes"),
    )
    base = base.withColumn("day", F.lower(F.date_format("attendance_date", "EEEE")))
    off = offday_names(employees).withColumn("is_offday", F.lit(True))
    joined = base.join(off, ["employee_id", "day"], "left")
    undertime = F.greatest(
        F.col("shift_duration") - F.col("total_effective_hours"), F.lit(0).cast("decimal(12,6)")
    ).cast("decimal(12,6)")
    return joined.select(
        "file_name",
        "position",
        "id",
        "employee_id",
        "attendance_date",
        "shift_start",
        "shift_end",
        "shift_duration",
        "first_in_of_the_day_time",
        "last_out_of_the_day_time",
        "total_gross_hours",
        "total_break_duration",
        "total_effective_hours",
        "total_effective_overtime_duration",
        undertime.alias("total_undertime"),
        F.coalesce(F.col("is_offday"), F.lit(False)).alias("is_offday"),
        "late_minutes",
    )


def reject_reason(shift_start: str | Column = "shift_start", shift_end: str | Column = "shift_end") -> Column:
    return F.when(C.col(shift_start).isNull(), F.lit("shift_start")).when(C.col(shift_end).isNull(), F.lit("shift_end"))


def split_invalid_attendance(normalized: DataFrame) -> DataFrame:
    """Every converted record, marked valid or rejected with a reason.

    A record is rejected when its shift start or end is missing or unparsable;
    bad punches, dates or hour figures never reject.
    """
    return normalized.withColumn("reason", reject_reason()).withColumn("valid", F.col("reason").isNull())


def _first_group(group_type: int) -> Column:
    return F.get(F.filter("groups", lambda g: g["groupType"] == F.lit(group_type)), 0)


def flatten_employees(records: DataFrame) -> DataFrame:
    """Each employee feed record as the flat attributes the employees table stores.

    Empty strings count as NULL. Division and group come from the first
    division-type group, then the department; location from the first
    location-type group, then the work location; machine from the first
    machine-type group. "First" is list order: a later group of the same type
    never replaces an empty first one.
    """
    division = F.coalesce(_nz(_first_group(2)["title"]), _nz("department.name"), _nz("departmentName"))
    loc = _first_group(3)
    manager = F.when(
        F.col("reportsTo").isNotNull(),
        _nz(F.trim(F.concat_ws(" ", _nz("reportsTo.firstName"), _nz("reportsTo.lastName")))),
    )
    return records.select(
        "file_name",
        "position",
        _nz("id").alias("employee_id"),
        _nz("displayName").alias("name"),
        division.alias("division"),
        division.alias("group_name"),
        F.coalesce(_nz(loc["id"]), _nz("workLocation.id")).alias("location_id"),
        F.coalesce(_nz(loc["title"]), _nz("workLocation.name")).alias("location_name"),
        _nz(_first_group(4)["title"]).alias("machine"),
        _nz("jobTitle.title").alias("jobtitle"),
        F.coalesce(_nz("mobilePhone"), _nz("workPhone")).alias("phone"),
        manager.alias("manager_name"),
        C.iso_date(_nz("joiningDate")).alias("joining_date"),
    )


def active_employee_records(records: DataFrame) -> DataFrame:
    """Records of people who have not resigned; an empty resignation date counts as resigned."""
    return records.where(F.col("resignationSubmittedDate").isNull())


def leave_request_key(employee: str | Column, from_text: str | Column, leave_type: str | Column) -> Column:
    """md5 hex of ``employee_fromDate_leaveType`` on the raw texts, NULL parts as ``null``."""
    parts = [F.coalesce(C.col(c), F.lit("null")) for c in (employee, from_text, leave_type)]
    return F.md5(F.concat_ws("_", *parts))


def explode_leave_requests(records: DataFrame) -> DataFrame:
    """One row per selected leave type of each request, with its stable key."""
    r = records.select(
        "file_name", "position", "employeeIdentifier", "employeeNumber", "fromDate", "toDate", "note", "status",
        F.posexplode("selection").alias("entry", "sel"),
    )
    return r.select(
        "file_name",
        "position",
        F.col("entry").cast("int").alias("entry"),
        leave_request_key("employeeIdentifier", "fromDate", "sel.leaveTypeName").alias("id"),
        F.col("employeeIdentifier").alias("employee_identifier"),
        F.col("employeeNumber").alias("employee_number"),
        C.iso_date("fromDate").alias("from_date"),
        C.iso_date("toDate").alias("to_date"),
        F.col("sel.leaveTypeName").alias("leave_type_name"),
        F.col("sel.count").alias("leave_days"),
        _nz("note").alias("reason"),
        "status",
    )


def explode_leave_balances(records: DataFrame) -> DataFrame:
    """One row per leave-type balance of each balance record."""
    r = records.select(
        "file_name", "position", "employeeIdentifier", "employeeNumber", "employeeName",
        F.posexplode("leaveBalance").alias("entry", "bal"),
    )
    return r.select(
        "file_name",
        "position",
        F.col("entry").cast("int").alias("entry"),
        F.col("employeeIdentifier").alias("employee_identifier"),
        F.col("employeeNumber").alias("employee_number"),
        F.col("employeeName").alias("employee_name"),
        F.col("bal.leaveTypeName").alias("leave_type_name"),
        F.col("bal.availableBalance").alias("available_balance"),
    )


def attendance_feed_quality(pages: DataFrame, employees: DataFrame) -> DataFrame:
    """Per landed attendance page: records, rejects, repeats, unknown people and bad punches.

    Counts that need only the page are array expressions on its record list;
    unknown employees need the employees table, so only (page, employee id)
    pairs are exploded and anti-joined. Failed pages give zeros.
    """
    ok = F.col("succeeded") == F.lit(True)
    data = F.when(ok, F.col("data"))

    def unparsable(text: Column) -> Column:
        return text.isNotNull() & C.instant_micros(text).isNull()

    per_page = pages.select(
        "file_name",
        "succeeded",
        F.coalesce(F.array_size(data), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(
            F.array_size(
                F.filter(
                    data,
                    lambda r: C.instant_micros(r["shiftStartTime"]).isNull() | C.instant_micros(r["shiftEndTime"]).isNull(),
                )
            ),
            F.lit(0),
        ).cast("bigint").alias("rejected"),
        F.coalesce(
            F.array_size(data) - F.array_size(F.array_distinct(F.transform(data, lambda r: r["id"]))), F.lit(0)
        ).cast("bigint").alias("repeated"),
        F.coalesce(
            F.array_size(
                F.filter(
                    data,
                    lambda r: unparsable(r["firstInOfTheDay"]["timestamp"]) | unparsable(r["lastOutOfTheDay"]["timestamp"]),
                )
            ),
            F.lit(0),
        ).cast("bigint").alias("bad_punch"),
    )
    known = employees.where(F.col("employee_id").isNotNull()).select(F.col("employee_id").alias("employee")).distinct()
    ids = pages.where(ok).select("file_name", F.explode("data.employeeIdentifier").alias("employee"))
    unknown = ids.join(known, "employee", "left_anti").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("unknown_employee")
    )
    out = per_page.join(unknown, "file_name", "left")
    return out.select(
        "file_name", "succeeded", "records", "rejected", "repeated",
        F.coalesce(F.col("unknown_employee"), F.lit(0)).cast("bigint").alias("unknown_employee"),
        "bad_punch",
    )
