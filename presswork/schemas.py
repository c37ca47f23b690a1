"""Declared schemas of the stored tables and the landed feed pages.

Every read uses one of these; nothing is inferred, so a malformed or partial
file cannot change a column's type and a scan reads only what a query uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = T.DecimalType(12, 6)
NTZ = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
D = T.DateType()
B = T.BooleanType()
I = T.IntegerType()
F64 = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_COLUMNS = (
    "id", "employee_id", "name", "floor", "division", "machine", "jobtitle",
    "regular_shift_start", "regular_shift_end", "offdays", "joining_date",
    "manager_name", "group_name", "location_id", "location_name", "phone",
)

EMPLOYEES = _struct(
    ("id", L), ("employee_id", S), ("name", S), ("floor", S), ("division", S),
    ("machine", S), ("jobtitle", S), ("regular_shift_start", S), ("regular_shift_end", S),
    ("offdays", S), ("joining_date", D), ("manager_name", S), ("group_name", S),
    ("location_id", S), ("location_name", S), ("phone", S),
)

ATTENDANCE = _struct(
    ("id", S), ("employee_id", S), ("attendance_date", D), ("shift_start", NTZ),
    ("shift_end", NTZ), ("shift_duration", HOURS), ("first_in_of_the_day_time", NTZ),
    ("last_out_of_the_day_time", NTZ), ("total_gross_hours", HOURS),
    ("total_break_duration", HOURS), ("total_effective_hours", HOURS),
    ("total_effective_overtime_duration", HOURS), ("total_undertime", HOURS),
    ("is_offday", B), ("late_minutes", L),
)
ATTENDANCE_COLUMNS = tuple(f.name for f in ATTENDANCE.fields)

LEAVE_REQUESTS = _struct(
    ("id", S), ("employee_identifier", S), ("employee_number", S), ("from_date", D),
    ("to_date", D), ("leave_type_name", S), ("leave_days", F64), ("reason", S), ("status", S),
)
LEAVE_REQUEST_COLUMNS = tuple(f.name for f in LEAVE_REQUESTS.fields)

LEAVE_BALANCES = _struct(
    ("employee_identifier", S), ("employee_number", S), ("employee_name", S),
    ("leave_type_name", S), ("available_balance", F64),
)
LEAVE_BALANCE_COLUMNS = tuple(f.name for f in LEAVE_BALANCES.fields)

JOBS = _struct(("job_id", L), ("job_no", S), ("job_name", S))

PASSES = _struct(
    ("cid", S), ("job_id", L), ("machine_used", S), ("pass_start", NTZ), ("pass_stop", NTZ),
    ("pass_minutes", L), ("wash_start", NTZ), ("wash_end", NTZ),
    ("post_wash_start", NTZ), ("post_wash_end", NTZ),
)

PAUSES = _struct(("cid", S), ("duration_seconds", L), ("reason", S))

CREW_DAYS = _struct(("log_id", L), ("employee_id", S), ("work_date", D), ("machine", S))

EMPLOYEE_REQUESTS = _struct(
    ("request_id", L), ("requested_at", NTZ), ("action", S), ("employee_id", S),
    ("fields", T.ArrayType(_struct(("name", S), ("value", S)))),
)

# Feed records keep the HR system's camelCase names; dates and times stay text.
ATTENDANCE_RECORD = _struct(
    ("id", S), ("employeeIdentifier", S), ("attendanceDate", S), ("shiftStartTime", S),
    ("shiftEndTime", S), ("shiftDuration", F64), ("firstInOfTheDay", _struct(("timestamp", S))),
    ("lastOutOfTheDay", _struct(("timestamp", S))), ("totalGrossHours", F64),
    ("totalBreakDuration", F64), ("totalEffectiveHours", F64),
    ("totalEffectiveOvertimeDuration", F64),
)

EMPLOYEE_RECORD = _struct(
    ("id", S), ("firstName", S), ("middleName", S), ("lastName", S), ("displayName", S),
    ("joiningDate", S), ("resignationSubmittedDate", S),
    ("groups", T.ArrayType(_struct(("id", S), ("title", S), ("name", S), ("groupType", I)))),
    ("reportsTo", _struct(("firstName", S), ("lastName", S))),
    ("workLocation", _struct(("id", S), ("name", S))),
    ("jobTitle", _struct(("identifier", S), ("title", S))),
    ("department", _struct(("name", S))),
    ("departmentName", S), ("workPhone", S), ("homePhone", S), ("mobilePhone", S),
)

LEAVE_REQUEST_RECORD = _struct(
    ("employeeIdentifier", S), ("employeeNumber", S), ("fromDate", S), ("toDate", S),
    ("note", S), ("status", S),
    ("selection", T.ArrayType(_struct(("leaveTypeName", S), ("count", F64)))),
)

LEAVE_BALANCE_RECORD = _struct(
    ("employeeIdentifier", S), ("employeeNumber", S), ("employeeName", S),
    ("leaveBalance", T.ArrayType(_struct(("leaveTypeName", S), ("availableBalance", F64)))),
)


def page_schema(record: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    """Schema of one landed page: envelope fields plus the record array."""
    return _struct(
        ("file_name", S), ("succeeded", B), ("totalPages", I), *extra,
        ("data", T.ArrayType(record)),
    )


ATTENDANCE_PAGES = page_schema(
    ATTENDANCE_RECORD, ("totalRecords", I), ("message", S), ("errors", T.ArrayType(S))
)
EMPLOYEE_PAGES = page_schema(EMPLOYEE_RECORD, ("totalRecords", I))
LEAVE_REQUEST_PAGES = page_schema(LEAVE_REQUEST_RECORD)
LEAVE_BALANCE_PAGES = page_schema(LEAVE_BALANCE_RECORD)

#: When a feed record arrived: its page file (names sort in arrival order) and its place there.
ARRIVAL = _struct(("file_name", S), ("position", I))

TABLES: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "attendance": ATTENDANCE,
    "leave_requests": LEAVE_REQUESTS,
    "leave_balances": LEAVE_BALANCES,
    "jobs": JOBS,
    "passes": PASSES,
    "pauses": PAUSES,
    "crew_days": CREW_DAYS,
    "employee_requests": EMPLOYEE_REQUESTS,
    "attendance_pages": ATTENDANCE_PAGES,
    "employee_pages": EMPLOYEE_PAGES,
    "leave_request_pages": LEAVE_REQUEST_PAGES,
    "leave_balance_pages": LEAVE_BALANCE_PAGES,
}
