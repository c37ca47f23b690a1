"""Small hand-built tables for edge-case tests.

All people, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from presswork import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def employee(id, employee_id, name="p", floor="Ground Floor", division="CTP", machine=None, jobtitle="t",
             offdays=None, **kw):
    row = dict(
        id=id, employee_id=employee_id, name=name, floor=floor, division=division, machine=machine,
        jobtitle=jobtitle, regular_shift_start="09:00:00", regular_shift_end="18:00:00", offdays=offdays,
        joining_date=None, manager_name=None, group_name=division, location_id=None, location_name=None, phone=None,
    )
    row.update(kw)
    return tuple(row[c] for c in schemas.EMPLOYEE_COLUMNS)


def day(employee_id, date, first_in=None, last_out=None, start="09:00:00", overtime="0", effective="8",
        gross="8.5", undertime=None, is_offday=False, id=None, late_minutes=0):
    dd = d(date)
    start_ts = ts(f"{date} {start}")
    row = dict(
        id=id or f"{employee_id}-{date}", employee_id=employee_id, attendance_date=dd, shift_start=start_ts,
        shift_end=start_ts + dt.timedelta(hours=9), shift_duration=Decimal("9"),
        first_in_of_the_day_time=ts(f"{date} {first_in}") if first_in else None,
        last_out_of_the_day_time=ts(last_out) if last_out else None,
        total_gross_hours=Decimal(gross), total_break_duration=Decimal("0.5"),
        total_effective_hours=Decimal(effective), total_effective_overtime_duration=Decimal(overtime),
        total_undertime=Decimal(undertime) if undertime is not None else None, is_offday=is_offday,
        late_minutes=late_minutes,
    )
    return tuple(row[c] for c in schemas.ATTENDANCE_COLUMNS)


def employees_df(spark, rows):
    return spark.createDataFrame(rows, schemas.EMPLOYEES)


def attendance_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ATTENDANCE)


def pass_row(cid, machine, start, stop, minutes=None, wash=None, post=None, job_id=1):
    return (
        cid, job_id, machine, ts(start), ts(stop) if stop else None, minutes,
        ts(wash[0]) if wash else None, ts(wash[1]) if wash and wash[1] else None,
        ts(post[0]) if post else None, ts(post[1]) if post and post[1] else None,
    )


def passes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PASSES)


def pauses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PAUSES)


def land_pages(folder, pages):
    """Write the records of each page as a file; the last name gets the oldest write time."""
    os.makedirs(folder)
    for i, records in enumerate(pages):
        path = os.path.join(folder, f"page-{i}.json")
        with open(path, "w") as f:
            json.dump({"succeeded": True, "totalPages": len(pages), "data": records}, f)
        os.utime(path, (1_700_000_000 - 100 * i,) * 2)
    return str(folder)
