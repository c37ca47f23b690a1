"""Labour hours per job and monthly timesheets: hand-made cases, and the same results as SQL that compares every pair."""

from __future__ import annotations

import os

import pytest

from builders import attendance_df, d, day, employee, employees_df, pass_row, passes_df
from conftest import DATA_ROOT, assert_same
from presswork import schemas
from presswork.operators.labour import job_labour_hours
from presswork.operators.timesheet import monthly_timesheet
from presswork.plans import payroll


@pytest.mark.parametrize("job", [payroll.job_labour_hours, payroll.monthly_timesheet], ids=lambda job: job.__name__)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, getattr(payroll, f"{job.__name__.upper()}_SQL"))


def _labour(spark, passes, log, days, jobs=()):
    crew = spark.createDataFrame([(n, *entry) for n, entry in enumerate(log)], schemas.CREW_DAYS)
    got = job_labour_hours(passes_df(spark, passes), spark.createDataFrame(list(jobs), schemas.JOBS), crew, attendance_df(spark, days))
    return {r.job_id: (r.job_no, r.passes, r.press_hours, r.labour_hours, r.after_shift_hours) for r in got.collect()}


def test_hours_after_shift_end_are_a_part_of_the_labour(spark):
    passes = [pass_row("p", " KOMORI", "2024-03-01 17:00:00", "2024-03-01 19:00:00")]
    days = [day("a", "2024-03-01", "09:00:00", "2024-03-01 18:30:00")]
    log = [("a", d("2024-03-01"), "Komori"), ("a", d("2024-03-01"), "komori")]
    assert _labour(spark, passes, log, days, [(1, "J1", None)]) == {1: ("J1", 1, 2.0, 1.5, 0.5)}


def test_overlaps_across_midnight_count_once_for_each_pass_and_person(spark):
    passes = [
        pass_row("night", "RYOBI2", "2024-03-01 22:00:00", "2024-03-02 03:00:00", job_id=1),
        pass_row("same time", "Ryobi 2", "2024-03-01 23:00:00", "2024-03-02 01:00:00", job_id=1),
        pass_row("open", "RYOBI2", "2024-03-01 23:00:00", None, job_id=2),
        pass_row("reversed", "RYOBI2", "2024-03-01 23:00:00", "2024-03-01 22:00:00", job_id=2),
        pass_row("no press", None, "2024-03-01 23:00:00", "2024-03-02 01:00:00", job_id=None),
    ]
    days = [
        day("a", "2024-03-01", "20:00:00", "2024-03-02 02:00:00", start="20:00:00"),
        day("b", "2024-03-01", "23:30:00", "2024-03-02 05:00:00", start="20:00:00"),
        day("elsewhere", "2024-03-01", "20:00:00", "2024-03-02 05:00:00", start="20:00:00"),
    ]
    log = [("a", d("2024-03-01"), "RYOBI2"), ("b", d("2024-03-01"), "Ryobi 2"), ("elsewhere", d("2024-03-01"), None)]
    got = _labour(spark, passes, log, days)
    # Night pass: a 22-02, b 23:30-03; the other one: a 23-01, b 23:30-01.
    assert got[1] == (None, 2, 7.0, 4.0 + 3.5 + 2.0 + 1.5, 0.0)
    assert got[2] == (None, 2, 0.0, 0.0, 0.0)
    assert got[None] == (None, 1, 2.0, 0.0, 0.0)


def test_labour_has_no_join_on_ranges(spark):
    got = job_labour_hours(*(spark.createDataFrame([], s) for s in (schemas.PASSES, schemas.JOBS, schemas.CREW_DAYS, schemas.ATTENDANCE)))
    assert got.collect() == []
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_each_calendar_day_counts_once(spark):
    people = employees_df(spark, [employee(1, "a"), employee(2, "a"), employee(3, "unseen"), employee(4, "")])
    days = attendance_df(spark, [
        day("a", "2024-01-30", "09:00:00", "2024-01-30 18:00:00", effective="8", overtime="1"),
        day("a", "2024-01-31", is_offday=True, effective="0"),
        day("a", "2024-02-01", "09:00:00", None, effective="0", overtime="-0.5"),
        day("a", "2024-02-02", effective="0"),
        day("a", "2024-02-05", effective="0"),
        day("stranger", "2024-02-10", "09:00:00", None),
    ])

    def leave(id, start, stop, status="Approved"):
        return (id, "a", None, d(start), stop and d(stop), "Annual", 1.0, None, status)

    requests = spark.createDataFrame([
        leave("1", "2024-01-31", "2024-02-03", " approved "), leave("2", "2024-02-02", "2024-02-04"),
        leave("3", "2024-02-05", "2024-02-05", "Rejected"), leave("4", "2024-02-06", None), leave("5", "2024-02-09", "2024-03-09"),
    ], schemas.LEAVE_REQUESTS)
    got = {(r.employee_id, r.month.month): tuple(r)[2:] for r in monthly_timesheet(people, days, requests).collect()}
    assert got == {
        ("a", 1): (1, 1, 0, 0, 0, 0, 0, 8.0, 1.0),
        # Leave on 2 to 4 and 9 to 10 February; nothing is known of 6 to 8.
        ("a", 2): (1, 0, 5, 1, 3, 1, 1, 0.0, -0.5),
        ("unseen", 1): (0, 0, 0, 0, 2, 0, 0, 0.0, 0.0),
        ("unseen", 2): (0, 0, 0, 0, 10, 0, 0, 0.0, 0.0),
    }
    for (_, month), row in got.items():
        assert sum(row[:5]) == (2 if month == 1 else 10)


def test_no_attendance_gives_no_timesheet(spark):
    none = spark.createDataFrame([], schemas.LEAVE_REQUESTS)
    got = monthly_timesheet(employees_df(spark, [employee(1, "a")]), attendance_df(spark, []), none)
    assert got.collect() == [] and dict(got.dtypes)["month"] == "date"
