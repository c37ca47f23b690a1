"""Syncs give the same table however the landed files are split, even if files were written against their names' order."""

from __future__ import annotations

import pytest

from builders import attendance_df, employee, employees_df, land_pages
from presswork import schemas
from presswork.streaming import stats, sync


def _day(hours, clock_out):
    return {
        "id": "r", "employeeIdentifier": "a", "attendanceDate": "2024-03-01", "shiftStartTime": "2024-03-01T03:30:00Z",
        "shiftEndTime": "2024-03-01T12:30:00Z", "firstInOfTheDay": {"timestamp": "2024-03-01T03:20:00Z"},
        "lastOutOfTheDay": {"timestamp": "2024-03-01T12:30:00Z"} if clock_out else None, "totalGrossHours": hours,
    }


@pytest.mark.parametrize("max_files", [1, 1000])
def test_attendance_keeps_the_last_named_record(spark, tmp_path, max_files):
    landing = land_pages(tmp_path / "in", [[_day(0.0, False)], [_day(4.0, False)], [_day(9.0, True)]])
    people = employees_df(spark, [employee(1, "a")])
    table, _ = sync.sync_attendance(spark, landing, people, attendance_df(spark, []), str(tmp_path / "t"), "json", max_files)
    assert table.columns == list(schemas.ATTENDANCE_COLUMNS)
    assert [float(r.total_gross_hours) for r in table.collect()] == [9.0]
    counts = stats.attendance_stream_stats(spark, landing, people, str(tmp_path / "s"), "json", max_files).collect()
    assert [(r.records, r.present, r.no_clock_out) for r in counts] == [(1, 1, 0)]


@pytest.mark.parametrize("max_files", [1, 1000])
def test_employees_keep_the_last_named_record_and_machine(spark, tmp_path, max_files):
    def person(id, title, machine=None):
        groups = [{"id": "g", "title": machine, "groupType": 4}] if machine else []
        return {"id": id, "displayName": id, "jobTitle": {"title": title}, "groups": groups}

    pages = [[person("a", "first", "Komori")], [person("a", "second", "Ryobi 2"), person("new", "x")], [person("a", "third"), person("new", "y")]]
    people = employees_df(spark, [employee(5, "a", machine="Ryobi 3")])
    table, _ = sync.sync_employees(spark, land_pages(tmp_path / "in", pages), people, str(tmp_path / "t"), "json", max_files)
    assert sorted((r.id, r.employee_id, r.jobtitle, r.machine) for r in table.collect()) == [
        (5, "a", "third", "Ryobi 2"), (6, "new", "y", None),
    ]


@pytest.mark.parametrize("max_files", [1, 1000])
def test_leave_requests_keep_first_dates_and_last_status(spark, tmp_path, max_files):
    def request(to, status):
        return {
            "employeeIdentifier": "a", "fromDate": "2024-03-04T00:00:00Z", "toDate": f"2024-03-{to}T00:00:00Z", "status": status,
            "selection": [{"leaveTypeName": "Annual", "count": 1.0}],
        }

    pages = [[request("05", "Pending")], [request("06", "Rejected")], [request("07", "Approved")]]
    none = spark.createDataFrame([], schemas.LEAVE_REQUESTS)
    table, _ = sync.sync_leave_requests(spark, land_pages(tmp_path / "in", pages), none, str(tmp_path / "t"), "json", max_files)
    assert [(str(r.to_date), r.status) for r in table.collect()] == [("2024-03-05", "Approved")]


@pytest.mark.parametrize("max_files", [1, 1000])
def test_leave_balances_keep_the_last_named_list_and_clearing(spark, tmp_path, max_files):
    def balance(id, *days):
        return {"employeeIdentifier": id, "leaveBalance": [{"leaveTypeName": "Annual", "availableBalance": d} for d in days]}

    pages = [[balance("a", 1.0), balance("b", 1.0)], [balance("a", 2.0)], [balance("a", 3.0), balance("b")]]
    none = spark.createDataFrame([], schemas.LEAVE_BALANCES)
    table, _ = sync.sync_leave_balances(spark, land_pages(tmp_path / "in", pages), none, str(tmp_path / "t"), "json", max_files)
    assert [(r.employee_identifier, r.available_balance) for r in table.collect()] == [("a", 3.0)]
