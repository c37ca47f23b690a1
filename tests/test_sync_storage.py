"""How syncs store their tables: only touched parts are written, large dates by several tasks, and changes are counted exactly."""

from __future__ import annotations

import datetime as dt
import glob

from builders import attendance_df, d, day, employee, employees_df, land_pages
from presswork import schemas
from presswork.operators.employees import refresh_windows
from presswork.operators.merge import patch_employees
from presswork.plans import sync as plans
from presswork.sources.tables import Tables
from presswork.streaming import sync
from presswork.streaming.store import VersionedTable


def test_a_run_counts_the_rows_it_changed_in_every_table(spark, small_dir, tmp_path):
    out, t = str(tmp_path), Tables(spark, small_dir)
    changed = {r.table_name: r.changed for r in plans.hr_sync_run(spark, small_dir, out).collect()}
    for name, count in changed.items():
        before = getattr(t, name)
        assert count == getattr(sync, f"{name}_store")(spark, out).current(before).exceptAll(before).count() > 0, name


def test_an_employee_batch_rewrites_only_the_parts_it_names(spark, tmp_path):
    people = employees_df(spark, [employee(n, f"e{n}") for n in range(200)] + [employee(900, None)])
    landing = land_pages(tmp_path / "in", [[{"id": "e7", "displayName": "renamed"}, {"id": "new", "displayName": "n"}]])
    table, report = sync.sync_employees(spark, landing, people, str(tmp_path / "out"), "json")
    written = glob.glob(f"{tmp_path}/out/employees/data/batch_id=0/key_part=*")
    assert 1 <= len(written) <= 2 and report.total("changed") == 2
    rows = {r.employee_id: r for r in table.collect()}
    assert len(rows) == 202 and rows["e7"].name == "renamed" and rows["new"].id == 901 and table.columns == people.columns


def test_a_large_date_is_written_by_several_tasks(spark, tmp_path):
    numbered = spark.range(60_000).selectExpr("cast(id AS string) AS id", "DATE'2024-03-01' AS attendance_date")
    rows = attendance_df(spark, []).unionByName(numbered, allowMissingColumns=True)
    store = VersionedTable(spark, str(tmp_path), schemas.ATTENDANCE, "attendance_date")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        store.write(rows.repartition(8), 0, rows.select("attendance_date"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(glob.glob(f"{tmp_path}/data/batch_id=0/attendance_date=2024-03-01/*.parquet")) > 1
    assert store.current(attendance_df(spark, [])).count() == 60_000


def test_records_outside_the_window_are_held_back(spark, tmp_path):
    def record(employee_id, date, hours):
        return {
            "id": f"{employee_id}{date}", "employeeIdentifier": employee_id, "attendanceDate": date, "totalGrossHours": hours,
            "shiftStartTime": f"{date}T03:30:00Z", "shiftEndTime": f"{date}T12:30:00Z",
        }

    people = employees_df(spark, [employee(1, "seen"), employee(2, "unseen")])
    stored = attendance_df(spark, [day("seen", "2024-03-20"), day("seen", "2024-03-10"), day("unseen", "2024-03-10")])
    landing = land_pages(tmp_path / "in", [
        [record("seen", "2024-03-19", 1.0), record("seen", "2024-03-10", 2.0), record("stranger", "2024-03-20", 3.0)],
        [record("unseen", "2024-03-10", 4.0), record("unseen", "2024-03-01", 5.0), {**record("seen", "2024-03-19", 6.0), "shiftEndTime": None}],
    ])

    def run():
        table, _ = sync.sync_attendance(
            spark, landing, people, stored, str(tmp_path / "out"), "json",
            windows=lambda employees, attendance: refresh_windows(employees, attendance, "2024-03-20"),
        )
        hours = {(r.employee_id, r.attendance_date.day): float(r.total_gross_hours) for r in table.collect()}
        held = sorted((r.employee_id, r.attendance_date.day) for r in sync.held_back_attendance(spark, str(tmp_path / "out")).collect())
        return hours, held, sync.rejected_attendance(spark, str(tmp_path / "out")).count()

    # With a row for the day, one day back may change; without one, fourteen.
    wanted = (
        {("seen", 20): 8.5, ("seen", 10): 8.5, ("seen", 19): 1.0, ("unseen", 10): 4.0},
        [("seen", 10), ("stranger", 20), ("unseen", 1)],
        1,
    )
    assert run() == wanted
    assert run() == wanted


def test_a_patch_can_change_the_employee_id(spark):
    people = employees_df(spark, [employee(1, "a", joining_date=dt.date(2024, 1, 1)), employee(2, "b")])
    patch = spark.createDataFrame([("a", {"employee_id": "c", "joining_date": "2024-02-01", "floor": None})], "employee_id string, fields map<string,string>")
    got = {r.id: (r.employee_id, r.joining_date, r.floor) for r in patch_employees(people, patch).collect()}
    assert got == {1: ("c", d("2024-02-01"), None), 2: ("b", None, "Ground Floor")}
