"""Feed conversion and merge rules, on hand-built pages and on the small data folder.

Identifiers, names and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import d, employee, employees_df
from conftest import DATA_ROOT
from presswork import schemas
from presswork.operators import ingest as I
from presswork.operators import merge as M
from presswork.sources import pages as PG
from presswork.sources.tables import Tables
from presswork.streaming import sync as SY


def att_record(rid, emp, date, start="03:30:00", first_in=None, last_out=None):
    return (
        rid, emp, f"{date}T00:00:00Z", f"{date}T{start}Z" if start else None, f"{date}T12:30:00Z", 9.0,
        (f"{date}T{first_in}Z",) if first_in else None, (f"{date}T{last_out}Z",) if last_out else None,
        8.0, 0.5, 7.5, 0.0,
    )


def att_pages(spark, pages):
    rows = [(name, ok, 1, len(recs or []), None, [], recs) for name, ok, recs in pages]
    return spark.createDataFrame(rows, schemas.ATTENDANCE_PAGES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_offday_flag_reads_the_employee_list(spark):
    emps = employees_df(spark, [employee(1, "a", offdays="saturday, SUNDAY"), employee(2, "b", offdays="Sun"),
                                employee(3, "c", offdays=None)])
    pages = att_pages(spark, [("p1", True, [att_record("r1", "a", "2024-01-07"), att_record("r2", "b", "2024-01-07"),
                                            att_record("r3", "c", "2024-01-07")])])
    got = {r.employee_id: r.is_offday for r in I.normalize_attendance(PG.attendance_records(pages), emps).collect()}
    assert got == {"a": True, "b": False, "c": False}


def test_failed_pages_give_no_records_and_bad_shift_times_are_rejected(spark):
    emps = employees_df(spark, [employee(1, "a")])
    pages = att_pages(spark, [("p1", False, None), ("p2", True, [att_record("r1", "a", "2024-01-02", start="junk"),
                                                                att_record("r2", "a", "2024-01-03", first_in="junk")])])
    flagged = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(pages), emps))
    got = sorted((r.id, r.valid, r.reason) for r in flagged.collect())
    assert got == [("r1", False, "shift_start"), ("r2", True, None)]


def test_last_arrival_wins_and_repeats_change_nothing(spark):
    emps = employees_df(spark, [employee(1, "a")])
    base = spark.createDataFrame([], schemas.ATTENDANCE)
    pages = att_pages(spark, [
        ("p1", True, [att_record("r1", "a", "2024-01-02", first_in="03:40:00")]),
        ("p2", True, [att_record("r1b", "a", "2024-01-02", first_in="03:40:00", last_out="12:00:00")]),
    ])
    valid = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(pages), emps)).where("valid")
    once = M.upsert_attendance(base, valid)
    got = once.collect()
    assert len(got) == 1 and got[0].id == "r1b" and got[0].last_out_of_the_day_time == dt.datetime(2024, 1, 2, 17, 30)
    assert _rows(M.upsert_attendance(once, valid)) == _rows(once)


def test_merge_laws_on_the_small_folder(spark):
    t = Tables(spark, os.path.join(DATA_ROOT, "sf0.001"))
    conv = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(t.attendance_pages), t.employees))
    valid = conv.where("valid")
    whole = M.upsert_attendance(t.attendance, valid)
    names = sorted(r.file_name for r in valid.select("file_name").distinct().collect())
    cut = names[len(names) // 2]
    stepwise = M.upsert_attendance(
        M.upsert_attendance(t.attendance, valid.where(F.col("file_name") <= cut)), valid.where(F.col("file_name") > cut)
    )
    assert _rows(stepwise) == _rows(whole)
    assert _rows(M.upsert_attendance(whole, valid)) == _rows(whole)


def test_stream_equals_batch_and_a_rerun_changes_nothing(spark, tmp_path):
    base = os.path.join(DATA_ROOT, "sf0.001")
    t = Tables(spark, base)
    out = str(tmp_path / "sync")
    streamed, report = SY.sync_attendance(spark, t.path("attendance_pages"), t.employees, t.attendance, out)
    first = _rows(streamed)
    conv = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(t.attendance_pages), t.employees))
    assert first == _rows(M.upsert_attendance(t.attendance, conv.where("valid")))
    again, report2 = SY.sync_attendance(spark, t.path("attendance_pages"), t.employees, t.attendance, out)
    assert report2.batches == [] and _rows(again) == first
    assert SY.rejected_attendance(spark, out).count() == report.total("rejected")


def test_replayed_batch_leaves_the_same_table(spark, tmp_path):
    base = os.path.join(DATA_ROOT, "sf0.001")
    t = Tables(spark, base)
    store = SY.attendance_store(spark, str(tmp_path / "replay"))
    pages = t.attendance_pages
    SY.merge_attendance_batch(store, t.attendance, t.employees, pages, 0, str(tmp_path / "q"))
    once = _rows(store.current(t.attendance))
    SY.merge_attendance_batch(store, t.attendance, t.employees, pages, 0, str(tmp_path / "q"))
    assert _rows(store.current(t.attendance)) == once


def emp_record(rid, name, groups=None, department=None, machine=None, mobile=None, resigned=None):
    return (
        rid, "F", None, "L", name, "2020-05-01T00:00:00Z", resigned, groups, None, None, None,
        (department,) if department else None, None, None, None, mobile,
    )


def emp_pages(spark, records):
    return spark.createDataFrame([("e1", True, 1, len(records), records)], schemas.EMPLOYEE_PAGES)


def test_first_division_group_wins_even_when_empty(spark):
    groups = [("g1", "", "n", 2), ("g2", "Other", "n", 2), ("g3", "Komori", "n", 4)]
    pages = emp_pages(spark, [emp_record("x", "P One", groups=groups, department="CTP")])
    r = I.flatten_employees(PG.employee_records(pages)).first()
    assert (r.division, r.group_name, r.machine, r.joining_date) == ("CTP", "CTP", "Komori", d("2020-05-01"))


def test_employee_upsert_keeps_machine_and_clears_phone(spark):
    stored = employees_df(spark, [employee(5, "x", machine="Komori", phone="555-0100", floor="2nd Floor")])
    pages = emp_pages(spark, [emp_record("x", "New Name"), emp_record("y", "Someone", mobile="555-0199")])
    flat = I.flatten_employees(I.active_employee_records(PG.employee_records(pages)))
    got = {r.employee_id: r for r in M.upsert_employees(stored, flat).collect()}
    assert (got["x"].machine, got["x"].phone, got["x"].name, got["x"].floor, got["x"].id) == (
        "Komori", None, "New Name", "2nd Floor", 5
    )
    assert (got["y"].id, got["y"].regular_shift_start, got["y"].regular_shift_end) == (6, "00:00:00", "00:00:00")


def test_resigned_people_are_skipped(spark):
    pages = emp_pages(spark, [emp_record("x", "A", resigned=""), emp_record("y", "B")])
    assert [r.id for r in I.active_employee_records(PG.employee_records(pages)).collect()] == ["y"]


def test_leave_request_update_keeps_first_end_date(spark):
    key_rows = [("k", "e1", "n1", d("2024-03-01"), d("2024-03-02"), "Sick", 1.0, "r", "Pending")]
    table = spark.createDataFrame(key_rows, schemas.LEAVE_REQUESTS)
    change = spark.createDataFrame(
        [("f2", 0, 0, "k", "e1", "n1", d("2024-03-01"), d("2024-03-05"), "Sick", 2.0, None, "Approved")],
        "file_name string, position int, entry int, id string, employee_identifier string, employee_number string, "
        "from_date date, to_date date, leave_type_name string, leave_days double, reason string, status string",
    )
    r = M.upsert_leave_requests(table, change).first()
    assert (r.status, r.to_date, r.leave_days, r.reason) == ("Approved", d("2024-03-02"), 2.0, None)


def test_empty_balance_list_clears_the_employee(spark):
    table = spark.createDataFrame(
        [("e1", "n1", "A", "Sick", 3.0), ("e2", "n2", "B", "Sick", 1.0)], schemas.LEAVE_BALANCES
    )
    records = spark.createDataFrame(
        [("f1", 0, "e1", "n1", "A", [("Casual", 2.0)]), ("f2", 0, "e1", "n1", "A", [])],
        "file_name string, position int, employeeIdentifier string, employeeNumber string, employeeName string, "
        "leaveBalance array<struct<leaveTypeName:string,availableBalance:double>>",
    )
    got = _rows(M.replace_leave_balances(table, records))
    assert got == [("e2", "n2", "B", "Sick", 1.0)]


def test_leave_key_writes_null_parts_as_text(spark):
    df = spark.createDataFrame([("e1", None, "Sick")], "a string, b string, c string")
    import hashlib

    want = hashlib.md5(b"e1_null_Sick").hexdigest()
    assert df.select(I.leave_request_key("a", "b", "c").alias("k")).first().k == want


def test_admin_requests_apply_in_order(spark):
    stored = employees_df(spark, [employee(1, "a", name="Old"), employee(2, "b"), employee(3, None, name="Manual")])
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 1, 1), "update", "a", [("name", "Mid"), ("floor", "3rd Floor")]),
            (2, dt.datetime(2024, 1, 2), "update", "a", [("name", None), ("bogus", "x")]),
            (3, dt.datetime(2024, 1, 3), "delete", "b", []),
            (4, dt.datetime(2024, 1, 4), "create", None, [("name", "Fresh"), ("machine", "Komori")]),
            (5, dt.datetime(2024, 1, 5), "update", "zzz", [("name", "Nobody")]),
            (6, dt.datetime(2024, 1, 6), "update", "", [("name", "Nobody")]),
        ],
        schemas.EMPLOYEE_REQUESTS,
    )
    got = {r.id: r for r in M.apply_employee_requests(stored, reqs).collect()}
    assert set(got) == {1, 3, 4}
    assert (got[1].name, got[1].floor) == (None, "3rd Floor")
    assert (got[4].name, got[4].machine, got[4].employee_id) == ("Fresh", "Komori", None)
    assert got[3].name == "Manual"


def test_sync_counts_treat_a_repeated_new_key_as_an_update(spark):
    emps = employees_df(spark, [employee(1, "a")])
    pages = att_pages(spark, [("p1", True, [att_record("r1", "a", "2024-01-02"), att_record("r1", "a", "2024-01-02"),
                                            att_record("r2", "a", "2024-01-03", start=None)])])
    conv = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(pages), emps))
    r = M.attendance_sync_counts(spark.createDataFrame([], schemas.ATTENDANCE), conv).first()
    assert (r.new_count, r.updated_count, r.rejected_count) == (1, 1, 1)


def test_hr_run_twice_changes_nothing_the_second_time(spark, tmp_path):
    from presswork.plans import sync as PS

    base = os.path.join(DATA_ROOT, "sf0.001")
    out = str(tmp_path / "hr")
    first = {r.table_name: r for r in PS.hr_sync_run(spark, base, out).collect()}
    assert set(first) == {"employees", "attendance", "leave_requests", "leave_balances"}
    assert all(r.succeeded for r in first.values()) and first["attendance"].changed > 0
    t = Tables(spark, base)
    merged = SY.attendance_store(spark, out).current(t.attendance)
    assert first["attendance"].changed == merged.exceptAll(t.attendance).count()
    second = {r.table_name: r for r in PS.hr_sync_run(spark, base, out).collect()}
    assert all(r.changed == 0 and r.succeeded for r in second.values())
    assert {k: r.rows for k, r in second.items()} == {k: r.rows for k, r in first.items()}


def _land_json_pages(spark, base, folder, table="attendance_pages"):
    """Write each page of a page table of the small folder as its own JSON document."""
    import json

    os.makedirs(folder)
    pages = getattr(Tables(spark, base), table).orderBy("file_name").collect()
    for i, page in enumerate(pages):
        doc = page.asDict(recursive=True)
        doc.pop("file_name")
        with open(os.path.join(folder, f"page-{i:06d}.json"), "w") as fh:
            json.dump(doc, fh)
    return len(pages)


def test_landed_json_pages_sync_like_the_page_table(spark, tmp_path):
    base = os.path.join(DATA_ROOT, "sf0.001")
    t = Tables(spark, base)
    landing = str(tmp_path / "landing")
    _land_json_pages(spark, base, landing)
    # A truncated file, made up for the test: it must not fail the read.
    with open(os.path.join(landing, "page-999999.json"), "w") as fh:
        fh.write('{"succeeded": true, "data": [')
    pages = PG.landed_pages(spark, landing, schemas.ATTENDANCE_PAGES)
    assert PG.attendance_records(pages).count() == PG.attendance_records(t.attendance_pages).count()
    from_json, _ = SY.sync_attendance(spark, landing, t.employees, t.attendance, str(tmp_path / "j"), "json")
    from_table, _ = SY.sync_attendance(spark, t.path("attendance_pages"), t.employees, t.attendance, str(tmp_path / "p"))
    assert _rows(from_json) == _rows(from_table)


def test_polling_sync_resumes_from_its_checkpoint(spark, tmp_path):
    base = os.path.join(DATA_ROOT, "sf0.001")
    t = Tables(spark, base)
    landing = str(tmp_path / "landing")
    _land_json_pages(spark, base, landing)
    out = str(tmp_path / "poll")
    q = SY.start_attendance_sync(spark, landing, lambda: t.employees, t.attendance, out, interval="1 second")
    q.processAllAvailable()
    q.stop()
    polled = _rows(SY.attendance_store(spark, out).current(t.attendance))
    once, _ = SY.sync_attendance(spark, t.path("attendance_pages"), t.employees, t.attendance, str(tmp_path / "o"))
    assert polled == _rows(once)


def test_json_export_keeps_null_fields_and_replaces_on_rerun(spark, tmp_path):
    import glob
    import json

    from presswork.sources.export import export_report

    out = str(tmp_path / "report")
    export_report(spark.createDataFrame([("komori", None)], "machine string, crew_hours double"), out, "json")
    export_report(spark.createDataFrame([("ryobi 2", None)], "machine string, crew_hours double"), out, "json")
    docs = [json.loads(line) for f in glob.glob(f"{out}/*.json") for line in open(f) if line.strip()]
    assert docs == [{"machine": "ryobi 2", "crew_hours": None}]


def test_many_small_batches_equal_one_merge(spark, tmp_path):
    base = os.path.join(DATA_ROOT, "sf0.001")
    t = Tables(spark, base)
    landing = str(tmp_path / "landing")
    pages = _land_json_pages(spark, base, landing)
    streamed, report = SY.sync_attendance(
        spark, landing, t.employees, t.attendance, str(tmp_path / "s"), "json", max_files=max(1, pages // 4)
    )
    assert len(report.batches) >= 4
    conv = I.split_invalid_attendance(I.normalize_attendance(PG.attendance_records(t.attendance_pages), t.employees))
    assert _rows(streamed) == _rows(M.upsert_attendance(t.attendance, conv.where("valid")))


def test_stream_stats_take_later_corrections_across_batches(spark, tmp_path):
    from presswork.streaming import stats as STS

    base = os.path.join(DATA_ROOT, "sf0.001")
    t = Tables(spark, base)
    landing = str(tmp_path / "landing")
    pages = _land_json_pages(spark, base, landing)
    split = STS.attendance_stream_stats(spark, landing, t.employees, str(tmp_path / "a"), "json", max(1, pages // 5))
    whole = STS.attendance_stream_stats(spark, t.path("attendance_pages"), t.employees, str(tmp_path / "b"))
    assert _rows(split) == _rows(whole)


def test_employee_and_leave_syncs_split_into_batches_equal_one_merge(spark, tmp_path):
    import inspect

    base = os.path.join(DATA_ROOT, "sf0.01")
    t = Tables(spark, base)
    cases = [
        (SY.sync_employees, "employee_pages", t.employees),
        (SY.sync_leave_requests, "leave_request_pages", t.leave_requests),
        (SY.sync_leave_balances, "leave_balance_pages", t.leave_balances),
    ]
    for job, table, stored in cases:
        landing = str(tmp_path / table)
        pages = _land_json_pages(spark, base, landing, table)
        assert "source_format" in inspect.signature(job).parameters
        split, report = job(spark, landing, stored, str(tmp_path / f"{table}-split"), "json", max(1, pages // 3))
        whole, _ = job(spark, t.path(table), stored, str(tmp_path / f"{table}-whole"))
        assert len(report.batches) >= 3, table
        assert _rows(split) == _rows(whole), table


def test_pass_runtime_stream_resumes_without_double_counting(spark, tmp_path):
    from presswork.plans import sync as PS

    base = os.path.join(DATA_ROOT, "sf0.001")
    out = str(tmp_path / "runtime")
    first = _rows(PS.machine_daily_runtime(spark, base, out))
    assert _rows(PS.machine_daily_runtime(spark, base, out)) == first


def test_admin_requests_write_the_employees_table(spark, tmp_path):
    from presswork.plans import ingest as PI

    base = os.path.join(DATA_ROOT, "sf0.01")
    out = str(tmp_path / "admin")
    got = PI.apply_employee_requests(spark, base, out)
    assert _rows(spark.read.parquet(f"{out}/employees")) == _rows(got)


def test_exports_never_replace_a_folder_they_did_not_write(spark, tmp_path):
    import pytest

    from presswork.sources.export import export_report

    foreign = tmp_path / "someone-elses"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("kept")  # made up for the test: a file the library did not write
    with pytest.raises(FileExistsError):
        export_report(spark.createDataFrame([("komori",)], "machine string"), str(foreign), "json")
    assert (foreign / "notes.txt").read_text() == "kept"
