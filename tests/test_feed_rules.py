"""Rules for odd feed values, new ids, small headcounts and failed feeds, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import d, employee, employees_df
from presswork import schemas
from presswork.functions import columns as C
from presswork.operators import attendance as A
from presswork.operators import employees as E
from presswork.operators import ingest as I
from presswork.operators import merge as M
from presswork.operators import production as P
from presswork.session import session_settings
from presswork.streaming import sync as SY


@pytest.fixture
def settings(spark):
    """Change session settings for one test."""
    before = {}

    def change(key, value):
        before.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


def test_every_new_employee_gets_an_id_of_its_own(spark, tmp_path):
    people = spark.range(30_000, numPartitions=7)
    flat = people.select(
        F.concat(F.lit("page-"), F.col("id") % 11).alias("file_name"), F.col("id").cast("int").alias("position"),
        F.concat(F.lit("person-"), "id").alias("employee_id"), F.lit(None).cast("string").alias("machine"),
        *(F.lit(None).cast("date" if c == "joining_date" else "string").alias(c) for c in M.SYNCED_COLUMNS),
    )
    M.upsert_employees(employees_df(spark, [employee(7, "known")]), flat).write.parquet(f"{tmp_path}/fed")
    fed = spark.read.parquet(f"{tmp_path}/fed").agg(F.count("id"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(fed) == (30_001, 30_001, 7, 30_007)
    made = people.select(
        F.timestamp_seconds(F.col("id") % 50).cast("timestamp_ntz").alias("requested_at"), F.col("id").alias("request_id"),
        F.concat(F.lit("n"), "id").alias("name"),
    )
    M.append_employees(employees_df(spark, [employee(7, "known")]), made).write.parquet(f"{tmp_path}/made")
    assert spark.read.parquet(f"{tmp_path}/made").select("id").distinct().count() == 30_001


def test_hours_too_large_for_the_column_count_as_missing(spark):
    rows = spark.createDataFrame([(1_000_000.0,), (7.25,), (None,)], "h double").select(C.hours_decimal("h").alias("h"))
    assert [float(r.h) for r in rows.collect()] == [0.0, 7.25, 0.0]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_times_do_not_depend_on_the_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    texts = ["2024-03-01", "2024-03-01T04:00:00", "2024-03-01T04:00:00Z", "2024-03-01T09:30:00+05:30", "2024-03-01junk"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(C.local_time("t").cast("string").alias("t"))
    assert [r.t for r in rows.collect()] == ["2024-03-01 05:30:00", *["2024-03-01 09:30:00"] * 3, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_failed_pages_show_zeros(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    pages = spark.createDataFrame([("p1", False, 1, 0, "made up", [], None)], schemas.ATTENDANCE_PAGES)
    row = I.attendance_feed_quality(pages, employees_df(spark, [employee(1, "a")])).first()
    assert tuple(row)[2:] == (0, 0, 0, 0, 0)


def test_headcounts_below_100_are_exact(spark):
    days = spark.range(5_000 * 99).select(
        F.date_add(F.lit(d("2000-01-01")), (F.col("id") % 5_000).cast("int")).alias("attendance_date"),
        F.lit(None).cast("string").alias("division"), F.concat(F.lit("p"), "id").alias("employee_id"), F.lit(True).alias("present"),
    )
    counts = A.approx_daily_headcount(days).groupBy("present_employees").count().collect()
    assert [tuple(r) for r in counts] == [(99, 5_000)]


def test_a_pair_named_by_two_variant_groups_comes_once(spark):
    people = employees_df(spark, [employee(1, "a", name="Bob Ray")])
    records = spark.createDataFrame([("f1", 0, "x", "Rob Ray"), ("f1", 1, "y", "Bobby Ray")], "file_name string, position int, id string, displayName string")
    groups = [("bob ray", "rob ray"), ("rob ray", "bob ray", "bobby ray")]
    got = E.match_name_variants(people, records, groups).collect()
    assert sorted(r.feed_employee_id for r in got) == ["x", "y"]


def test_a_cluster_keeps_its_own_settings():
    assert session_settings(None) == {"spark.sql.session.timeZone": "UTC"}
    assert session_settings("local[2]", spark__sql__shuffle__partitions=3)["spark.sql.shuffle.partitions"] == "3"


def test_leave_without_an_employee_is_written_and_a_failed_feed_leaves_the_other_alone(spark, tmp_path, caplog):
    record = (None, None, "2024-03-01T00:00:00Z", "2024-03-02T00:00:00Z", None, "Approved", [("Sick", 2.0)])
    spark.createDataFrame([("f1", True, 1, [record])], schemas.LEAVE_REQUEST_PAGES).write.parquet(f"{tmp_path}/requests")
    requests, balances = (spark.createDataFrame([], s) for s in (schemas.LEAVE_REQUESTS, schemas.LEAVE_BALANCES))
    out = f"{tmp_path}/out"
    told = SY.sync_leave(spark, f"{tmp_path}/requests", requests, f"{tmp_path}/missing", balances, out).collect()
    assert sorted(map(tuple, told)) == [("balances", 0, 0, False), ("requests", 1, 0, True)]
    written = SY.leave_requests_store(spark, out).current(requests).collect()
    assert [(r.employee_identifier, r.leave_type_name) for r in written] == [(None, "Sick")]
    assert SY.leave_balances_store(spark, out).current(balances).count() == 0
    assert "the sync of leave balances failed" in caplog.text


def test_pause_reasons_are_counted_once_per_pause(spark):
    passes = spark.createDataFrame([("c1", "RYOBI2"), ("c2", None)], "cid string, machine_used string").withColumn(
        "pass_start", F.lit("2024-03-13 10:00:00").cast("timestamp_ntz")
    )
    pauses = spark.createDataFrame(
        [("c1", 300, "ink, plate"), ("c1", None, "ink, ink"), ("c1", 5, " , \t"), ("c2", 9, "ink"), ("c3", 9, "ink"), ("c1", 1, None)], schemas.PAUSES
    )
    week = d("2024-03-11")
    got = sorted(map(tuple, P.pause_reason_trend(passes, pauses).collect()))
    assert got == [("ryobi 2", week, "ink", 2, 300), ("ryobi 2", week, "plate", 1, 300)]


def test_crew_on_two_presses_in_a_week_rotates(spark):
    log = spark.createDataFrame(
        [(1, "A", d("2024-03-11"), "KOMORI"), (2, "A", d("2024-03-15"), "RYOBI2"), (3, "B", d("2024-03-12"), "Komori"),
         (4, "B", d("2024-03-13"), "KOMORI"), (5, "B", d("2024-03-13"), None)], schemas.CREW_DAYS,
    )
    week = d("2024-03-11")
    got = sorted(map(tuple, P.crew_rotation(log).collect()))
    assert got == [("komori", week, ["A", "B"], 2, 1), ("ryobi 2", week, ["A"], 1, 1)]


def test_days_never_synced_come_as_ranges(spark):
    people = employees_df(spark, [employee(1, "a"), employee(2, "a"), employee(3, "new"), employee(4, "")])
    rows = spark.createDataFrame([("a", d(f"2024-03-0{n}")) for n in (1, 2, 2, 5)], "employee_id string, attendance_date date")
    got = sorted(map(tuple, E.attendance_backfill_ranges(people, rows).collect()))
    assert got == [("a", d("2024-03-03"), d("2024-03-04"), 2, 1), ("new", d("2024-03-01"), d("2024-03-05"), 5, 0)]
    assert E.attendance_backfill_ranges(people, rows.limit(0)).count() == 0
