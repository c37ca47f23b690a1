"""Edge cases of the report rules, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import attendance_df, d, day, employee, employees_df, pass_row, passes_df, pauses_df
from presswork.functions import columns as C
from presswork.functions.periods import period_bounds
from presswork.operators import attendance as A
from presswork.operators import overtime as O
from presswork.operators import production as P

TUE, SUN = "2024-01-30", "2024-01-28"


@pytest.mark.parametrize(
    "period,rule,as_of,lo,hi",
    [
        ("this week", "sun_sat", TUE, "2024-01-28", "2024-02-03"),
        ("this week", "sun_sat", SUN, "2024-01-28", "2024-02-03"),
        ("this week", "mon_sun", TUE, "2024-01-29", "2024-02-04"),
        ("this week", "mon_sun", SUN, "2024-01-22", "2024-01-28"),
        ("this week", "mon_today", TUE, "2024-01-29", "2024-01-30"),
        ("this week", "mon_today", SUN, "2024-01-22", "2024-01-28"),
        ("last week", "sun_sat", TUE, "2024-01-21", "2024-01-27"),
        ("last week", "sun_sat", SUN, "2024-01-21", "2024-01-27"),
        ("last week", "mon_sun", TUE, "2024-01-22", "2024-01-28"),
        ("last week", "mon_sun", SUN, "2024-01-15", "2024-01-21"),
        ("two weeks ago", "mon_sun", TUE, "2024-01-15", "2024-01-21"),
        ("two weeks ago", "mon_sun", SUN, "2024-01-08", "2024-01-14"),
        ("last month", "sun_sat", TUE, "2023-12-01", "2023-12-31"),
        ("last 30 days", "sun_sat", TUE, "2024-01-01", "2024-01-30"),
        ("last 30 days", "sun_sat", SUN, "2023-12-30", "2024-01-28"),
        ("today", "sun_sat", TUE, TUE, TUE),
        ("yesterday", "sun_sat", TUE, "2024-01-29", "2024-01-29"),
    ],
)
def test_period_bounds(period, rule, as_of, lo, hi):
    assert period_bounds(period, as_of, rule) == (d(lo), d(hi))


def test_bad_periods_raise():
    with pytest.raises(ValueError):
        period_bounds("fortnight", TUE)
    with pytest.raises(ValueError):
        period_bounds("custom", TUE, lo="2024-02-02", hi="2024-02-01")


def _days(spark, emps, rows):
    return A.employee_days(employees_df(spark, emps), attendance_df(spark, rows))


def test_stats_percentages_over_four_kinds_of_day(spark):
    emps = [employee(1, "a")]
    rows = [
        day("a", "2024-01-01", first_in="08:59:00", last_out="2024-01-01 18:00:00"),
        day("a", "2024-01-02", first_in="09:10:00", last_out="2024-01-02 18:00:00"),
        day("a", "2024-01-03"),
        day("a", "2024-01-07", is_offday=True),
    ]
    days = _days(spark, emps, rows)
    r = A.attendance_stats(employees_df(spark, emps), days).first()
    assert (r.present_pct, r.absent_pct, r.on_time_pct, r.late_pct) == (50, 25, 50, 50)
    assert (r.total_employees, r.total_days) == (1, 4)


def test_whole_percent_rounds_like_the_dashboard(spark):
    r = spark.range(1).select(C.whole_pct(F.lit(23), F.lit(40)).alias("p"), C.whole_pct(F.lit(1), F.lit(0)).alias("z"))
    assert r.first() == (57, 0)


def test_clock_in_at_shift_start_is_on_time_and_one_second_later_is_late(spark):
    emps = [employee(1, "a")]
    rows = [day("a", "2024-01-01", first_in="09:00:00"), day("a", "2024-01-02", first_in="09:00:30")]
    days = _days(spark, emps, rows)
    flags = sorted((r.attendance_date.day, r.on_time, r.late) for r in days.collect())
    assert flags == [(1, True, False), (2, False, True)]
    details = A.most_late_details(days).collect()
    assert [(r.attendance_date.day, r.late_minutes) for r in details] == [(2, 0)]


def test_rankings_return_every_tie(spark):
    emps = [employee(1, "a"), employee(2, "b"), employee(3, "c")]
    rows = []
    for i in range(1, 4):
        rows.append(day("a", f"2024-01-0{i}", first_in="09:30:00"))
        rows.append(day("b", f"2024-01-0{i}", first_in="09:30:00"))
    rows.append(day("c", "2024-01-01", first_in="09:30:00"))
    got = A.most_late(_days(spark, emps, rows)).collect()
    assert sorted((r.employee_id, r.late_count, r.max_count) for r in got) == [("a", 3, 3), ("b", 3, 3)]


def test_rankings_of_nothing_are_empty(spark):
    emps = [employee(1, "a")]
    rows = [day("a", "2024-01-01", first_in="08:00:00", last_out="2024-01-01 18:00:00")]
    assert A.most_late(_days(spark, emps, rows)).count() == 0


@pytest.mark.parametrize("clock,night", [("19:59:59", False), ("20:00:00", True), ("01:59:59", True), ("02:00:00", False)])
def test_night_shift_bounds(spark, clock, night):
    rows = [day("a", "2024-01-15", first_in=clock, start="20:00:00")]
    got = O.night_shifts(_days(spark, [employee(1, "a")], rows)).count()
    assert got == (1 if night else 0)


def test_floor_maximum_nets_negative_overtime_but_machine_sum_skips_it(spark):
    emps = [employee(1, "a", machine="Komori")]
    rows = [
        day("a", "2024-01-01", first_in="09:00:00", overtime="2"),
        day("a", "2024-01-02", first_in="09:00:00", overtime="-1"),
    ]
    days = _days(spark, emps, rows)
    assert O.max_overtime_per_floor(days).first().total_overtime == 1.0
    assert P.overtime_by_machine(days, "KOMORI").first().overtime_hours == 2.0


def test_top_attendance_prefers_fewer_hours(spark):
    emps = [employee(1, "few", division="Post Press"), employee(2, "a160", division="post press "),
            employee(3, "a150", division="Post Press")]
    rows = []
    base = dt.date(2024, 1, 1)
    for i in range(20):
        date = (base + dt.timedelta(days=i)).isoformat()
        if i < 19:
            rows.append(day("few", date, first_in="09:00:00", effective="8"))
        rows.append(day("a160", date, first_in="09:00:00", effective="8"))
        rows.append(day("a150", date, first_in="09:00:00", effective="7.5"))
    got = O.top_attendance_low_hours(_days(spark, emps, rows)).orderBy("rank").collect()
    assert [(r.employee_id, r.rank, r.division) for r in got] == [("a150", 1, "Post Press"), ("a160", 2, "Post Press")]


def test_null_and_empty_job_titles_are_two_unknown_rows(spark):
    emps = [employee(1, "a", jobtitle=None), employee(2, "b", jobtitle=""), employee(3, "c", jobtitle="Printer")]
    rows = [day(e, "2024-02-01", first_in="09:00:00", overtime=o) for e, o in (("a", "2"), ("b", "1"), ("c", "3"))]
    got = O.top_job_titles(_days(spark, emps, rows)).orderBy("rank").collect()
    assert [(r.rank, r.jobtitle, r.total_overtime) for r in got] == [(1, "Printer", 3.0), (2, "Unknown", 2.0), (3, "Unknown", 1.0)]


def test_weekday_absentees_need_two_of_the_weekdays(spark):
    emps = [employee(1, "mf"), employee(2, "mt")]
    rows = [day("mf", "2024-01-15"), day("mf", "2024-01-19"), day("mt", "2024-01-15"), day("mt", "2024-01-16")]
    got = O.weekday_absentees(_days(spark, emps, rows)).collect()
    assert [(r.employee_id, r.absent_count, r.division) for r in got] == [("mf", 2, "CTP")]


def test_division_exceptions_skip_today_for_missing_clock_out_only(spark):
    emps = [employee(1, "a", division="CTP")]
    rows = [day("a", "2024-01-30", first_in="09:00:00")]
    got = {r.division: r for r in O.division_exceptions(_days(spark, emps, rows), "2024-01-30").collect()}
    assert set(got) == {"Proof Dept", "CTP"}
    assert got["CTP"].total_no_clock_out_days == 0 and got["CTP"].no_clock_out == []
    assert got["Proof Dept"].absent == []


def test_production_total_uses_both_absolute_values(spark):
    rows = [pass_row("1", "KOMORI", "2024-03-11 10:00:00", None, minutes=-100,
                     wash=("2024-03-11 09:00:00", "2024-03-11 09:50:00"))]
    r = P.production_time(passes_df(spark, rows), "2024-03-11", "2024-03-17").first()
    assert (r.pass_minutes, r.wash_minutes, r.total_minutes, r.total_text) == (-100, 50, 30, "0h 30m")


def test_pass_time_repeats_once_per_pause_unless_asked(spark):
    passes = passes_df(spark, [pass_row("1", "KOMORI", "2024-03-11 10:00:00", "2024-03-11 11:00:00",
                                        wash=("2024-03-11 09:00:00", "2024-03-11 09:10:00"))])
    pauses = pauses_df(spark, [("1", 300, "ink, plate"), ("1", 120, None)])
    twice = P.pass_times(passes, pauses, "2024-03-11", "2024-03-17").first()
    once = P.pass_times(passes, pauses, "2024-03-11", "2024-03-17", count_pass_once=True).first()
    assert (twice.run_seconds, twice.down_seconds, once.run_seconds) == (8400, 420, 4200)
    per_pass = P.pass_times(passes, pauses, "2024-03-11", "2024-03-17")
    assert P.machine_pause_reasons(per_pass).first().reasons == "ink, plate"


def test_machine_times_drop_values_above_a_year(spark):
    df = spark.createDataFrame(
        [("1", "komori", 31_536_000, 0, 0, 0), ("2", "komori", 31_536_001, 0, 0, 0)],
        "cid string, machine string, pass_seconds bigint, wash_seconds bigint, run_seconds bigint, down_seconds bigint",
    )
    assert P.machine_times(df).first().pass_seconds == 31_536_000


def test_utilization_caps_and_guards(spark):
    emps = [employee(1, "a", machine="Komori"), employee(2, "b", machine="Komori"), employee(3, "c", machine="Komori")]
    rows = [day("a", "2024-03-11", first_in="09:00:00", gross="8.5"), day("b", "2024-03-11", first_in="09:00:00", gross="0"),
            day("c", "2024-03-11", first_in="09:00:00", gross="0.5")]
    days = _days(spark, emps, rows)
    passes = passes_df(spark, [pass_row("1", "KOMORI", "2024-03-11 10:00:00", "2024-03-11 16:12:00", minutes=372)])
    prod = P.production_time(passes, "2024-03-11", "2024-03-17")
    got = {r.employee_id: r.utilization for r in P.employee_utilization(P.gross_hours_by_machine(days, "KOMORI"), prod, "KOMORI").collect()}
    assert round(got["a"], 2) == 72.94 and got["b"] == 0.0 and got["c"] == 100.0


def test_machine_idle_always_lists_the_three_presses(spark):
    days = _days(spark, [employee(1, "a")], [day("a", "2024-03-11")])
    times = P.machine_times(P.pass_times(passes_df(spark, []), pauses_df(spark, []), "2024-03-11", "2024-03-17"))
    got = sorted(tuple(r) for r in P.machine_idle(times, days).collect())
    assert got == [(m, 0.0, 0.0, 0.0, 0.0, 0, 0) for m in ("komori", "ryobi 2", "ryobi 3")]


def test_absence_streaks_break_on_gaps(spark):
    emps = [employee(1, "a")]
    rows = [day("a", f"2024-01-0{i}") for i in (1, 2, 3, 5, 6)]
    got = A.absence_streaks(_days(spark, emps, rows)).collect()
    assert [(r.streak_start, r.streak_end, r.days) for r in got] == [(d("2024-01-01"), d("2024-01-03"), 3)]


def test_local_time_and_late_minutes_from_feed_text(spark):
    r = spark.createDataFrame([("2024-01-01T19:00:00.900Z", "2024-01-01T18:58:00Z"), ("junk", None)], "t string, s string")
    got = r.select(C.local_time("t").alias("lt"), C.late_minutes_from_text("t", "s").alias("late")).collect()
    assert got[0].lt == dt.datetime(2024, 1, 2, 0, 30, 0) and got[0].late == 2
    assert got[1].lt is None and got[1].late == 0


def test_name_key_drops_punctuation_after_collapsing_spaces(spark):
    r = spark.createDataFrame([("A - B",), ("  Émile  Zola ",), (None,)], "n string")
    assert [x.k for x in r.select(C.name_key("n").alias("k")).collect()] == ["a  b", "mile zola", ""]


def test_canonical_division_keeps_unknown_values_untrimmed(spark):
    r = spark.createDataFrame([(" ctp ",), ("press, post press",), (" Other ",), ("",), (None,)], "v string")
    got = [x.c for x in r.select(C.canonical_division("v").alias("c")).collect()]
    assert got == ["CTP", "Press, Post Press", " Other ", "", None]


def test_machine_key_spellings(spark):
    r = spark.createDataFrame([("RYOBI2",), (" Ryobi 3",), ("KOMORI",), ("M7",), (None,)], "m string")
    assert [x.k for x in r.select(C.machine_key("m").alias("k")).collect()] == ["ryobi 2", "ryobi 3", "komori", "m7", None]


def test_display_and_duration_transforms(spark):
    from presswork.functions import transforms as X

    df = spark.createDataFrame([(d("2024-03-05"), [d("2024-03-01"), d("2024-03-02")], "5h 30m", 330)],
                               "day date, days array<date>, txt string, m bigint")
    r = df.transform(X.with_display_times({"day": "day_first", "days": "day_first"})).transform(
        X.with_duration_minutes("txt")).transform(X.with_duration_text("m")).first()
    assert (r.day, r.days, r.txt_minutes, r.m_text) == ("05-03-2024", ["01-03-2024", "02-03-2024"], 330, "5h 30m")


def test_append_patch_delete_employees(spark):
    from presswork.operators import merge as M

    emps = employees_df(spark, [employee(7, "a", name="A"), employee(8, "b", name="B")])
    patched = M.patch_employees(emps, spark.createDataFrame([("a", {"name": None, "floor": "2nd Floor"})],
                                                            "employee_id string, fields map<string,string>"))
    gone = M.delete_employees(patched, spark.createDataFrame([("b",)], "employee_id string"))
    added = M.append_employees(gone, spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), 1, "New")], "requested_at timestamp_ntz, request_id bigint, name string"),
        M.max_id(emps))
    got = sorted((r.id, r.employee_id, r.name, r.floor) for r in added.collect())
    assert got == [(7, "a", None, "2nd Floor"), (9, None, "New", None)]


def test_shift_pattern_changes_compare_consecutive_worked_days(spark):
    rows = [
        day("a", "2024-01-01", first_in="09:00:00"),
        day("a", "2024-01-02", first_in="20:05:00", start="20:00:00"),
        day("a", "2024-01-03", start="09:00:00"),
        day("a", "2024-01-04", first_in="09:01:00"),
        day("a", "2024-01-05", first_in="09:02:00"),
    ]
    got = A.shift_pattern_changes(_days(spark, [employee(1, "a")], rows)).orderBy("changed_on").collect()
    assert [(r.previous_date.day, r.previous_start_time, r.changed_on.day, r.new_start_time) for r in got] == [
        (1, "09:00:00", 2, "20:00:00"),
        (2, "20:00:00", 4, "09:00:00"),
    ]


def test_documented_examples_for_roster_jobs_and_weekday_totals(spark):
    emps = [employee(1, "a", division="CTP", machine="Komori", floor="Ground Floor")]
    rows = [
        day("a", "2024-03-11", first_in="09:00:00", overtime="1", id="101", effective="3.5"),
        day("a", "2024-03-12", first_in="09:00:00", overtime="1", id="102", effective="3.5"),
        day("a", "2024-03-13", first_in="09:00:00", overtime="0.5", id="103", effective="3.5"),
    ]
    days = _days(spark, emps, rows)
    roster = O.overtime_roster(days).first()
    assert (roster.attendance_ids, roster.overtime_days) == (["101", "102", "103"], 3)

    passes = passes_df(spark, [pass_row(str(i), "KOMORI", "2024-03-11 10:00:00", "2024-03-11 10:30:00", job_id=7)
                               for i in range(12)])
    jobs = spark.createDataFrame([(7, "JOB-7", "Brochure")], "job_id bigint, job_no string, job_name string")
    counts = P.job_pass_counts(jobs, passes, "2024-03-11", "2024-03-17", "KOMORI")
    r = P.overtime_with_jobs(P.overtime_by_machine(days, "KOMORI"), counts).first()
    assert (r.effective_hours, r.overtime_hours) == (10.5, 2.5)
    assert [tuple(j) for j in r.jobs] == [("JOB-7", "Brochure", 12)]

    weekly = [day("a", d, first_in="09:00:00", overtime=o) for d, o in
              (("2024-03-04", "20.5"), ("2024-03-11", "25"), ("2024-03-05", "38.2"), ("2024-03-13", "42.8"))]
    totals = {r.weekday: r.total_overtime for r in O.overtime_by_weekday(_days(spark, emps, weekly)).collect()}
    assert (totals["Monday"], totals["Tuesday"], totals["Wednesday"], totals["Sunday"]) == (45.5, 38.2, 42.8, 0.0)


def test_leave_covers_absences_inclusively_and_only_when_approved(spark):
    emps = [employee(1, "a")]
    rows = [day("a", f"2024-01-0{i}") for i in range(1, 7)]
    leave = spark.createDataFrame(
        [
            ("k1", "a", "n", d("2024-01-02"), d("2024-01-03"), "Sick", 2.0, None, " approved "),
            ("k2", "a", "n", d("2024-01-05"), d("2024-01-05"), "Sick", 1.0, None, "Pending"),
            ("k3", "a", "n", d("2024-01-06"), None, "Sick", 1.0, None, "Approved"),
            ("k4", "a", "n", d("2024-01-04"), d("2024-01-01"), "Sick", 1.0, None, "Approved"),
        ],
        "id string, employee_identifier string, employee_number string, from_date date, to_date date, "
        "leave_type_name string, leave_days double, reason string, status string",
    )
    got = A.unexplained_absences(_days(spark, emps, rows), leave, "2024-01-01", "2024-01-06").collect()
    assert sorted(r.attendance_date.day for r in got) == [1, 4, 5, 6]


def test_late_days_of_employees_sharing_an_id_show_once_each(spark):
    people = employees_df(spark, [employee(1, "a", name="First"), employee(2, "a", name="Second"), employee(3, "b")])
    late = [day("a", "2024-03-01", "09:10:00"), day("a", "2024-03-04", "09:05:30"), day("b", "2024-03-01", "09:01:00")]
    got = A.most_late_details(A.employee_days(people, attendance_df(spark, late), None, None)).collect()
    assert sorted((r.name, r.attendance_date.day, r.late_minutes, r.late_count) for r in got) == [
        ("First", 1, 10, 2), ("First", 4, 5, 2), ("Second", 1, 10, 2), ("Second", 4, 5, 2),
    ]
