"""Properties that hold for any input: status identities, merge laws, partition-count independence.

Rows are generated; every id and value is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import attendance_df, employee, employees_df
from conftest import DATA_ROOT, rows_of_spark
from presswork import schemas
from presswork.operators import attendance as A
from presswork.operators import merge as M
from presswork.plans import dashboard as D
from presswork.plans import overtime as O
from presswork.plans import production as P

BASE = dt.datetime(2024, 1, 1, 9, 0)

day_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(0, 9),
        st.one_of(st.none(), st.integers(-3600, 3600)),
        st.one_of(st.none(), st.integers(1, 40000)),
        st.booleans(),
        st.integers(-2, 3),
    ),
    max_size=25,
)


def _att(rows):
    out = {}
    for emp, d, first_in, out_after, off, overtime in rows:
        start = BASE + dt.timedelta(days=d)
        fi = start + dt.timedelta(seconds=first_in) if first_in is not None else None
        lo = fi + dt.timedelta(seconds=out_after) if fi is not None and out_after is not None else None
        row = dict(
            id=f"{emp}-{d}", employee_id=emp, attendance_date=start.date(), shift_start=start,
            shift_end=start + dt.timedelta(hours=9), shift_duration=Decimal("9"), first_in_of_the_day_time=fi,
            last_out_of_the_day_time=lo, total_gross_hours=Decimal("8"), total_break_duration=Decimal("0.5"),
            total_effective_hours=Decimal("7.5"), total_effective_overtime_duration=Decimal(overtime),
            total_undertime=None, is_offday=off, late_minutes=0,
        )
        out[(emp, d)] = tuple(row[c] for c in schemas.ATTENDANCE_COLUMNS)
    return list(out.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(day_rows)
def test_on_time_plus_late_is_present(spark, rows):
    emps = employees_df(spark, [employee(1, "a"), employee(2, "b"), employee(3, "c")])
    days = A.employee_days(emps, attendance_df(spark, _att(rows)))
    r = A.attendance_stats(emps, days).first()
    assert r.on_time_count + r.late_count == r.present_count
    assert r.present_count + r.absent_count <= r.total_days


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(day_rows, day_rows, day_rows)
def test_merging_in_ordered_batches_equals_merging_once(spark, stored, first, second):
    def changes(rows, name):
        return attendance_df(spark, _att(rows)).selectExpr("*", f"'{name}' AS file_name", "0 AS position")

    base = attendance_df(spark, _att(stored))
    c1, c2 = changes(first, "f1"), changes(second, "f2")
    once = M.upsert_attendance(base, c1.unionByName(c2))
    stepwise = M.upsert_attendance(M.upsert_attendance(base, c1), c2)
    assert rows_of_spark(stepwise) == rows_of_spark(once)
    assert rows_of_spark(M.upsert_attendance(once, c2)) == rows_of_spark(once)


def test_results_do_not_depend_on_the_partition_count(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    jobs = [D.most_late, O.top_attendance_low_hours, O.division_exceptions, P.machine_idle, P.job_pass_counts]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [rows_of_spark(j(spark, base)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [rows_of_spark(j(spark, base)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@settings(max_examples=300, deadline=None)
@given(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2100, 12, 31)),
       st.sampled_from(["sun_sat", "mon_sun", "mon_today"]))
def test_week_periods_are_contiguous_and_hold_today(as_of, rule):
    from presswork.functions.periods import period_bounds

    this_lo, this_hi = period_bounds("this week", as_of, rule)
    last_lo, last_hi = period_bounds("last week", as_of, rule)
    two_lo, two_hi = period_bounds("two weeks ago", as_of, rule)
    assert this_lo <= as_of <= this_hi
    assert this_lo.weekday() == (6 if rule == "sun_sat" else 0)
    assert (this_hi - this_lo).days == ((as_of - this_lo).days if rule == "mon_today" else 6)
    assert (last_hi - last_lo).days == 6 and last_hi + dt.timedelta(days=1) == this_lo
    assert two_hi + dt.timedelta(days=1) == last_lo and (two_hi - two_lo).days == 6
    month_lo, month_hi = period_bounds("last month", as_of, rule)
    assert month_lo.day == 1 and month_hi + dt.timedelta(days=1) == as_of.replace(day=1)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from presswork.plans import ingest as G

    base = os.path.join(DATA_ROOT, "sf0.01")
    jobs = [G.normalize_attendance, P.passes_in_period, O.employee_overtime_history, P.pass_duration_quantiles,
            D.late_minutes_quantiles, O.overtime_weekday_detail, P.daily_machine_utilization]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [rows_of_spark(j(spark, base)) for j in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = [rows_of_spark(j(spark, base)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for job, a, b in zip(jobs, utc, west):
        assert a == b, job.__name__
