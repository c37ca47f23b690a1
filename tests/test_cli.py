"""The command-line runner finds reports and parses their parameters."""

from __future__ import annotations

import pytest

from presswork.__main__ import all_jobs, find_job, parse_params


def test_every_report_is_listed():
    names = all_jobs()
    assert "attendance_stats" in names and "sync_attendance" in names and len(names) >= 80


def test_parameters_take_the_type_of_their_default():
    job = find_job("night_shifts")
    assert parse_params(["floors=Ground Floor, 1st Floor", "lo=2024-03-01"], job) == {
        "floors": ("Ground Floor", "1st Floor"),
        "lo": "2024-03-01",
    }
    assert parse_params(["k=4"], find_job("top_job_titles")) == {"k": 4}


def test_unknown_names_are_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_report")
    with pytest.raises(SystemExit):
        parse_params(["nope=1"], find_job("most_late"))


def test_named_periods_resolve_with_each_report_rule(spark):
    import os

    from conftest import DATA_ROOT, rows_of_spark
    from presswork.plans import dashboard as D
    from presswork.plans import overtime as O
    from presswork.plans import production as P

    base = os.path.join(DATA_ROOT, "sf0.001")
    pairs = [
        (D.attendance_stats(spark, base, period="last week", as_of="2024-03-20"),
         D.attendance_stats(spark, base, lo="2024-03-10", hi="2024-03-16")),
        (P.machine_idle(spark, base, period="last week", as_of="2024-03-20"),
         P.machine_idle(spark, base, lo="2024-03-11", hi="2024-03-17")),
        (O.night_shifts(spark, base, period="this week", as_of="2024-03-20"),
         O.night_shifts(spark, base, lo="2024-03-18", hi="2024-03-20")),
    ]
    for named, explicit in pairs:
        assert rows_of_spark(named) == rows_of_spark(explicit)
    assert parse_params(["period=last week", "as_of=2024-03-20"], find_job("most_late")) == {
        "period": "last week", "as_of": "2024-03-20"}
