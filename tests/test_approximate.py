"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import os

import pytest

from conftest import DATA_ROOT, duck
from presswork.plans import dashboard as D
from presswork.plans import production as P
from presswork.plans.dashboard import EMPLOYEE_DAYS_SQL
from presswork.plans.overtime import canonical_sql

HEADCOUNT_EXACT = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL})
SELECT attendance_date, nullif({canonical_sql('division')}, '') AS division, count(DISTINCT employee_id)
FROM days WHERE present GROUP BY 1, 2
"""

LATE_VALUES = f"""
WITH days AS ({EMPLOYEE_DAYS_SQL})
SELECT date_trunc('month', attendance_date)::DATE, nullif({canonical_sql('division')}, ''), list(late_minutes)
FROM days WHERE late GROUP BY 1, 2
"""

PASS_LENGTHS = """
SELECT CASE lower(trim(machine_used)) WHEN 'ryobi2' THEN 'ryobi 2' WHEN 'ryobi3' THEN 'ryobi 3'
            ELSE lower(trim(machine_used)) END, date_trunc('week', pass_start)::DATE,
       list(date_diff('second', pass_start, pass_stop))
FROM passes WHERE machine_used IS NOT NULL AND pass_stop IS NOT NULL AND pass_stop >= pass_start GROUP BY 1, 2
"""


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + slack) * n and at_most >= (q - slack) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_headcount_is_exact_below_100_and_within_5_percent(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    exact = {(r[0], r[1]): r[2] for r in duck(base).execute(HEADCOUNT_EXACT).fetchall()}
    got = {(r.attendance_date, r.division): r.present_employees for r in D.approx_daily_headcount(spark, base).collect()}
    assert set(got) == set(exact)
    for key, x in exact.items():
        if x < 100:
            assert got[key] == x
        else:
            assert abs(got[key] - x) <= 0.05 * x


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_quantiles_are_within_rank_error(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    values = {(r[0], r[1]): r[2] for r in duck(base).execute(LATE_VALUES).fetchall()}
    rows = D.late_minutes_quantiles(spark, base).collect()
    assert {(r.month, r.division) for r in rows} == set(values)
    for r in rows:
        vals = values[(r.month, r.division)]
        assert r.late_days == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pass_quartiles_are_within_rank_error(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    values = {(r[0], r[1]): r[2] for r in duck(base).execute(PASS_LENGTHS).fetchall()}
    rows = P.pass_duration_quantiles(spark, base).collect()
    assert {(r.machine, r.week) for r in rows} == set(values)
    for r in rows:
        vals = values[(r.machine, r.week)]
        assert r.passes == len(vals)
        assert all(_rank_ok(vals, v, q) for v, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)))
