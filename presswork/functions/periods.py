"""Named reporting periods and the date filters built from them.

A period resolves to an inclusive pair of dates before any data is read, so the
filter that reaches the scan is a plain range on the date column: Catalyst
pushes it into the Parquet reader, and on a table partitioned by date it
becomes partition pruning.
"""

from __future__ import annotations

import datetime as dt
import functools
import inspect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_RULES = ("sun_sat", "mon_sun", "mon_today")

_ALIASES = {
    "today": "today",
    "yesterday": "yesterday",
    "this week": "this week",
    "thisweek": "this week",
    "last week": "last week",
    "lastweek": "last week",
    "two weeks ago": "two weeks ago",
    "twoweeksago": "two weeks ago",
    "last month": "last month",
    "lastmonth": "last month",
    "last 30 days": "last 30 days",
    "last30days": "last 30 days",
    "custom": "custom",
}


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period_bounds(
    period: str,
    as_of: dt.date | str,
    week_rule: str = "sun_sat",
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
) -> tuple[dt.date, dt.date]:
    """Inclusive (start, end) of a named period as of one day.

    Weeks start on Sunday under ``sun_sat`` and on Monday otherwise; under
    ``mon_today`` this week ends on ``as_of``. Last week is always seven full
    days. An unknown period, an unknown week rule or a reversed custom range
    raises ``ValueError``.
    """
    if week_rule not in WEEK_RULES:
        raise ValueError(f"unknown week rule {week_rule!r}")
    key = _ALIASES.get(" ".join(str(period).strip().lower().replace("_", " ").split()))
    if key is None:
        key = _ALIASES.get(str(period).strip().lower().replace("_", "").replace(" ", ""))
    if key is None:
        raise ValueError(f"unknown period {period!r}")
    day = as_date(as_of)
    if key == "custom":
        start, end = as_date(lo), as_date(hi)
        if start is None or end is None:
            raise ValueError("a custom period needs both lo and hi")
        if start > end:
            raise ValueError(f"reversed range {start} > {end}")
        return start, end
    if key == "today":
        return day, day
    if key == "yesterday":
        y = day - dt.timedelta(days=1)
        return y, y
    if key == "last 30 days":
        return day - dt.timedelta(days=29), day
    if key == "last month":
        first_this = day.replace(day=1)
        last_prev = first_this - dt.timedelta(days=1)
        return last_prev.replace(day=1), last_prev
    # Python weekday: Monday 0 ... Sunday 6.
    back = (day.weekday() + 1) % 7 if week_rule == "sun_sat" else day.weekday()
    week_start = day - dt.timedelta(days=back)
    if key == "this week":
        end = day if week_rule == "mon_today" else week_start + dt.timedelta(days=6)
        return week_start, end
    if key == "last week":
        return week_start - dt.timedelta(days=7), week_start - dt.timedelta(days=1)
    # two weeks ago
    return week_start - dt.timedelta(days=14), week_start - dt.timedelta(days=8)


def date_range(lo: dt.date | str, hi: dt.date | str) -> tuple[dt.date, dt.date]:
    """Validate an explicit inclusive range."""
    return period_bounds("custom", lo, lo=lo, hi=hi)


def in_dates(col: str | Column, lo: dt.date | str, hi: dt.date | str) -> Column:
    """``lo <= col <= hi`` on a date column, with literal bounds."""
    lo, hi = date_range(lo, hi)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def starts_in_dates(col: str | Column, lo: dt.date | str, hi: dt.date | str) -> Column:
    """Timestamps on or after ``lo`` 00:00 and before ``hi + 1 day`` 00:00.

    The half-open form keeps a pass that crosses midnight wholly on its start
    day and, unlike ``to_date(ts) between``, reaches the Parquet reader as a
    pushed range filter.
    """
    lo, hi = date_range(lo, hi)
    c = F.col(col) if isinstance(col, str) else col
    start = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
    stop = F.lit(f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (c >= start) & (c < stop)


def filter_period(df: DataFrame, date_col: str, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    return df.where(in_dates(date_col, lo, hi))


def named_period(week_rule: str):
    """Let a job of ``(spark, base_dir, ..., lo, hi)`` also take ``period`` and ``as_of``.

    With ``period`` given, ``lo`` and ``hi`` are resolved by ``period_bounds``
    under the job's own week rule (custom periods still read ``lo``/``hi``).
    The wrapped job's signature lists both extra parameters.
    """

    def decorate(job):
        sig = inspect.signature(job)
        extra = [
            inspect.Parameter("period", inspect.Parameter.KEYWORD_ONLY, default=None),
            inspect.Parameter("as_of", inspect.Parameter.KEYWORD_ONLY, default=None),
        ]

        @functools.wraps(job)
        def run(spark, base_dir, *args, period=None, as_of=None, **kwargs):
            if period is not None:
                kwargs["lo"], kwargs["hi"] = period_bounds(period, as_of, week_rule, kwargs.get("lo"), kwargs.get("hi"))
            return job(spark, base_dir, *args, **kwargs)

        run.__signature__ = sig.replace(parameters=list(sig.parameters.values()) + extra)
        return run

    return decorate
