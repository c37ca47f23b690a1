"""Whole-table steps that add or replace columns, for chaining with ``DataFrame.transform``.

Each wraps one expression from ``columns`` so a pipeline reads as a list of
steps, e.g. ``df.transform(with_machine_key("machine_used"))``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork import config
from presswork.functions import columns as C
from presswork.operators.ingest import leave_request_key, offday_names

Step = Callable[[DataFrame], DataFrame]


def with_local_time(cols: Iterable[str], offset_seconds: int = config.LOCAL_OFFSET_SECONDS, suffix: str = "") -> Step:
    """ISO instant texts to local wall-clock ``timestamp_ntz``, fraction dropped; NULL if invalid."""
    return lambda df: df.withColumns({f"{c}{suffix}": C.local_time(c, offset_seconds) for c in cols})


def with_iso_date(col: str, out: str | None = None) -> Step:
    """The text before ``T`` as a date, NULL unless shaped YYYY-MM-DD and valid."""
    return lambda df: df.withColumn(out or col, C.iso_date(col))


def with_late_minutes(clock_in: str, shift_start: str, out: str = "late_minutes") -> Step:
    """Whole minutes late from the instant texts, floored at 0; 0 if either is missing."""
    return lambda df: df.withColumn(out, C.late_minutes_from_text(clock_in, shift_start))


def with_offday(employees: DataFrame, date_col: str = "attendance_date", out: str = "is_offday") -> Step:
    """Whether the date's weekday is in the employee's off-day list (joined by ``employee_id``)."""

    def step(df: DataFrame) -> DataFrame:
        day = F.lower(F.date_format(date_col, "EEEE"))
        off = offday_names(employees).withColumn("_hit", F.lit(True))
        j = df.withColumn("day", day).join(off, ["employee_id", "day"], "left")
        return j.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit", "day")

    return step


def with_canonical_division(col: str = "division", out: str | None = None) -> Step:
    return lambda df: df.withColumn(out or col, C.canonical_division(col))


def with_machine_key(col: str, out: str = "machine_key") -> Step:
    return lambda df: df.withColumn(out, C.machine_key(col))


def with_name_key(col: str = "name", out: str = "name_key") -> Step:
    return lambda df: df.withColumn(out, C.name_key(col))


def with_leave_key(employee: str, from_text: str, leave_type: str, out: str = "id") -> Step:
    return lambda df: df.withColumn(out, leave_request_key(employee, from_text, leave_type))


def with_duration_text(col: str, out: str | None = None) -> Step:
    """Minutes as ``Xh Ym`` text on the absolute value."""
    return lambda df: df.withColumn(out or f"{col}_text", C.duration_text(col))


def with_duration_minutes(col: str, out: str | None = None) -> Step:
    """``Xh Ym`` text back to minutes; a missing part counts 0."""
    return lambda df: df.withColumn(out or f"{col}_minutes", C.duration_minutes(col))


def with_rounded_measures(spec: Mapping[str, str]) -> Step:
    """Round named columns for display: ``spec`` maps a column to one of
    ``minutes`` (hours to whole minutes, half up), ``hours`` (seconds to hours),
    ``two_places`` (half up to 0.01) or ``whole`` (half up to an integer)."""

    def rounded(c: str, how: str):
        x = F.col(c)
        if how == "minutes":
            return F.floor(x * 60 + F.lit(0.5)).cast("bigint")
        if how == "hours":
            return x / F.lit(3600.0)
        if how == "two_places":
            return F.floor(x.cast("double") * 100 + F.lit(0.5)) / F.lit(100.0)
        if how == "whole":
            return F.floor(x.cast("double") + F.lit(0.5)).cast("bigint")
        raise ValueError(f"unknown rounding {how!r}")

    return lambda df: df.withColumns({c: rounded(c, how) for c, how in spec.items()})


def _formatter(fmt: str):
    return lambda x: F.date_format(x, fmt)


DISPLAY_FORMATS = {"date": "yyyy-MM-dd", "time": "HH:mm:ss", "day_first": "dd-MM-yyyy"}


def with_display_times(spec: Mapping[str, str]) -> Step:
    """Dates and times as display text: ``spec`` maps a column to ``date``
    (YYYY-MM-DD), ``time`` (HH:mm:ss) or ``day_first`` (DD-MM-YYYY). A column
    holding an array of dates or timestamps is formatted element by element."""

    def step(df: DataFrame) -> DataFrame:
        out = {}
        for c, kind in spec.items():
            fmt = DISPLAY_FORMATS[kind]
            if df.schema[c].dataType.typeName() == "array":
                out[c] = F.transform(c, _formatter(fmt))
            else:
                out[c] = F.date_format(c, fmt)
        return df.withColumns(out)

    return step
