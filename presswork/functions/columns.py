"""Column expressions shared by the reports and the ingest jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run in the JVM; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswork import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Lower-cased and trimmed text, for case- and space-blind comparisons."""
    return F.lower(F.trim(col(c)))


def matches_any(c: str | Column, values: Iterable[str] | str | None) -> Column:
    """``c`` equals one of ``values`` ignoring case and surrounding spaces.

    ``None`` or ``"all"`` keeps every row, NULL values included.
    """
    if values is None or (isinstance(values, str) and values.strip().lower() == "all"):
        return F.lit(True)
    if isinstance(values, str):
        values = [values]
    keys = sorted({v.strip().lower() for v in values})
    return F.coalesce(norm(c).isin(keys), F.lit(False))


# Whitespace as JavaScript's ``\s`` defines it: Java's ``\s`` plus the Unicode spaces.
_WS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]+"
_EDGE_WS = f"^{_WS}|{_WS}$"


# --- keys ------------------------------------------------------------------


def machine_key(c: str | Column) -> Column:
    """One key for the HR and production spellings of a machine.

    Lower-cased and trimmed; the space-less Ryobi spellings map to the spaced
    ones. NULL stays NULL.
    """
    k = norm(c)
    out = k
    for alias, key in config.MACHINE_KEY_ALIASES.items():
        out = F.when(k == F.lit(alias), F.lit(key)).otherwise(out)
    return out


def machine_key_of(value: str) -> str:
    """The machine key of one parameter value, computed on the driver."""
    k = value.strip().lower()
    return config.MACHINE_KEY_ALIASES.get(k, k)


def machine_keys_of(values: str | Iterable[str]) -> list[str]:
    """The distinct machine keys of one or several parameter values."""
    return sorted({machine_key_of(v) for v in ([values] if isinstance(values, str) else values)})


def canonical_division(c: str | Column, divisions: Iterable[str] = config.CANONICAL_DIVISIONS) -> Column:
    """The canonical spelling of a division; a miss keeps the original value."""
    pairs = []
    for name in divisions:
        pairs += [F.lit(name.lower()), F.lit(name)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, norm(c)), col(c))


def division_group(c: str | Column, divisions: Iterable[str] = config.CANONICAL_DIVISIONS) -> Column:
    """Canonical division with NULL and empty values grouped as NULL."""
    canon = canonical_division(c, divisions)
    return F.when(canon == F.lit(""), F.lit(None).cast("string")).otherwise(canon)


def name_key(c: str | Column) -> Column:
    """Name key for matching people across sources.

    Trim, lower-case, collapse every whitespace run (the non-breaking space
    included) to one space, then drop every character other than ASCII
    letters, digits, underscore and space. NULL gives the empty string.
    """
    folded = F.regexp_replace(F.lower(F.regexp_replace(col(c), _EDGE_WS, "")), _WS, " ")
    return F.coalesce(F.regexp_replace(folded, r"[^A-Za-z0-9_ ]", ""), F.lit(""))


def fold_name(c: str | Column) -> Column:
    """Lower-case, collapse whitespace runs to one space and trim."""
    return F.trim(F.regexp_replace(F.lower(col(c)), _WS, " "))


# --- day status ------------------------------------------------------------


def is_present(first_in: str | Column = "first_in") -> Column:
    return col(first_in).isNotNull()


def is_absent(first_in: str | Column = "first_in", is_offday: str | Column = "is_offday") -> Column:
    return col(first_in).isNull() & ~F.coalesce(col(is_offday), F.lit(False))


def is_on_time(first_in: str | Column = "first_in", shift_start: str | Column = "shift_start") -> Column:
    return F.coalesce(col(first_in) <= col(shift_start), F.lit(False))


def is_late(first_in: str | Column = "first_in", shift_start: str | Column = "shift_start") -> Column:
    return F.coalesce(col(first_in) > col(shift_start), F.lit(False))


def is_no_clock_out(first_in: str | Column = "first_in", last_out: str | Column = "last_out") -> Column:
    return col(first_in).isNotNull() & col(last_out).isNull()


def is_night_clock_in(first_in: str | Column = "first_in") -> Column:
    """Clock-in at or after 20:00 or before 02:00 local time."""
    h = F.hour(col(first_in))
    return F.coalesce((h >= config.NIGHT_START_HOUR) | (h < config.NIGHT_END_HOUR), F.lit(False))


# --- numbers and text --------------------------------------------------------


def whole_pct(part: str | Column, whole: str | Column) -> Column:
    """``floor(part / whole * 100 + 0.5)`` in double precision; 0 on a zero divisor."""
    p, w = col(part).cast("double"), col(whole).cast("double")
    return F.when(w > 0, F.floor(p / w * F.lit(100.0) + F.lit(0.5))).otherwise(F.lit(0)).cast("bigint")


def hours_double(c: str | Column) -> Column:
    """An exact decimal hour sum as a double."""
    return col(c).cast("double")


def duration_text(minutes: str | Column) -> Column:
    """Minutes as ``Xh Ym`` on the absolute value, e.g. 330 gives ``5h 30m``."""
    m = F.abs(col(minutes))
    return F.concat(F.floor(m / 60).cast("bigint").cast("string"), F.lit("h "), (m % 60).cast("string"), F.lit("m"))


def duration_minutes(text: str | Column) -> Column:
    """``Xh Ym`` text back to minutes; a missing part counts 0."""
    h = F.regexp_extract(col(text), r"(\d+)\s*h", 1).try_cast("bigint")
    m = F.regexp_extract(col(text), r"(\d+)\s*m", 1).try_cast("bigint")
    return F.coalesce(h, F.lit(0)) * 60 + F.coalesce(m, F.lit(0))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def week_monday(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col(d)).cast("date")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


# --- feed conversion -----------------------------------------------------------


def iso_date(text: str | Column) -> Column:
    """The text before the first ``T`` as a date, NULL unless shaped YYYY-MM-DD and valid."""
    head = F.substring_index(col(text), "T", 1)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def instant_micros(text: str | Column) -> Column:
    """Epoch microseconds of an ISO instant; NULL if empty or unparsable.

    Text without a zone designator is read as UTC, and a date alone as its
    midnight in UTC, so the result does not depend on the session time zone.
    """
    t = F.trim(col(text))
    zoned = (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(r"[T ].*(Z|[+-]\d{2}(:?\d{2})?)$"), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    ts = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}"), zoned.try_cast("timestamp"))
    return F.unix_micros(ts)


def local_time(text: str | Column, offset_seconds: int = config.LOCAL_OFFSET_SECONDS) -> Column:
    """An ISO instant as local wall-clock time (``timestamp_ntz``), fraction dropped."""
    secs = F.floor(instant_micros(text) / F.lit(1_000_000)) + F.lit(offset_seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", secs, epoch)


def late_minutes_from_text(clock_in: str | Column, shift_start: str | Column) -> Column:
    """``max(0, floor((clock-in − shift start) / 60 s))`` on the instants; 0 if either is missing."""
    diff = instant_micros(clock_in) - instant_micros(shift_start)
    return F.coalesce(F.greatest(F.lit(0), F.floor(diff / F.lit(60_000_000))), F.lit(0)).cast("bigint")


def hours_decimal(c: str | Column) -> Column:
    """A feed hour figure as ``decimal(12,6)`` (half up); NULL and figures too large for the type become 0."""
    return F.coalesce(col(c).try_cast("decimal(12,6)"), F.lit(0).cast("decimal(12,6)"))
