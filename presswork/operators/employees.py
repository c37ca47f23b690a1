"""Employee lookups, sync inputs, name matching and data-quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork import config
from presswork.functions import columns as C

LIST_COLUMNS = ("id", "employee_id", "name", "floor", "division", "machine", "jobtitle", "offdays")


def list_employees(employees: DataFrame, floor: str = "all") -> DataFrame:
    """Employee rows, optionally of one floor (case- and space-blind; ``all`` keeps NULLs)."""
    return employees.where(C.matches_any("floor", floor)).select(*LIST_COLUMNS)


def employee_by_id(employees: DataFrame, ids: DataFrame) -> DataFrame:
    """Employee rows whose surrogate ``id`` is in ``ids``; repeats do not repeat rows."""
    return employees.join(ids.select("id"), "id", "left_semi").select("id", "employee_id", "name", "floor", "division")


def employees_by_machine(employees: DataFrame, machine: str) -> DataFrame:
    """The crew of one machine, matching HR and production spellings."""
    key = C.machine_key_of(machine)
    return employees.where(C.machine_key("machine") == F.lit(key)).select("id", "employee_id", "name", "machine")


def syncable_employees(employees: DataFrame) -> DataFrame:
    """Distinct employee ids that are neither NULL nor empty."""
    return employees.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != "")).select("employee_id").distinct()


def refresh_windows(employees: DataFrame, attendance: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The date range the attendance sync re-reads per syncable employee.

    One day back when a row for ``as_of`` is stored, else fourteen days back.
    Only ``as_of``'s rows are read (the date filter reaches the scan).
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    today = attendance.where(F.col("attendance_date") == F.lit(day)).select("employee_id").distinct()
    today = today.withColumn("has_today", F.lit(True))
    ids = syncable_employees(employees).join(today, "employee_id", "left")
    back = F.when(F.col("has_today"), F.lit(1)).otherwise(F.lit(14))
    return ids.select(
        "employee_id",
        F.date_sub(F.lit(day), back).alias("window_start"),
        F.lit(day).alias("window_end"),
    )


def attendance_backfill_ranges(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Runs of days without any attendance row, per syncable employee, and how far the regular sync misses them.

    Days count from the employee's first row (the table's first day without
    one) to the table's last day. ``days_out_of_reach`` are those before the
    employee's refresh window as of that last day. An employee's distinct days
    are at most the calendar's, so they are compared as one array.
    """
    bounds = attendance.agg(F.min("attendance_date").alias("first"), F.max("attendance_date").alias("last")).first()
    if bounds["last"] is None:
        return employees.sparkSession.createDataFrame(
            [], "employee_id string, gap_start date, gap_end date, days bigint, days_out_of_reach bigint"
        )
    first, last = F.lit(bounds["first"]), F.lit(bounds["last"])
    seen = attendance.groupBy("employee_id").agg(F.array_sort(F.collect_set("attendance_date")).alias("seen"))
    known = refresh_windows(employees, attendance, bounds["last"]).join(seen, "employee_id", "left")
    starts = F.coalesce(F.col("seen"), F.array(F.date_sub(first, 1)))
    ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.date_add(last, 1)))
    gaps = F.zip_with(starts, ends, lambda a, b: F.struct(F.date_add(a, 1).alias("gap_start"), F.date_sub(b, 1).alias("gap_end")))
    missed = known.select("employee_id", "window_start", F.inline(gaps)).where(F.col("gap_start") <= F.col("gap_end"))
    reach = F.least(F.date_add("gap_end", 1), F.col("window_start"))
    return missed.select(
        "employee_id", "gap_start", "gap_end",
        (F.date_diff("gap_end", "gap_start") + 1).cast("bigint").alias("days"),
        F.greatest(F.lit(0), F.date_diff(reach, F.col("gap_start"))).cast("bigint").alias("days_out_of_reach"),
    )


def canonical_divisions(employees: DataFrame) -> DataFrame:
    """Every division spelling with its canonical name and row count."""
    g = employees.groupBy("division").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("division", C.canonical_division("division").alias("canonical"), "rows")


def first_feed_names(records: DataFrame) -> DataFrame:
    """Distinct feed record ids with their first-arrival display name and sequence."""
    seq = F.struct("file_name", "position")
    return records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by("displayName", seq).alias("display_name"), F.min(seq).alias("first_seq")
    )


def match_by_name(employees: DataFrame, records: DataFrame) -> DataFrame:
    """Pair employee rows lacking an HR id with unassigned feed ids of the same name key.

    Within one non-empty name key the k-th candidate (by ``id``) pairs with the
    k-th feed id (by first arrival); extras stay unpaired. Both sides are
    numbered per name key, then joined on (key, number).
    """
    cands = employees.where(F.col("employee_id").isNull() | (F.col("employee_id") == "")).select(
        "id", "name", C.name_key("name").alias("key")
    ).where(F.col("key") != "")
    taken = employees.where(F.col("employee_id").isNotNull()).select(F.col("employee_id").alias("id")).distinct()
    feed = first_feed_names(records).join(taken, "id", "left_anti").select(
        F.col("id").alias("matched_employee_id"), C.name_key("display_name").alias("key"), "first_seq"
    ).where(F.col("key") != "")
    cands = cands.withColumn("k", F.row_number().over(Window.partitionBy("key").orderBy("id")))
    feed = feed.withColumn("k", F.row_number().over(Window.partitionBy("key").orderBy("first_seq")))
    return cands.join(feed, ["key", "k"]).select("id", "name", "matched_employee_id")


def match_name_variants(
    employees: DataFrame, records: DataFrame, variants: Iterable[Iterable[str]] = ()
) -> DataFrame:
    """Employee rows and feed ids whose whole names agree after folding, or are listed variants.

    A name in a variant group is keyed by its group; others by the folded name.
    The variant table is a literal built from the parameter, so it is
    broadcast; the match itself is an equi-join on the key. A spelling listed
    in several groups can meet the same partner in each; that pair is returned
    once.
    """
    groups: dict[str, list[str]] = {}
    for i, group in enumerate(variants):
        for spelling in {v.strip().lower() for v in group}:
            groups.setdefault(spelling, []).append(f"\u0000{i}")
    pairs = [(spelling, key) for spelling, keys in groups.items() for key in keys]
    spark = employees.sparkSession
    table = spark.createDataFrame(pairs, "spelling string, grp string") if pairs else None

    def keyed(df: DataFrame, name_col: str) -> DataFrame:
        folded = df.withColumn("folded", C.fold_name(name_col)).where(F.col("folded") != "")
        if table is None:
            return folded.withColumn("match_key", F.col("folded"))
        j = folded.join(F.broadcast(table), folded["folded"] == table["spelling"], "left")
        return j.withColumn("match_key", F.coalesce(F.col("grp"), F.col("folded"))).drop("spelling", "grp")

    left = keyed(employees.select("id", "name"), "name").select("id", "name", "match_key")
    right = keyed(
        first_feed_names(records).select(F.col("id").alias("feed_employee_id"), F.col("display_name").alias("feed_name")),
        "feed_name",
    ).select("feed_employee_id", "feed_name", "match_key")
    matched = left.join(right, "match_key").select("id", "name", "feed_employee_id", "feed_name")
    overlapping = any(len(keys) > 1 for keys in groups.values())
    return matched.distinct() if overlapping else matched


def employee_data_quality(employees: DataFrame, divisions=None) -> DataFrame:
    """Counts of suspect employee rows, one row per check.

    missing_employee_id and empty_employee_id: no HR id; shared_employee_id:
    rows whose non-empty HR id is on more than one row; unknown_division: a
    non-blank division that matches no canonical name; unmatched_offday: an
    off-day list with an entry that is not a full English weekday name;
    new_hire_shift: both shift bounds ``00:00:00``; blank_job_title: NULL or
    blank job title. Two aggregates feed one union, with no join.
    """
    names = [d.lower() for d in (divisions or config.CANONICAL_DIVISIONS)]
    weekdays = [w.lower() for w in config.WEEKDAY_NAMES]
    entries = F.transform(F.split("offdays", ","), lambda x: F.lower(F.trim(x)))
    unmatched = F.exists(entries, lambda x: (x != F.lit("")) & ~x.isin(weekdays))
    checks = {
        "missing_employee_id": F.col("employee_id").isNull(),
        "empty_employee_id": F.col("employee_id") == F.lit(""),
        "unknown_division": (F.trim("division") != F.lit("")) & ~C.norm("division").isin(names),
        "unmatched_offday": F.coalesce(unmatched, F.lit(False)),
        "new_hire_shift": (F.col("regular_shift_start") == F.lit("00:00:00"))
        & (F.col("regular_shift_end") == F.lit("00:00:00")),
        "blank_job_title": F.col("jobtitle").isNull() | (F.trim("jobtitle") == F.lit("")),
    }
    one_row = employees.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in checks.items()])
    pairs = ", ".join(f"'{k}', {k}" for k in checks)
    per_check = one_row.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, rows)")
    shared = (
        employees.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != ""))
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows"))
        .select(F.lit("shared_employee_id").alias("check"), "rows")
    )
    return per_check.select("check", F.col("rows").cast("bigint").alias("rows")).unionByName(shared)
