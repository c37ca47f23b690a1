"""Press production reports: passes, washes, pauses, utilization and idle time.

Passes are the large fact table here; they are filtered by start time (the
filter reaches the Parquet reader), keyed by machine and aggregated with
map-side partial aggregation, so a press that owns a large share of all passes
costs one partial row per task rather than one hot shuffle partition. Pauses
join passes on ``cid``, a high-cardinality key. Results of one or a few rows
per press (machine totals, per-press job lists) are joined back by broadcast,
which their fixed bound (the number of presses) makes safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork import config
from presswork.functions import columns as C
from presswork.functions.periods import in_dates, starts_in_dates

SECONDS_PER_HOUR = 3600.0


def _presses_frame(df: DataFrame, presses: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(p,) for p in presses], "machine string")


# --- selections --------------------------------------------------------------------


def passes_in_period(passes: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Passes starting on or after ``lo`` 00:00 and before ``hi`` + 1 day 00:00.

    On passes laid out by start date (a ``pass_date`` partition column), the
    same range on ``pass_date`` prunes partitions before any file is opened.
    """
    cond = starts_in_dates("pass_start", lo, hi)
    if "pass_date" in passes.columns:
        cond = cond & in_dates("pass_date", lo, hi)
    return passes.where(cond).withColumn("start_date", F.to_date("pass_start"))


def machine_keys(passes: DataFrame, employees: DataFrame) -> DataFrame:
    """Every machine spelling in the press logs and HR records, with its key and row count."""
    p = passes.where(F.col("machine_used").isNotNull()).groupBy(F.col("machine_used").alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("passes").alias("source"), "spelling", "rows")
    e = employees.where(F.col("machine").isNotNull()).groupBy(F.col("machine").alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("employees").alias("source"), "spelling", "rows")
    both = p.unionByName(e)
    return both.select("source", "spelling", C.machine_key("spelling").alias("key"), "rows")


def passes_with_pauses(
    passes: DataFrame,
    pauses: DataFrame,
    lo: dt.date | str,
    hi: dt.date | str,
    presses: Iterable[str] = config.PRESS_KEYS,
) -> DataFrame:
    """Passes of the presses in a date range, one row per pause (or one without pauses).

    Exact repeats of a pause row give repeated rows.
    """
    sel = passes_in_period(passes, lo, hi).withColumn("machine", C.machine_key("machine_used"))
    sel = sel.where(F.col("machine").isin(list(presses)))
    return sel.join(pauses.select("cid", "duration_seconds", "reason"), "cid", "left")


# --- per-pass and per-machine times --------------------------------------------------------


def _term(start: str, end: str) -> Column:
    return F.coalesce(C.whole_seconds_between(start, end), F.lit(0))


def pause_totals(pauses: DataFrame) -> DataFrame:
    """Per pass: number of pause rows, summed seconds (NULL as 0) and sorted non-NULL reasons.

    Aggregated before any join, so a pass with very many pauses becomes one
    row per task ahead of the shuffle.
    """
    return pauses.groupBy("cid").agg(
        F.count(F.lit(1)).alias("pauses"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).alias("down_seconds"),
        F.array_sort(F.collect_list("reason")).alias("reasons"),
    )


def pass_times(
    passes: DataFrame,
    pauses: DataFrame,
    lo: dt.date | str,
    hi: dt.date | str,
    count_pass_once: bool = False,
    presses: Iterable[str] = config.PRESS_KEYS,
) -> DataFrame:
    """Per pass of the presses in a date range: pass, wash, run and down seconds and the pause reasons.

    By default a pass with ``n`` pauses counts its pass and wash time ``n``
    times, as summing over its pause rows does; ``count_pass_once`` counts
    them once. A missing bound makes its term 0. Pauses are totalled per pass
    first and joined one row to one row.
    """
    sel = passes_in_period(passes, lo, hi).withColumn("machine", C.machine_key("machine_used"))
    sel = sel.where(F.col("machine").isin(list(presses))).select(
        "cid",
        "machine",
        _term("pass_start", "pass_stop").alias("pass_one"),
        (_term("wash_start", "wash_end") + _term("post_wash_start", "post_wash_end")).alias("wash_one"),
    )
    # Only pauses of the selected passes are totalled and shuffled.
    relevant = pauses.join(sel.select("cid"), "cid", "left_semi")
    j = sel.join(pause_totals(relevant), "cid", "left")
    times = F.lit(1) if count_pass_once else F.coalesce(F.col("pauses"), F.lit(1))
    empty = F.array().cast("array<string>")
    return j.select(
        "cid",
        "machine",
        (F.col("pass_one") * times).cast("bigint").alias("pass_seconds"),
        (F.col("wash_one") * times).cast("bigint").alias("wash_seconds"),
        ((F.col("pass_one") + F.col("wash_one")) * times).cast("bigint").alias("run_seconds"),
        F.coalesce(F.col("down_seconds"), F.lit(0)).cast("bigint").alias("down_seconds"),
        F.coalesce(F.col("reasons"), empty).alias("reasons"),
    )


def machine_times(per_pass: DataFrame, limit: int = config.ONE_YEAR_SECONDS) -> DataFrame:
    """Per press, the four measures summed; a per-pass value above ``limit`` counts 0."""

    def capped(c: str) -> Column:
        return F.sum(F.when(F.col(c) > limit, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0)))).cast("bigint").alias(c)

    return per_pass.groupBy("machine").agg(
        capped("pass_seconds"), capped("wash_seconds"), capped("run_seconds"), capped("down_seconds")
    )


def machine_pause_reasons(per_pass: DataFrame) -> DataFrame:
    """Per press, its distinct pause reasons, sorted and joined by ``", "``.

    A reason holding several reasons joined by ``", "`` is split; blank pieces
    are dropped; case counts. Each task keeps one set of distinct pieces per
    press before the shuffle.
    """
    pieces = per_pass.select(
        "machine",
        F.filter(
            F.flatten(F.transform("reasons", lambda r: F.split(r, ", "))),
            lambda p: p.isNotNull() & (F.trim(p) != ""),
        ).alias("pieces"),
    )
    exploded = pieces.select("machine", F.explode_outer("pieces").alias("piece"))
    g = exploded.groupBy("machine").agg(F.array_sort(F.collect_set("piece")).alias("s"))
    return g.select("machine", F.array_join("s", ", ").alias("reasons"))


# --- production minutes --------------------------------------------------------------


def production_time(passes: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Per machine key: press and wash minutes, their total, and ``Xh Ym`` texts.

    The total is ``60 * floor(|P + |W|| / 60) + ((|P| + |W|) mod 60)``, which
    equals ``P + |W|`` whenever ``P >= 0``.
    """
    sel = passes_in_period(passes, lo, hi).where(F.col("machine_used").isNotNull())

    def minutes(a: str, b: str) -> Column:
        return F.coalesce(C.whole_minutes_between(a, b), F.lit(0))

    g = sel.groupBy(C.machine_key("machine_used").alias("machine")).agg(
        F.coalesce(F.sum(F.coalesce(F.col("pass_minutes"), F.lit(0))), F.lit(0)).cast("bigint").alias("pass_minutes"),
        F.sum(minutes("wash_start", "wash_end") + minutes("post_wash_start", "post_wash_end"))
        .cast("bigint")
        .alias("wash_minutes"),
    )
    p, w = F.col("pass_minutes"), F.col("wash_minutes")
    total = F.lit(60) * F.floor(F.abs(p + F.abs(w)) / 60) + ((F.abs(p) + F.abs(w)) % 60)
    g = g.withColumn("total_minutes", total.cast("bigint"))
    return g.select(
        "machine", "pass_minutes", "wash_minutes", "total_minutes",
        C.duration_text("pass_minutes").alias("pass_text"),
        C.duration_text("wash_minutes").alias("wash_text"),
        C.duration_text("total_minutes").alias("total_text"),
    )


def job_pass_counts(
    jobs: DataFrame,
    passes: DataFrame,
    lo: dt.date | str,
    hi: dt.date | str,
    machine: str | Iterable[str] | None = None,
) -> DataFrame:
    """Distinct passes per job number, job name and machine key in a date range.

    Passes of unknown jobs drop out; reprints sharing a number and name group
    together.
    """
    sel = passes_in_period(passes, lo, hi).withColumn("machine", C.machine_key("machine_used"))
    if machine is not None and not (isinstance(machine, str) and machine.strip().lower() == "all"):
        sel = sel.where(F.col("machine").isin(C.machine_keys_of(machine)))
    joined = sel.select("cid", "job_id", "machine").join(jobs.select("job_id", "job_no", "job_name"), "job_id")
    return joined.groupBy("job_no", "job_name", "machine").agg(F.count_distinct("cid").alias("passes"))


# --- crew hours per machine -------------------------------------------------------------


def crew_days(days: DataFrame, machines: str | Iterable[str]) -> DataFrame:
    """``employee_days`` rows of employees whose machine key is that of one of ``machines``."""
    keys = C.machine_keys_of(machines)
    return days.withColumn("machine_key", C.machine_key("machine")).where(F.col("machine_key").isin(keys))


def gross_hours_by_machine(days: DataFrame, machine: str | Iterable[str]) -> DataFrame:
    """Gross hours per employee of one or several machines, every day in range included."""
    g = crew_days(days, machine).groupBy("machine_key", "employee_id", "name", "machine", "jobtitle").agg(
        F.sum("gross_hours").alias("gross")
    )
    return g.select(
        "employee_id", "name", "machine", "jobtitle", C.hours_double("gross").alias("gross_hours"), "gross", "machine_key"
    )


def overtime_by_machine(days: DataFrame, machine: str | Iterable[str]) -> DataFrame:
    """Effective and overtime hours per employee of one or several machines, over days with positive overtime."""
    rows = crew_days(days, machine).where(F.col("overtime_hours") > 0)
    g = rows.groupBy("machine_key", "employee_id", "name").agg(
        F.sum("effective_hours").alias("e"), F.sum("overtime_hours").alias("o")
    )
    return g.select(
        "employee_id", "name", C.hours_double("e").alias("effective_hours"), C.hours_double("o").alias("overtime_hours"),
        "machine_key",
    )


def effective_hours_by_machine(days: DataFrame, presses: Iterable[str] = config.PRESS_KEYS) -> DataFrame:
    """Effective hours (NULL as 0) per employee of the presses."""
    g = crew_days(days, presses).groupBy(F.col("machine_key").alias("machine"), "employee_id", "name").agg(
        F.sum(F.coalesce(F.col("effective_hours"), F.lit(0).cast("decimal(12,6)"))).alias("e")
    )
    return g.select("machine", "employee_id", "name", C.hours_double("e").alias("effective_hours"), "e")


def _whole_minutes_half_up(hours_decimal: Column) -> Column:
    return F.round(hours_decimal * 60, 0).cast("bigint")


def _utilization(production_minutes: Column, divisor_minutes: Column) -> Column:
    pct = production_minutes.cast("double") / divisor_minutes.cast("double") * F.lit(100.0)
    return F.when(divisor_minutes > 0, F.least(F.lit(100.0), pct)).otherwise(F.lit(0.0))


def employee_utilization(gross: DataFrame, production: DataFrame, machine: str | Iterable[str]) -> DataFrame:
    """Per employee of one or several presses: gross hours against the press's whole production time.

    Every employee is credited with the machine's total minutes; the share is
    capped at 100 and is 0 when the employee's rounded minutes are not
    positive. No passes in range gives no rows.
    """
    total = production.where(F.col("machine").isin(C.machine_keys_of(machine))).select(
        F.col("machine").alias("machine_key"), F.col("total_minutes").alias("production_minutes")
    )
    m = _whole_minutes_half_up(F.col("gross"))
    return gross.join(F.broadcast(total), "machine_key", "inner").select(
        "employee_id",
        "name",
        "gross_hours",
        "production_minutes",
        _utilization(F.col("production_minutes"), m).alias("utilization"),
        "machine_key",
    )


def overtime_with_jobs(overtime: DataFrame, job_counts: DataFrame) -> DataFrame:
    """Each employee's overtime figures with the whole job list of their press for the range.

    ``job_counts`` holds the jobs of the same presses. Each press's list, empty
    without passes, is one row, repeated for every employee of the press.
    """
    item = F.struct(F.col("job_no"), F.col("job_name"), F.col("passes"))
    listed = job_counts.groupBy(F.col("machine").alias("machine_key")).agg(
        F.array_sort(F.collect_list(item)).alias("jobs")
    )
    empty = F.array().cast("array<struct<job_no:string,job_name:string,passes:bigint>>")
    return overtime.join(listed, "machine_key", "left").select(
        "employee_id", "name", "effective_hours", "overtime_hours", F.coalesce(F.col("jobs"), empty).alias("jobs"), "machine_key"
    )


def idle_crew(idle: DataFrame, crew: DataFrame) -> DataFrame:
    """Crew members whose effective hours exceed their press's productive hours, with ``idle_hours``, the difference.

    ``idle`` is the ``machine_idle`` report of the same range, one row per press.
    """
    hours = F.col("effective_hours") - F.col("productive_hours")
    both = crew.join(F.broadcast(idle.select("machine", "productive_hours")), "machine")
    return both.select("machine", "employee_id", "name", "effective_hours", "productive_hours", hours.alias("idle_hours")).where("idle_hours > 0")


def machine_idle(
    times: DataFrame,
    days: DataFrame,
    presses: Sequence[str] = config.PRESS_KEYS,
) -> DataFrame:
    """Per press: run, down and productive hours against crew hours, and the idle count.

    Always one row per press. A crew member is idle when their own effective
    hours exceed the press's productive hours.
    """
    base = _presses_frame(days, presses)
    t = base.join(F.broadcast(times), "machine", "left").select(
        "machine",
        F.greatest(F.lit(0.0), F.coalesce(F.col("run_seconds"), F.lit(0)) / SECONDS_PER_HOUR).alias("run_hours"),
        F.greatest(F.lit(0.0), F.coalesce(F.col("down_seconds"), F.lit(0)) / SECONDS_PER_HOUR).alias("down_hours"),
    )
    t = t.withColumn("productive_hours", F.greatest(F.lit(0.0), F.col("run_hours") - F.col("down_hours")))
    crew = effective_hours_by_machine(days, presses)
    joined = crew.join(F.broadcast(t.select("machine", "productive_hours")), "machine")
    per = joined.groupBy("machine").agg(
        F.count(F.lit(1)).alias("crew_count"),
        C.hours_double(F.sum("e")).alias("crew_hours"),
        F.count_if((F.col("effective_hours") - F.col("productive_hours")) > 0).alias("idle_count"),
    )
    out = t.join(F.broadcast(per), "machine", "left")
    return out.select(
        "machine",
        "run_hours",
        "down_hours",
        "productive_hours",
        F.coalesce(F.col("crew_hours"), F.lit(0.0)).alias("crew_hours"),
        F.coalesce(F.col("crew_count"), F.lit(0)).cast("bigint").alias("crew_count"),
        F.coalesce(F.col("idle_count"), F.lit(0)).cast("bigint").alias("idle_count"),
    )


def daily_machine_utilization(
    passes: DataFrame, days: DataFrame, presses: Iterable[str] = config.PRESS_KEYS
) -> DataFrame:
    """Per press and day: production minutes against the crew's gross hours."""
    keys = list(presses)
    prod = (
        passes.withColumn("machine", C.machine_key("machine_used"))
        .where(F.col("machine").isin(keys))
        .groupBy("machine", F.to_date("pass_start").alias("day"))
        .agg(F.sum(F.coalesce(F.col("pass_minutes"), F.lit(0))).cast("bigint").alias("production_minutes"))
    )
    crew = (
        crew_days(days, keys)
        .groupBy(F.col("machine_key").alias("machine"), F.col("attendance_date").alias("day"))
        .agg(F.sum("gross_hours").alias("gross"))
    )
    both = prod.join(crew, ["machine", "day"], "full_outer")
    pm = F.coalesce(F.col("production_minutes"), F.lit(0)).cast("bigint")
    gross = F.coalesce(F.col("gross"), F.lit(0).cast("decimal(12,6)"))
    return both.select(
        "machine",
        "day",
        pm.alias("production_minutes"),
        C.hours_double(gross).alias("crew_gross_hours"),
        _utilization(pm, _whole_minutes_half_up(gross)).alias("utilization"),
    )


# --- data quality and distributions ----------------------------------------------------------


def pass_data_quality(passes: DataFrame, pauses: DataFrame, jobs: DataFrame, limit: int = config.ONE_YEAR_SECONDS) -> DataFrame:
    """Per machine key, counts of suspect press-log rows, plus a row for orphan pauses."""
    known_jobs = jobs.where(F.col("job_id").isNotNull()).select("job_id").distinct().withColumn("known", F.lit(True))
    p = passes.join(known_jobs, "job_id", "left")
    secs = C.whole_seconds_between("pass_start", "pass_stop")
    mins = C.whole_minutes_between("pass_start", "pass_stop")
    g = p.groupBy(C.machine_key("machine_used").alias("machine")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("pass_stop").isNull()).alias("open"),
        F.count_if(F.col("pass_stop") < F.col("pass_start")).alias("reversed"),
        F.count_if(secs > limit).alias("over_year"),
        F.count_if(F.col("known").isNull()).alias("unknown_job"),
        F.count_if(F.col("pass_minutes").isNotNull() & (F.col("pass_minutes") != mins)).alias("minutes_mismatch"),
    )
    orphans = pauses.join(passes.select("cid"), "cid", "left_anti").agg(F.count(F.lit(1)).alias("passes"))
    zero = F.lit(0).cast("bigint")
    orphan_row = orphans.select(
        F.lit("orphan pauses").alias("machine"), "passes", zero.alias("open"), zero.alias("reversed"),
        zero.alias("over_year"), zero.alias("unknown_job"), zero.alias("minutes_mismatch"),
    )
    return g.unionByName(orphan_row)


def pass_duration_quantiles(passes: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate quartiles of pass length per machine key and week.

    Quantile summaries are built per task and merged, with rank error about
    ``1 / accuracy``; no group's rows are gathered in one place.
    """
    rows = passes.where(
        F.col("machine_used").isNotNull()
        & F.col("pass_start").isNotNull()
        & F.col("pass_stop").isNotNull()
        & (F.col("pass_stop") >= F.col("pass_start"))
    ).select(
        C.machine_key("machine_used").alias("machine"),
        C.week_monday(F.to_date("pass_start")).alias("week"),
        C.whole_seconds_between("pass_start", "pass_stop").alias("length"),
    )
    g = rows.groupBy("machine", "week").agg(
        F.count(F.lit(1)).alias("passes"),
        F.percentile_approx("length", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return g.select(
        "machine", "week", "passes",
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


def machine_idle_by_day(
    passes: DataFrame,
    pauses: DataFrame,
    days: DataFrame,
    presses: Sequence[str] = config.PRESS_KEYS,
    limit: int = config.ONE_YEAR_SECONDS,
) -> DataFrame:
    """The machine idle figures per press and day, over the whole history.

    Passes count on their start day, with pass and wash time repeated per
    pause as in ``pass_times`` and per-pass values above one year counted 0.
    Crew members are the press's employees with attendance that day; one is
    idle when their effective hours exceed the day's productive hours. Days
    with passes or crew attendance appear.
    """
    sel = passes.withColumn("machine", C.machine_key("machine_used")).where(F.col("machine").isin(list(presses)))
    sel = sel.select(
        "cid", "machine", F.to_date("pass_start").alias("day"),
        (_term("pass_start", "pass_stop") + _term("wash_start", "wash_end") + _term("post_wash_start", "post_wash_end"))
        .alias("run_one"),
    )
    totals = pause_totals(pauses).select("cid", "pauses", "down_seconds")
    per = sel.join(totals, "cid", "left").select(
        "machine", "day",
        (F.col("run_one") * F.coalesce(F.col("pauses"), F.lit(1))).alias("run"),
        F.coalesce(F.col("down_seconds"), F.lit(0)).alias("down"),
    )

    def capped(c: str) -> Column:
        return F.sum(F.when(F.col(c) > limit, F.lit(0)).otherwise(F.col(c)))

    t = per.groupBy("machine", "day").agg(capped("run").alias("run"), capped("down").alias("down"))
    t = t.select(
        "machine", "day",
        F.greatest(F.lit(0.0), F.col("run") / SECONDS_PER_HOUR).alias("run_hours"),
        F.greatest(F.lit(0.0), F.col("down") / SECONDS_PER_HOUR).alias("down_hours"),
    )
    crew = crew_days(days, presses).groupBy(
        F.col("machine_key").alias("machine"), F.col("attendance_date").alias("day"), "employee_id", "name"
    ).agg(F.sum(F.coalesce(F.col("effective_hours"), F.lit(0).cast("decimal(12,6)"))).alias("e"))
    both = crew.join(t, ["machine", "day"], "full_outer")
    productive = F.greatest(F.lit(0.0), F.coalesce(F.col("run_hours"), F.lit(0.0)) - F.coalesce(F.col("down_hours"), F.lit(0.0)))
    g = both.groupBy("machine", "day").agg(
        F.max(F.coalesce(F.col("run_hours"), F.lit(0.0))).alias("run_hours"),
        F.max(F.coalesce(F.col("down_hours"), F.lit(0.0))).alias("down_hours"),
        F.max(productive).alias("productive_hours"),
        F.coalesce(C.hours_double(F.sum("e")), F.lit(0.0)).alias("crew_hours"),
        F.count("employee_id").alias("crew_count"),
        F.count_if(F.col("employee_id").isNotNull() & ((C.hours_double("e") - productive) > 0)).alias("idle_count"),
    )
    return g


def pause_reason_trend(passes: DataFrame, pauses: DataFrame) -> DataFrame:
    """Pauses and their seconds per press, week and reason, over the whole history.

    A pause that names several reasons (split at ``", "``) counts in full under
    each, and once under one it names twice. Blank reasons, and pauses of
    passes that are unknown or lack a machine, drop out. The join is on the
    pass, so a press with many pauses is spread over all tasks.
    """
    known = passes.where(F.col("machine_used").isNotNull()).select(
        "cid", C.machine_key("machine_used").alias("machine"), C.week_monday(F.to_date("pass_start")).alias("week")
    )
    named = pauses.select(
        "cid",
        F.coalesce("duration_seconds", F.lit(0)).alias("seconds"),
        F.explode(F.array_distinct(F.split("reason", ", "))).alias("reason"),
    ).where(F.col("reason").rlike(r"\S"))
    return named.join(known, "cid").groupBy("machine", "week", "reason").agg(
        F.count(F.lit(1)).alias("pauses"), F.sum("seconds").alias("pause_seconds")
    )


def crew_rotation(log: DataFrame) -> DataFrame:
    """Per press and week, the people logged on it and how many were on another press that week too.

    Spellings of one press are one press; repeated entries change nothing, and
    entries without a machine drop out.
    """
    worked = log.where(F.col("machine").isNotNull()).select(
        "employee_id", C.machine_key("machine").alias("machine"), C.week_monday("work_date").alias("week")
    )
    people = worked.groupBy("week", "employee_id").agg(F.collect_set("machine").alias("presses"))
    placed = people.select("week", "employee_id", (F.size("presses") > 1).alias("rotating"), F.explode("presses").alias("machine"))
    return placed.groupBy("machine", "week").agg(
        F.array_sort(F.collect_list("employee_id")).alias("employees"),
        F.count("employee_id").alias("crew_count"),
        F.count_if(F.col("rotating") & F.col("employee_id").isNotNull()).alias("rotating_count"),
    )


def job_turnaround(jobs: DataFrame, passes: DataFrame) -> DataFrame:
    """Per job number: first pass start, last pass stop, passes and the presses used.

    Passes of unknown jobs drop out; reprints sharing a number are one job.
    ``presses`` is the sorted distinct machine keys joined by ``", "``.
    """
    j = passes.select("cid", "job_id", "pass_start", "pass_stop", C.machine_key("machine_used").alias("machine")).join(
        jobs.select("job_id", "job_no"), "job_id"
    )
    g = j.groupBy("job_no").agg(
        F.min("pass_start").alias("first_start"),
        F.max("pass_stop").alias("last_stop"),
        F.count_distinct("cid").alias("passes"),
        F.array_join(F.array_sort(F.collect_set("machine")), ", ").alias("presses"),
    )
    return g.withColumn("turnaround_hours", F.timestamp_diff("SECOND", "first_start", "last_stop") / F.lit(3600.0))
