"""The partitioned layout gives the same reports, and date filters prune partitions."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import DATA_ROOT, rows_of_spark
from presswork.plans import dashboard as D
from presswork.plans import production as P
from presswork.sources.layout import write_layout

JOBS = [D.attendance_stats, D.most_late_details, D.daily_attendance_stats, P.production_time, P.machine_idle,
        P.job_pass_counts, P.daily_machine_utilization, P.passes_in_period]


@pytest.fixture(scope="module")
def laid_out_dir(spark, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("layout"))
    write_layout(spark, os.path.join(DATA_ROOT, "sf0.01"), dst)
    return dst


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_results_on_the_partitioned_layout(spark, laid_out_dir, job):
    assert rows_of_spark(job(spark, laid_out_dir)) == rows_of_spark(job(spark, os.path.join(DATA_ROOT, "sf0.01")))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_filters_prune_partitions(spark, laid_out_dir):
    att = _plan(D.attendance_stats(spark, laid_out_dir))
    assert "PartitionFilters: [isnotnull(attendance_date" in att
    passes = _plan(P.production_time(spark, laid_out_dir))
    assert "PartitionFilters: [isnotnull(pass_date" in passes


def test_pass_stream_reads_the_partitioned_layout(spark, laid_out_dir):
    from presswork.plans import sync as SY

    base = os.path.join(DATA_ROOT, "sf0.01")
    assert rows_of_spark(SY.machine_daily_runtime(spark, laid_out_dir)) == rows_of_spark(
        SY.machine_daily_runtime(spark, base)
    )


def test_batch_merge_reads_only_the_touched_dates(spark, laid_out_dir, tmp_path):
    from pyspark.sql import functions as F

    from presswork.sources.tables import Tables
    from presswork.streaming import sync as SY

    t = Tables(spark, laid_out_dir)
    store = SY.attendance_store(spark, str(tmp_path / "s"))
    early = t.attendance_pages.where(F.col("file_name") < "attendance/20240320")
    SY.merge_attendance_batch(store, t.attendance, t.employees, early, 0, str(tmp_path / "q"))
    dates = [r[0] for r in t.attendance.select("attendance_date").distinct().limit(3).collect()]
    text = _plan(store.current(t.attendance, before=1, only=dates))
    base_scan = [line for line in text.split("\n") if "PartitionFilters: [attendance_date" in line]
    assert base_scan and all(" IN (" in line or "INSET" in line for line in base_scan)
