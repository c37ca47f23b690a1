"""Report packs: right figures, ready to display, and replaced all at once."""

from __future__ import annotations

import os
import re

import pytest

from conftest import DATA_ROOT, assert_same, rows_of_spark
from presswork.plans import dashboard as D
from presswork.plans import overtime as O
from presswork.plans import packs
from presswork.plans import production as P
from presswork.sources.packs import current_pack, publish_pack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_production_pack_matches_sql(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(packs.production_report_pack(spark, base), base, packs.PRODUCTION_REPORT_PACK_SQL)


def test_production_pack_is_ready_to_display(spark, sf_dir, tmp_path):
    packs.production_report_pack(spark, sf_dir, out_root=str(tmp_path))
    written = current_pack(spark, str(tmp_path))
    assert set(written) == set(packs.PACK_ROWS)
    overtime = {(r.employee_id, r.name): r for r in written["overtime"].collect() if r.machine_key == "komori"}
    listed = {(r.employee_id, r.name): r.jobs for r in P.overtime_with_jobs(spark, sf_dir, "KOMORI").collect()}
    assert listed and {who: r.jobs for who, r in overtime.items()} == listed
    night = written["night shifts"].first()
    assert re.fullmatch(r"\d\d-\d\d-2024", night.attendance_date) and re.fullmatch(r"\d\d:\d\d:\d\d", night.shift_start)


def test_readers_never_see_a_mixture(spark, tmp_path):
    root, number = str(tmp_path), "n int"
    assert current_pack(spark, root) == {}

    def pack(n, broken=False):
        fails = spark.createDataFrame([(n,)], number).selectExpr("assert_true(n < 0) AS n")
        return {"a": spark.createDataFrame([(n,)], number), "b": fails if broken else spark.createDataFrame([(n,), (n,)], number)}

    def seen():
        return {name: [r.n for r in report.collect()] for name, report in current_pack(spark, root).items()}

    assert {r.report: r.rows for r in publish_pack(root, pack(1)).collect()} == {"a": 1, "b": 2}
    assert seen() == {"a": [1], "b": [1, 1]}
    with pytest.raises(Exception):
        publish_pack(root, pack(2, broken=True), workers=1)
    assert seen() == {"a": [1], "b": [1, 1]}
    publish_pack(root, pack(3))
    assert seen() == {"a": [3], "b": [3, 3]}


@pytest.mark.parametrize("floor", ["all", "Ground Floor"])
def test_dashboard_holds_the_reports_of_its_day_and_floor(spark, sf_dir, tmp_path, floor):
    contents = {r.report: r for r in packs.dashboard_snapshot(spark, sf_dir, "2024-03-20", floor, str(tmp_path)).collect()}
    month = {"floor": floor, "lo": "2024-02-20", "hi": "2024-03-20"}
    direct = {
        "attendance_stats": D.attendance_stats(spark, sf_dir, floor, "2024-03-20", "2024-03-20"),
        "late_days": D.late_days(spark, sf_dir, floor, "2024-03-20", "2024-03-20"),
        "most_late": D.most_late(spark, sf_dir, **month),
        "most_late_details": D.most_late_details(spark, sf_dir, **month),
    }
    if floor == "all":
        direct |= {
            "division_exceptions": O.division_exceptions(spark, sf_dir, "2024-03-20"),
            "job_pass_counts": P.job_pass_counts(spark, sf_dir, "2024-03-18", "2024-03-24").where("machine IN ('komori', 'ryobi 2', 'ryobi 3')"),
            "machine_idle": P.machine_idle(spark, sf_dir, "2024-03-18", "2024-03-24"),
        }
    for name, report in direct.items():
        written = spark.read.parquet(contents[name].path)
        assert rows_of_spark(written) == rows_of_spark(report) and contents[name].rows == written.count()
