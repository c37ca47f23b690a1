"""Report packs: several reports that readers always get from the same run.

Each run writes its reports into a folder of its own. Only when all are there
is one small file added that lists them, and readers follow the newest list. A
run that stops half-way, or one still going on, leaves the earlier pack as it was.
Folders of earlier packs stay for readers that still have them open.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CONTENTS = "published string, report string, path string, rows bigint"


def publish_pack(root: str, reports: Mapping[str, DataFrame], workers: int = 4) -> DataFrame:
    """Write all ``reports`` as Parquet and make them the current pack under ``root``; returns its contents.

    Reports are independent jobs, so ``workers`` of them are written at a time.
    """
    published = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    run = f"{root.rstrip('/')}/runs/{published.replace(':', '')}-{uuid.uuid4().hex[:8]}"

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, str, int]:
        name, report = item
        path, count = f"{run}/{name}", Observation()
        report.observe(count, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return published, name, path, count.get["rows"]

    with ThreadPoolExecutor(max_workers=workers) as pool:
        contents = list(pool.map(write, reports.items()))
    spark = next(iter(reports.values())).sparkSession
    listed = spark.createDataFrame(contents, CONTENTS).coalesce(1)
    listed.write.mode("append").parquet(f"{root.rstrip('/')}/contents")
    return listed.select("report", "path", "rows")


def current_pack(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reports of the newest complete pack under ``root`` by name; none before the first."""
    try:
        contents = spark.read.schema(CONTENTS).parquet(f"{root.rstrip('/')}/contents")
    except AnalysisException:
        return {}
    newest = contents.groupBy("published").agg(F.collect_list(F.struct("report", "path")).alias("reports"))
    last = newest.orderBy(F.desc("published")).first()
    return {r["report"]: spark.read.parquet(r["path"]) for r in last["reports"]}
