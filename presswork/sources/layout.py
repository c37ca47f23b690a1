"""Storage layout for large deployments.

Reports filter attendance by date and passes by start time. Written once in
this layout, those filters prune whole partitions instead of skipping row
groups: ``attendance`` is partitioned by ``attendance_date`` and ``passes`` by
``pass_date`` (the date of ``pass_start``). Every other table is copied as
it is. The scans in ``sources.tables`` read both layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork import schemas
from presswork.sources.export import write_replacing
from presswork.sources.tables import read_table, table_path

PARTITIONED = {"attendance": "attendance_date", "passes": "pass_date"}


def laid_out(name: str, df: DataFrame) -> tuple[DataFrame, str | None]:
    """The frame to write for one table and its partition column, if any."""
    if name == "passes":
        df = df.withColumn("pass_date", F.to_date("pass_start"))
    col = PARTITIONED.get(name)
    if col is not None:
        # Few files per date, but several writers for a date that is large.
        df = df.hint("rebalance", F.col(col))
    return df, col


def write_layout(spark: SparkSession, src_dir: str, dst_dir: str, tables=tuple(schemas.TABLES)) -> list[str]:
    """Copy the tables of ``src_dir`` into ``dst_dir`` in the partitioned layout; returns the tables written."""
    written = []
    for name in tables:
        df, col = laid_out(name, read_table(spark, src_dir, name))
        write_replacing(df, table_path(dst_dir, name), partition_by=col)
        written.append(name)
    return written
