"""Report sinks: materialise a result for other readers.

A folder is only ever replaced if this library wrote it: every write leaves
a ``_written_by_presswork`` marker beside the data (Spark readers skip
``_``-prefixed entries), and a write to an existing folder without that
marker is refused rather than deleting data that belongs to someone else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.utils import AnalysisException

MARKER = "_written_by_presswork"


def _marked(df: DataFrame, path: str) -> bool:
    try:
        df.sparkSession.read.text(f"{path}/{MARKER}").limit(1).collect()
        return True
    except AnalysisException:
        return False


def write_replacing(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Write ``df`` to ``path``; an earlier output of this library there is replaced.

    A new folder is created; a folder holding a previous output written here
    is overwritten; any other existing folder raises ``FileExistsError``.
    """
    def save(mode: str) -> None:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if fmt == "json":
            writer.option("ignoreNullFields", "false").json(path)
        elif fmt == "parquet":
            writer.parquet(path)
        else:
            raise ValueError(f"unknown export format {fmt!r}")

    try:
        save("errorifexists")
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" not in str(exc):
            raise
        if not _marked(df, path):
            raise FileExistsError(f"{path} exists and was not written by presswork; not replacing it")
        save("overwrite")
    df.sparkSession.createDataFrame([("presswork",)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/{MARKER}"
    )


def export_report(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write ``df`` to ``path``, replacing what a previous export wrote there.

    JSON output is one object per line and keeps NULL-valued fields, so
    readers see every column; ``parquet`` keeps the nested types as they are.
    """
    write_replacing(df, path, fmt)
