"""Readers of landed HR feed pages.

A page is one JSON document ``{succeeded, totalPages, data: [records]}`` as the
HR system returns it. Pages land as files whose names sort in arrival order;
they are read with a declared schema (a malformed file yields NULL fields
instead of failing the job), and each record keeps its sequence
``(file_name, position)``, which every merge uses for "last arrival wins".

The page tables passed to the ``*_records`` functions have one row per page
and a ``file_name`` column, whether they come from ``landed_pages`` or from a
Parquet copy of the landing area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork import schemas


def landed_pages(spark: SparkSession, path: str, page_schema: T.StructType) -> DataFrame:
    """Read landed JSON pages (one document per file) into one row per page.

    ``page_schema`` is one of the ``schemas.*_PAGES`` schemas; its
    ``file_name`` column is filled from the file's path.
    """
    body = T.StructType([f for f in page_schema.fields if f.name != "file_name"])
    df = (
        spark.read.schema(body)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .json(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    return df.select(*page_schema.fieldNames())


def landed_pages_stream(spark: SparkSession, path: str, page_schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """The same pages as a stream: each micro-batch picks up newly landed files."""
    body = T.StructType([f for f in page_schema.fields if f.name != "file_name"])
    df = (
        spark.readStream.schema(body)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("maxFilesPerTrigger", str(max_files))
        .json(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    return df.select(*page_schema.fieldNames())


def _records(pages: DataFrame) -> DataFrame:
    """One row per element of ``data``: ``file_name``, ``position`` and ``rec``."""
    return pages.select("file_name", F.posexplode("data").alias("position", "rec")).select(
        "file_name", F.col("position").cast("int").alias("position"), "rec"
    )


def attendance_records(pages: DataFrame) -> DataFrame:
    """Records of succeeded pages, flattened; failed pages and NULL data give nothing."""
    ok = pages.where(F.col("succeeded") == F.lit(True))
    r = _records(ok)
    return r.select(
        "file_name",
        "position",
        *(F.col(f"rec.{c}").alias(c) for c in ("id", "employeeIdentifier", "attendanceDate", "shiftStartTime", "shiftEndTime", "shiftDuration")),
        F.col("rec.firstInOfTheDay.timestamp").alias("first_in_text"),
        F.col("rec.lastOutOfTheDay.timestamp").alias("last_out_text"),
        *(
            F.col(f"rec.{c}").alias(c)
            for c in ("totalGrossHours", "totalBreakDuration", "totalEffectiveHours", "totalEffectiveOvertimeDuration")
        ),
    )


def employee_records(pages: DataFrame) -> DataFrame:
    """Records of every page (success is not checked), with all record fields."""
    return _records(pages).select("file_name", "position", "rec.*")


def employee_record_view(records: DataFrame) -> DataFrame:
    """Employee records with nested fields pulled up to flat columns."""
    return records.select(
        "file_name",
        "position",
        "id",
        "firstName",
        "lastName",
        "displayName",
        "joiningDate",
        "resignationSubmittedDate",
        F.transform("groups", lambda g: g["groupType"]).alias("group_types"),
        F.transform("groups", lambda g: g["title"]).alias("group_titles"),
        F.col("reportsTo.firstName").alias("manager_first"),
        F.col("reportsTo.lastName").alias("manager_last"),
        F.col("jobTitle.title").alias("job_title"),
        F.col("department.name").alias("department"),
        "departmentName",
        F.col("workLocation.id").alias("work_location_id"),
        F.col("workLocation.name").alias("work_location_name"),
        "workPhone",
        "mobilePhone",
    )


def leave_request_records(pages: DataFrame) -> DataFrame:
    """Leave-request records of every page, with the selection list kept."""
    return _records(pages).select("file_name", "position", "rec.*")


def leave_balance_records(pages: DataFrame) -> DataFrame:
    """Leave-balance records of every page, with the balance list kept."""
    return _records(pages).select("file_name", "position", "rec.*")


PAGE_SCHEMAS = {
    "attendance": schemas.ATTENDANCE_PAGES,
    "employees": schemas.EMPLOYEE_PAGES,
    "leave_requests": schemas.LEAVE_REQUEST_PAGES,
    "leave_balances": schemas.LEAVE_BALANCE_PAGES,
}
