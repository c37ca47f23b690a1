"""Histories of a feed: version chains of employees and status timelines of leave requests.

Feed files can be handed over late, so neither history is a running total.
Both are merges of ordered pieces: what is known so far is one piece, and newer
records extend it. Only a key that gets a record older than one already
applied is worked out again from all of its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork import schemas

#: The attributes whose change starts a new version.
TRACKED = ("name", "division", "machine", "jobtitle", "manager_name", "location_name")

S, L, D = T.StringType(), T.LongType(), T.DateType()

EMPLOYEE_VERSIONS = T.StructType(
    [T.StructField("employee_id", S), T.StructField("version", L)]
    + [T.StructField(c, S) for c in TRACKED]
    + [T.StructField("valid_from_file", S), T.StructField("valid_to_file", S)]
)

LEAVE_TIMELINES = T.StructType(
    [T.StructField("id", S), T.StructField("employee_identifier", S), T.StructField("leave_type_name", S)]
    + [T.StructField("from_date", D), T.StructField("reads", L)]
    + [T.StructField(c, S) for c in ("first_file", "last_file", "first_status", "last_status")]
    + [T.StructField("status_changes", L), T.StructField("first_to_date", D), T.StructField("last_to_date", D)]
)


# --- employees -------------------------------------------------------------------------


def first_versions(employees: DataFrame) -> DataFrame:
    """Version 1 of every employee id from its stored row (the lowest ``id`` if several), valid from no file."""
    known = employees.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != ""))
    rows = known.groupBy("employee_id").agg(F.min_by(F.struct(*TRACKED), "id").alias("row"))
    rows = rows.select("employee_id", F.lit(1).cast("bigint").alias("version"), "row.*")
    new = [f for f in [*EMPLOYEE_VERSIONS.fields, *schemas.ARRIVAL.fields] if f.name not in rows.columns]
    return rows.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in new))


def overtaken_employees(chains: DataFrame, records: DataFrame) -> DataFrame:
    """Ids for which ``records`` hold one that belongs before a record their chain has seen."""
    arrival = F.struct("file_name", "position")
    earliest = records.groupBy("employee_id").agg(F.min(arrival).alias("earliest"))
    seen = chains.where(F.col("valid_to_file").isNull()).select("employee_id", arrival.alias("seen"))
    return earliest.join(seen, "employee_id").where(F.col("earliest") < F.col("seen")).select("employee_id")


def extend_versions(chains: DataFrame, records: DataFrame) -> DataFrame:
    """Apply flattened feed records to version chains.

    ``chains`` has the columns of ``EMPLOYEE_VERSIONS``, and ``file_name`` and
    ``position`` of the last record its id has seen. All ``records`` of an id
    must come after that one (see ``overtaken_employees``). Records take effect
    in order of arrival; a NULL machine keeps the one before it. One that
    changes nothing tracked adds no version, and ids without records keep theirs.
    """
    stored = chains.select("employee_id", "version", *TRACKED, "valid_from_file", "file_name", "position")
    fed = records.select(
        "employee_id", F.lit(None).cast("bigint").alias("version"), *TRACKED,
        F.col("file_name").alias("valid_from_file"), "file_name", "position",
    )
    by_id = Window.partitionBy("employee_id")
    # Stored versions differ from their neighbours, so they come out as they went in, before what follows them.
    order = by_id.orderBy(F.col("version").asc_nulls_last(), "file_name", "position")
    rows = stored.unionByName(fed).withColumn("machine", F.last("machine", ignorenulls=True).over(order))
    state = F.struct(*TRACKED)
    rows = rows.select(
        "*",
        (F.row_number().over(order) == 1).alias("_first"),
        F.lag(state).over(order).alias("_before"),
        F.max(F.struct("file_name", "position")).over(by_id).alias("_seen"),
    )
    kept = rows.where(F.col("_first") | ~state.eqNullSafe(F.col("_before")))
    return kept.select(
        "employee_id",
        F.row_number().over(order).cast("bigint").alias("version"),
        *TRACKED,
        "valid_from_file",
        F.lead("valid_from_file").over(order).alias("valid_to_file"),
        F.col("_seen.file_name").alias("file_name"),
        F.col("_seen.position").alias("position"),
    )


# --- leave requests --------------------------------------------------------------------


def reads_per_file(rows: DataFrame) -> DataFrame:
    """Exploded leave-request rows as one timeline per request and file.

    A file is read as a whole, so nothing can come between its rows later on.
    """
    read = F.struct("position", "entry", "status", "to_date", "employee_identifier", "leave_type_name", "from_date")
    files = rows.groupBy("id", "file_name").agg(F.array_sort(F.collect_list(read)).alias("all"))
    pairs = F.zip_with(
        F.slice("all", 1, F.size("all") - 1), F.slice("all", 2, F.size("all")),
        lambda before, after: (~before["status"].eqNullSafe(after["status"])).cast("int"),
    )
    first, last = F.element_at("all", 1), F.element_at("all", -1)
    return files.select(
        "id",
        *(first[c].alias(c) for c in ("employee_identifier", "leave_type_name", "from_date")),
        F.size("all").cast("bigint").alias("reads"),
        F.col("file_name").alias("first_file"),
        F.col("file_name").alias("last_file"),
        first["status"].alias("first_status"),
        last["status"].alias("last_status"),
        F.aggregate(pairs, F.lit(0), lambda a, b: a + b).cast("bigint").alias("status_changes"),
        first["to_date"].alias("first_to_date"),
        last["to_date"].alias("last_to_date"),
    )


def overtaken_requests(timelines: DataFrame, pieces: DataFrame) -> DataFrame:
    """Ids of requests for which ``pieces`` hold a file that belongs before one their timeline has seen."""
    earliest = pieces.groupBy("id").agg(F.min("first_file").alias("earliest"))
    seen = timelines.select("id", "last_file")
    return earliest.join(seen, "id").where(F.col("earliest") < F.col("last_file")).select("id")


def join_timelines(pieces: DataFrame) -> DataFrame:
    """One timeline per request from timelines of files that don't interleave.

    Counts add up, and a status that differs between the end of one piece and
    the start of the next is one more change.
    """
    order = Window.partitionBy("id").orderBy("first_file")
    turned = (F.row_number().over(order) > 1) & ~F.col("first_status").eqNullSafe(F.lag("last_status").over(order))
    start = F.struct("employee_identifier", "leave_type_name", "from_date", "first_file", "first_status", "first_to_date")
    end = F.struct("last_file", "last_status", "last_to_date")
    merged = pieces.withColumn("turned", turned.cast("bigint")).groupBy("id").agg(
        F.min_by(start, "first_file").alias("start"),
        F.max_by(end, "last_file").alias("end"),
        F.sum("reads").alias("reads"),
        F.sum(F.col("status_changes") + F.col("turned")).alias("status_changes"),
    )
    return merged.select("id", "start.*", "end.*", "reads", "status_changes").select(*LEAVE_TIMELINES.fieldNames())
