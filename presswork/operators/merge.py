"""Table merges: each takes the current table and a frame of changes and returns the next table.

Plain Parquet has no MERGE, so every merge is a pure transform: union the
stored rows with the changes, pick each key's surviving version with an
aggregate or a ranking window partitioned by the key (high cardinality, so no
hot partition), and write the result to a new location. Change rows carry
their arrival sequence ``(file_name, position[, entry])``; stored rows rank
before every change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork import config, schemas
from presswork.session import work_dir


def _seq(*cols: str) -> Column:
    return F.struct(*(F.col(c) for c in cols))


def assign_dense_ids(df: DataFrame, start: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``new_id`` = s + 1, s + 2, ... over ``df`` ordered by ``order_by``.

    ``start`` is a one-row frame whose ``_start`` column holds s. This is a
    distributed zip-with-index: rows are range-partitioned on the order, each
    partition numbers its own rows, and partition offsets come from a table of
    per-partition counts (one row per partition, so broadcasting it is safe).
    Range bounds come from a sample that may differ each time they are drawn,
    so the partitioned rows are written once, and both the numbers and the
    counts are read from there. No step puts all rows in one task.
    """
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order_by).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_by)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # The start value rides along as a partition numbered -1, so the running sum adds it to every offset.
    seeded = counts.unionByName(start.select(F.lit(-1).alias("_pid"), F.col("_start").cast("bigint").alias("_n")))
    offsets = seeded.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).where(F.col("_pid") >= 0).select("_pid", "_off")
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn("new_id", (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_pid", "_rn", "_off")


def max_id(employees: DataFrame) -> DataFrame:
    """One row holding the largest surrogate id in use (0 for an empty table)."""
    return employees.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_start"))


# --- attendance ------------------------------------------------------------------------


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """The last row per key by ``order``, as ``max_by`` over the key.

    An aggregate rather than a ranking window: Spark reduces each key to one
    candidate per task before the shuffle, so a key holding a large share of
    the rows never lands whole in one task.
    """
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), _seq(*order)).alias("_last"))
    return g.select(*keys, "_last.*").select(*cols)


def with_changes(after: DataFrame, before: DataFrame, out: str = "changed") -> DataFrame:
    """Mark the rows of ``after`` that had no equal in ``before``, a part of the same table, as they are new or differ."""
    had = before.select(*(F.col(c).alias(f"_{c}") for c in before.columns)).distinct().withColumn("_had", F.lit(True))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in before.columns]
    return after.join(had, same, "left").select(*after.columns, F.col("_had").isNull().alias(out))


def upsert_attendance(attendance: DataFrame, records: DataFrame) -> DataFrame:
    """Merge valid converted records into attendance on (employee_id, attendance_date).

    For each key the last record by arrival replaces every column of the
    stored row, ``id`` included; keys without records keep their row; new keys
    are added. Merging the same records twice gives the same table.

    If ``attendance`` has the columns ``file_name`` and ``position``, they say
    when a stored row arrived (NULL for rows that no feed brought). Such a row
    gives way only to later records, and the result has both columns too.
    """
    cols = list(schemas.ATTENDANCE_COLUMNS)
    if "file_name" in attendance.columns:
        cols += ["file_name", "position"]
        stored = attendance.select(*cols, F.col("file_name").isNotNull().alias("_fed"))
    else:
        stored = attendance.select(*cols, F.lit(None).cast("string").alias("file_name"),
                                   F.lit(None).cast("int").alias("position"), F.lit(False).alias("_fed"))
    fresh = records.select(*schemas.ATTENDANCE_COLUMNS, "file_name", "position", F.lit(True).alias("_fed"))
    return latest_per_key(stored.unionByName(fresh), ["employee_id", "attendance_date"],
                          ["_fed", "file_name", "position"], cols)


def deciding_records(rows: DataFrame, key: str, order: list[str], last_with: str | None = None) -> DataFrame:
    """The records per key that later merges can depend on: the first, the last, and the last with a ``last_with``.

    Merging these gives the same table as merging all ``rows``, so they can
    stand for every record read so far. Rows without a key are left out.
    """
    row, seq = F.struct(*rows.columns), _seq(*order)
    picks = [F.min_by(row, seq), F.max_by(row, seq)]
    if last_with:
        picks.append(F.max_by(row, F.when(F.col(last_with).isNotNull(), seq)))
    picked = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_distinct(F.array_compact(F.array(*picks))).alias("_rows"))
    return picked.select(F.explode("_rows").alias("_row")).select("_row.*")


def _new_and_updated(rows: DataFrame, stored_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: how many of its change rows insert (the first, if the key is not stored) and update."""
    per = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    j = per.join(stored_keys.select(*keys).distinct().withColumn("_stored", F.lit(True)), keys, "left")
    fresh = F.col("_stored").isNull()
    return j.select(
        F.when(fresh, F.lit(1)).otherwise(F.lit(0)).alias("_new"),
        F.when(fresh, F.col("_n") - 1).otherwise(F.col("_n")).alias("_upd"),
    )


def attendance_sync_counts(attendance: DataFrame, converted: DataFrame) -> DataFrame:
    """New, updated and rejected counts of a batch of converted records; one row.

    A valid record is new when its key is neither stored nor carried by an
    earlier record; a repeat of a new key is an update. Counted per key with
    aggregates, so the arrival order within a key never needs sorting.
    """
    keys = ["employee_id", "attendance_date"]
    counts = _new_and_updated(converted.where("valid"), attendance, keys).select(
        "_new", "_upd", F.lit(0).alias("_rej")
    )
    rejected = converted.where(~F.col("valid")).select(
        F.lit(0).alias("_new"), F.lit(0).cast("bigint").alias("_upd"), F.lit(1).alias("_rej")
    )
    both = counts.unionByName(rejected)
    return both.agg(
        F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("new_count"),
        F.coalesce(F.sum("_upd"), F.lit(0)).cast("bigint").alias("updated_count"),
        F.coalesce(F.sum("_rej"), F.lit(0)).cast("bigint").alias("rejected_count"),
    )


# --- employees -------------------------------------------------------------------------

SYNCED_COLUMNS = (
    "name", "jobtitle", "joining_date", "manager_name", "group_name", "division", "location_id", "location_name", "phone",
)


def upsert_employees(employees: DataFrame, flat: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Apply flattened active feed records to the employees table by ``employee_id``.

    Per id the last record wins, except the machine, which is the last
    non-NULL machine. Matched rows take the record's synced attributes even
    when NULL and keep id, floor, off-days and shift bounds; the machine is
    replaced only by a non-NULL one. Unknown ids are inserted with new ids and
    ``00:00:00`` shift bounds. Rows not in the feed, and rows without an id,
    stay unchanged. New ids follow ``start`` (a ``max_id`` frame), by default that
    of ``employees``, which may be only a part of the table.
    """
    seq = _seq("file_name", "position")
    rec = flat.where(F.col("employee_id").isNotNull())
    latest = rec.groupBy("employee_id").agg(
        F.max_by(F.struct(*SYNCED_COLUMNS), seq).alias("r"),
        F.max_by("machine", F.when(F.col("machine").isNotNull(), seq)).alias("new_machine"),
        F.min(seq).alias("first_seq"),
    ).select("employee_id", "r.*", "new_machine", "first_seq")
    upd = latest.select(
        "employee_id", "new_machine", *(F.col(c).alias(f"new_{c}") for c in SYNCED_COLUMNS),
        F.lit(True).alias("_fed"),
    )
    cols = list(schemas.EMPLOYEE_COLUMNS)
    matched = employees.join(upd, "employee_id", "left")
    fed = F.coalesce(F.col("_fed"), F.lit(False))
    current = matched.select(
        *[
            F.when(fed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
            if c in SYNCED_COLUMNS
            else (F.coalesce(F.col("new_machine"), F.col("machine")).alias(c) if c == "machine" else F.col(c))
            for c in cols
        ]
    )
    known = employees.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    new = latest.join(known, "employee_id", "left_anti")
    new = assign_dense_ids(new, start if start is not None else max_id(employees), ["first_seq", "employee_id"])
    inserted = new.select(
        F.col("new_id").alias("id"),
        "employee_id",
        "name",
        F.lit(None).cast("string").alias("floor"),
        "division",
        F.col("new_machine").alias("machine"),
        "jobtitle",
        F.lit(config.NEW_EMPLOYEE_SHIFT_BOUND).alias("regular_shift_start"),
        F.lit(config.NEW_EMPLOYEE_SHIFT_BOUND).alias("regular_shift_end"),
        F.lit(None).cast("string").alias("offdays"),
        "joining_date",
        "manager_name",
        "group_name",
        "location_id",
        "location_name",
        "phone",
    )
    return current.unionByName(inserted)


def append_employees(employees: DataFrame, rows: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Append manually created employee rows, with new surrogate ids and no HR id.

    ``rows`` carries any subset of the employee columns plus ``requested_at``
    and ``request_id``, which order the new ids; missing columns are NULL and
    nothing is deduplicated. New ids follow ``start`` (a ``max_id`` frame,
    by default that of ``employees``), so ids of deleted rows are not reused
    when the caller passes the table's state before the deletes.
    """
    cols = list(schemas.EMPLOYEE_COLUMNS)
    types = {f.name: f.dataType for f in schemas.EMPLOYEES.fields}
    numbered = assign_dense_ids(rows, start if start is not None else max_id(employees), ["requested_at", "request_id"])
    return employees.select(*cols).unionByName(
        numbered.select(
            *[
                F.col("new_id").alias("id")
                if c == "id"
                else (
                    F.lit(None).cast("string").alias(c)
                    if c == "employee_id" or c not in rows.columns
                    else F.col(c).try_cast(types[c]).alias(c)
                )
                for c in cols
            ]
        )
    )


def patch_employees(employees: DataFrame, patches: DataFrame) -> DataFrame:
    """Set only the supplied columns, by ``employee_id``.

    ``patches`` has one row per employee id with a map ``fields`` of column
    name to new text value; a key present with a NULL value sets NULL, an
    absent key keeps the column. The surrogate ``id`` never changes. Rows without
    a matching id are unchanged.
    """
    cols = list(schemas.EMPLOYEE_COLUMNS)
    types = {f.name: f.dataType for f in schemas.EMPLOYEES.fields}
    joined = employees.join(patches.select("employee_id", F.col("fields").alias("_m")), "employee_id", "left")

    def patched(c: str) -> Column:
        if c == "id":
            return F.col(c)
        has = F.coalesce(F.map_contains_key("_m", F.lit(c)), F.lit(False))
        return F.when(has, F.element_at("_m", F.lit(c)).try_cast(types[c])).otherwise(F.col(c)).alias(c)

    return joined.select(*[patched(c) for c in cols])


def delete_employees(employees: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove every row whose ``employee_id`` is in ``ids``; attendance is left alone."""
    return employees.join(ids.select("employee_id").where(F.col("employee_id").isNotNull()), "employee_id", "left_anti")


def apply_employee_requests(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the admin log of creates, updates and deletes in time order.

    Creates carry no employee id, so no later update or delete can reach them;
    that makes the ordered log equal to a closed form: delete every row whose
    id any delete names; per id and column, take the value of the last update
    naming that column; append creates with new ids in log order. Field names
    outside the employees columns (and the key columns) are ignored.
    """
    order = _seq("requested_at", "request_id")
    cols = list(schemas.EMPLOYEE_COLUMNS)
    settable = [c for c in cols if c not in ("id", "employee_id")]
    updates = requests.where(
        (F.col("action") == "update") & F.col("employee_id").isNotNull() & (F.col("employee_id") != "")
    ).select("employee_id", order.alias("ord"), F.explode("fields").alias("f"))
    updates = updates.where(F.col("f.name").isin(settable))
    last = updates.groupBy("employee_id", F.col("f.name").alias("name")).agg(
        F.max_by(F.col("f.value"), F.col("ord")).alias("value")
    )
    patches = last.groupBy("employee_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("fields")
    )
    deleted = requests.where(F.col("action") == "delete").select("employee_id").distinct()
    current = patch_employees(delete_employees(employees, deleted), patches)

    def created_value(c: str) -> Column:
        # The last field naming the column wins when a create names it twice.
        named = F.filter("fields", lambda f: f["name"] == F.lit(c))
        return F.when(F.size(named) > 0, F.element_at(named, -1)["value"]).alias(c)

    creates = requests.where(F.col("action") == "create").select(
        "requested_at", "request_id", *[created_value(c) for c in settable]
    )
    return append_employees(current, creates, max_id(employees))


# --- leave ------------------------------------------------------------------------------

REQUEST_FIXED = ("employee_identifier", "employee_number", "from_date", "to_date", "leave_type_name")
REQUEST_MUTABLE = ("leave_days", "reason", "status")


def upsert_leave_requests(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge exploded leave-request rows into the table by ``id``.

    New ids insert every column; known ids update only leave days, reason and
    status, so later rows win for those and first values stay for the rest.
    One aggregate per id picks both with ``min_by`` and ``max_by`` on the
    arrival sequence.
    """
    stored = table.select(
        "id", *REQUEST_FIXED, *REQUEST_MUTABLE,
        F.struct(F.lit(0).alias("p"), F.lit(None).cast("string").alias("f"), F.lit(None).cast("int").alias("q"),
                 F.lit(None).cast("int").alias("e")).alias("_seq"),
    )
    fresh = rows.select(
        "id", *REQUEST_FIXED, *REQUEST_MUTABLE,
        F.struct(F.lit(1).alias("p"), F.col("file_name").alias("f"), F.col("position").alias("q"),
                 F.col("entry").alias("e")).alias("_seq"),
    )
    both = stored.unionByName(fresh)
    g = both.groupBy("id").agg(
        F.min_by(F.struct(*REQUEST_FIXED), "_seq").alias("fx"),
        F.max_by(F.struct(*REQUEST_MUTABLE), "_seq").alias("mu"),
    )
    return g.select("id", "fx.*", "mu.*")


def latest_balance_records(records: DataFrame) -> DataFrame:
    """Each employee's last balance record by arrival; records without an employee id are skipped."""
    seq = _seq("file_name", "position")
    return records.where(F.col("employeeIdentifier").isNotNull()).groupBy("employeeIdentifier").agg(
        F.max_by(F.struct("employeeNumber", "employeeName", "leaveBalance"), seq).alias("r")
    ).select("employeeIdentifier", "r.*")


def replace_leave_balances(table: DataFrame, records: DataFrame) -> DataFrame:
    """Replace each fed employee's balances with the list of their latest record.

    An empty or NULL list leaves that employee with no rows; employees without
    a record keep their rows. The anti-join uses the keys taken before the
    explode, so cleared employees are removed too.
    """
    latest = latest_balance_records(records)
    fed = latest.select(F.col("employeeIdentifier").alias("employee_identifier"))
    kept = table.join(fed, "employee_identifier", "left_anti")
    new = latest.select(
        F.col("employeeIdentifier").alias("employee_identifier"),
        F.col("employeeNumber").alias("employee_number"),
        F.col("employeeName").alias("employee_name"),
        F.explode("leaveBalance").alias("b"),
    ).select(
        "employee_identifier", "employee_number", "employee_name",
        F.col("b.leaveTypeName").alias("leave_type_name"),
        F.col("b.availableBalance").alias("available_balance"),
    )
    return kept.select(*schemas.LEAVE_BALANCE_COLUMNS).unionByName(new)


def leave_balance_counts(records: DataFrame) -> DataFrame:
    """Balance rows the replacement inserts and employees it clears; one row."""
    latest = latest_balance_records(records)
    n = F.coalesce(F.size("leaveBalance"), F.lit(0))
    return latest.agg(
        F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).cast("bigint").alias("balance_rows"),
        F.count_if(n <= 0).alias("cleared_employees"),
    )


def leave_sync_counts(table: DataFrame, rows: DataFrame, balance_records: DataFrame) -> DataFrame:
    """Request rows inserted and updated, balance rows inserted and employees cleared; one row.

    Both feeds' per-key figures go through one union into one global
    aggregate, so no join of one-row results is needed.
    """
    req = _new_and_updated(rows, table, ["id"]).select(
        F.col("_new").cast("bigint").alias("_new"), F.col("_upd").cast("bigint").alias("_upd"),
        F.lit(0).cast("bigint").alias("_bal"), F.lit(0).cast("bigint").alias("_clr"),
    )
    n = F.coalesce(F.size("leaveBalance"), F.lit(0))
    bal = latest_balance_records(balance_records).select(
        F.lit(0).cast("bigint").alias("_new"), F.lit(0).cast("bigint").alias("_upd"),
        F.greatest(n, F.lit(0)).cast("bigint").alias("_bal"), F.when(n <= 0, 1).otherwise(0).cast("bigint").alias("_clr"),
    )
    both = req.unionByName(bal)
    return both.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
          for c, name in (("_new", "inserted"), ("_upd", "updated"), ("_bal", "balance_rows"), ("_clr", "cleared_employees"))]
    )


def leave_balance_history(table: DataFrame, records: DataFrame) -> DataFrame:
    """Every balance list ever fed, dated by file, after the stored state (dated NULL).

    A record with an empty or NULL list gives one row with NULL type and
    balance, marking the clearing.
    """
    stored = table.select(
        F.lit(None).cast("string").alias("as_of_file"), "employee_identifier", "leave_type_name", "available_balance"
    )
    fed = records.select(
        F.col("file_name").alias("as_of_file"),
        F.col("employeeIdentifier").alias("employee_identifier"),
        F.explode_outer("leaveBalance").alias("b"),
    ).select(
        "as_of_file", "employee_identifier",
        F.col("b.leaveTypeName").alias("leave_type_name"),
        F.col("b.availableBalance").alias("available_balance"),
    )
    return stored.unionByName(fed)
