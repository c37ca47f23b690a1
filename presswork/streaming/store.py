"""A replay-safe table store for streaming merges on plain Parquet.

``foreachBatch`` may run a micro-batch twice after a failure, and Parquet has
no transactional MERGE. So every batch writes its output under its own
``batch_id`` and then a small manifest naming what it replaced; readers take,
for each partition value, the newest committed batch that wrote it, and the
base table for everything never rewritten. A replayed batch reads only earlier
batches, so it recomputes the same output and overwrites its own folder: the
table ends the same whether a batch ran once or twice.

Tables partitioned by a column (attendance by date) rewrite only the
partitions a batch touches; unpartitioned tables (employees, leave) write a
full snapshot per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def glob_of(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can feed a file stream."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def stream_source(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """The path to give a Parquet file stream: the folder itself, or a glob for a single file.

    A file stream needs a folder (partitioned folders keep their partition
    columns); a dataset that is one file is matched through a glob instead.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + name)
    return glob_of(path) if single else path


def in_values(column: str, values: list) -> Column:
    """``column`` is one of ``values`` (None matching NULL), as literals, so partitions are pruned."""
    col = F.col(column)
    known = [v for v in values if v is not None]
    cond = col.isin(known) if known else F.lit(False)
    return (cond | col.isNull()) if any(v is None for v in values) else cond


class VersionedTable:
    """Batch-versioned output of one streaming merge.

    ``schema`` is the table's schema; ``partition`` names the column whose
    values a batch rewrites, or is None for whole-table snapshots. ``beside``
    names further columns that are stored with each row but are not part of the
    table, such as when the row arrived; rows of the base table have NULL there.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, partition: str | None = None, beside: T.StructType | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition
        self.beside = beside or T.StructType([])

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _manifest_schema(self) -> T.StructType:
        fields = [T.StructField("batch_id", T.LongType())]
        if self.partition:
            fields.append(T.StructField("part", self.schema[self.partition].dataType))
        return T.StructType(fields)

    def _manifests(self, before: int | None) -> DataFrame | None:
        try:
            m = self.spark.read.schema(self._manifest_schema()).option("recursiveFileLookup", "true").parquet(
                self.manifest_path
            )
        except AnalysisException:
            return None
        if before is not None:
            m = m.where(F.col("batch_id") < F.lit(before))
        return m

    def _batches(self, paths: list[str] | None = None) -> DataFrame:
        fields = [f for f in [*self.schema.fields, *self.beside.fields] if f.name != self.partition]
        fields.append(T.StructField("batch_id", T.LongType()))
        if self.partition:
            fields.append(self.schema[self.partition])
        reader = self.spark.read.schema(T.StructType(fields))
        if paths is None:
            return reader.parquet(self.data_path)
        return reader.option("basePath", self.data_path).parquet(*paths)

    def _folder(self, batch_id: int, value) -> str:
        shown = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        return f"{self.data_path}/batch_id={batch_id}/{self.partition}={shown}"

    def current(self, base: DataFrame, before: int | None = None, only: list | None = None, beside: bool = False) -> DataFrame:
        """The table as of the committed batches (those below ``before`` if given).

        Only the folders that hold live data are read: the newest batch per
        partition value is looked up in the manifests (one row per value, so
        the list is bounded by the number of values, not of batches), and
        exactly those folders are scanned. ``only`` restricts the result to
        some partition values with a literal filter, so the base table's scan
        is pruned to them too. ``beside`` adds the columns stored beside the
        table.
        """
        cols = self.schema.fieldNames()
        if beside:
            base = base.select(*cols, *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.beside.fields))
            cols = cols + self.beside.fieldNames()
        if only is not None and self.partition:
            base = base.where(in_values(self.partition, only))
        m = self._manifests(before)
        if m is None:
            return base.select(*cols)
        if self.partition is None:
            newest = m.agg(F.max("batch_id")).first()[0]
            if newest is None:
                return base.select(*cols)
            return self._batches([f"{self.data_path}/batch_id={newest}"]).select(*cols)
        if only is not None:
            m = m.where(in_values("part", only))
        newest = m.groupBy("part").agg(F.max("batch_id").alias("batch_id"))
        live = [(r["batch_id"], r["part"]) for r in newest.collect()]
        part = F.col(self.partition)
        untouched = base.join(F.broadcast(newest), part.eqNullSafe(F.col("part")), "left_anti").select(*cols)
        if not live:
            return untouched
        # Every manifest entry has a folder: a batch only lists values it wrote rows for.
        return untouched.unionByName(self._batches([self._folder(b, v) for b, v in live]).select(*cols))

    def write(self, df: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Write one batch's output, then its manifest (the commit point).

        For a partitioned table, ``df`` holds the new content of every value in
        ``touched``, and each touched value keeps at least one row (merges
        here only add or replace rows).
        """
        out = f"{self.data_path}/batch_id={batch_id}"
        df = df.select(*self.schema.fieldNames(), *self.beside.fieldNames())
        if self.partition:
            # Brings each value together, so that not every task writes into every folder, but gives a large one several writers.
            data = df.hint("rebalance", F.col(self.partition))
            data.write.mode("overwrite").partitionBy(self.partition).parquet(out)
            parts = touched.select(F.col(self.partition).alias("part")).distinct()
        else:
            df.write.mode("overwrite").parquet(out)
            parts = self.spark.range(1).select()
        manifest = parts.select(F.lit(batch_id).cast("long").alias("batch_id"), *parts.columns)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.manifest_path}/b{batch_id:012d}")
