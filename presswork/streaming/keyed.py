"""Stored tables in parts by a hash of their key, so that a batch rewrites only the parts whose keys it names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.streaming.store import VersionedTable, in_values

#: Stored columns: the part that holds a key, and whether this is a row of the table. Each part has one that isn't, so none vanishes.
PART = T.StructField("key_part", T.IntegerType())
IS_ROW = T.StructField("is_row", T.BooleanType())


class KeyedTable(VersionedTable):
    """A ``VersionedTable`` in ``parts`` by ``key``. Their number must not change for an existing ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: str, beside: T.StructType | None = None, parts: int = 16
    ):
        super().__init__(spark, root, T.StructType([*schema.fields, IS_ROW, PART]), PART.name, beside)
        self.key, self.parts = key, parts

    def parted(self, rows: DataFrame) -> DataFrame:
        """Add the part that holds each row."""
        return rows.withColumn(PART.name, F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int"))

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``."""
        return [r[0] for r in self.parted(rows.select(self.key)).select(PART.name).distinct().collect()]

    def base_parts(self, base: DataFrame, parts: list[int]) -> DataFrame:
        """The rows of the base table whose keys are in ``parts``."""
        return self.parted(base).where(in_values(PART.name, parts)).drop(PART.name)

    def current(self, base: DataFrame, before: int | None = None, only: list | None = None, beside: bool = False) -> DataFrame:
        rows = self.parted(base.withColumn(IS_ROW.name, F.lit(True)))
        return super().current(rows, before, only, beside).where(IS_ROW.name).drop(IS_ROW.name, PART.name)

    def write_parts(self, rows: DataFrame, batch_id: int, parts: list[int]) -> None:
        """Write the new content of ``parts``."""
        touched = self.spark.createDataFrame([(p,) for p in parts], T.StructType([PART]))
        marks = touched.withColumn(IS_ROW.name, F.lit(False))
        full = self.parted(rows.withColumn(IS_ROW.name, F.lit(True)))
        self.write(full.unionByName(marks, allowMissingColumns=True), batch_id, touched)
