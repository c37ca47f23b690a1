"""Typed scans of the stored tables and landed page tables.

Each table is one Parquet dataset ``<base>/<name>.parquet`` (a file or a folder
of part files). The declared schema keeps scans stable and lets Catalyst prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema.

    Works on a single file or on a folder partitioned by one of the table's
    columns (or by a derived column such as ``pass_date``, which is kept at
    the end); columns come back in the declared order.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*schema.fieldNames(), *extra)


class Tables:
    """Lazy accessors for every table under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str | None = None,
    renames: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one table straight from a relational database, typed like the Parquet tables.

    ``renames`` maps the database's column names to ours. A numeric
    ``partition_column`` with bounds splits the read into ``num_partitions``
    parallel range queries instead of one. For MySQL, zero datetimes
    (``0000-00-00 00:00:00``) are read as NULL through the connector option
    ``zeroDateTimeBehavior=CONVERT_TO_NULL`` added to the URL.
    """
    if url.startswith("jdbc:mysql:") and "zeroDateTimeBehavior" not in url:
        url += ("&" if "?" in url else "?") + "zeroDateTimeBehavior=CONVERT_TO_NULL"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    for old, new in (renames or {}).items():
        df = df.withColumnRenamed(old, new)
    schema = schemas.TABLES[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
