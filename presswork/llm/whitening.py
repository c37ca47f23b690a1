"""Whiten embeddings: turn them into coordinates without correlation and with unit variance.

Equal vectors are grouped first, so a group of copies is measured and whitened
once, however large, and can weigh as one vector or by its size. Tasks centre
their vectors, multiply them as one matrix and add up the products. Only sums as
large as one covariance matrix reach the driver, which takes its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.frames import col
from presswork.session import new_run_dir

#: What the result holds besides the id.
RESULT = {
    "component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double",
}


def quantise(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Vectors as whole numbers, so that equal ones are found and sums are exact.

    NULL if the vector is, or if it holds a NULL or non-finite entry.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the array that ``measure`` makes of each; it must not grow with the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value")).toPandas()
    return cells.sort_values("cell").iloc[:, 1].to_numpy()


def _covariance(rows: DataFrame, name: str, centred: Callable[[np.ndarray], np.ndarray], total: int) -> np.ndarray:
    """Covariance of the vectors in ``name``, each ``weight`` times, where ``centred`` takes off their mean."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        part = centred(_matrix(batch, name))
        return (part * batch.column("weight").to_numpy()[:, None]).T @ part

    cells = _total(rows.select(name, "weight"), products, "double")
    return cells.reshape(int(len(cells) ** 0.5), -1) / total


def whiten(vectors: DataFrame, components: int = 16, by_count: bool = False, id: str = "vec_id", vector: str = "x") -> DataFrame:
    """Project vectors of whole numbers on the ``components`` strongest principal components, scaled to unit variance.

    The fit takes each distinct vector once, or as often as it occurs if
    ``by_count``. Returns ``id`` and these columns for every row and component,
    numbered from 1 by falling variance: ``n`` (weight of the fit), ``deviation``
    (squared distance from the mean times ``n`` squared, exact; NULL if no long
    holds it), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the covariance of the result is from the identity).

    Rows with a NULL vector are left out, and so are vectors whose length is not
    the most common one (the greater of equals). Directions in which the vectors
    do not vary have no component, so an empty table, or one distinct vector, gives
    no rows. Repeated rows all stay; other columns are not returned.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "whitening")
    rows = vectors.select(col(id), col(vector).alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    nothing = rows.select(col(id), *(F.lit(None).cast(kind).alias(c) for c, kind in RESULT.items())).limit(0)
    if lengths is None:
        return nothing
    rows = rows.where(F.size("x") == lengths["length"])
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    rows.groupBy("x").agg(weight.alias("weight")).write.parquet(f"{run}/distinct")
    distinct = spark.read.parquet(f"{run}/distinct")

    def weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch.column("weight").to_numpy()
        return np.append(weights @ _matrix(batch, "x"), weights.sum())

    *sums, n = _total(distinct, weighted_sums, "long").tolist()
    sums = np.array(sums)
    variances, directions = np.linalg.eigh(_covariance(distinct, "x", lambda x: (n * x - sums) / n, n))
    variances, directions = variances[::-1], directions[:, ::-1]
    noise = variances[0] * len(variances) * np.finfo(float).eps
    found = int((variances[:components] > noise).sum())
    if not found:
        return nothing
    explained = (variances[:found] / variances.sum()).tolist()
    project = directions[:, :found] / np.sqrt(variances[:found])

    def run_whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _matrix(batch, "x") - sums
            deviation, fits = (away * away).sum(axis=1), (away.astype(float) ** 2).sum(axis=1) < 2.0**63
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("x"),
                    batch.column("weight"),
                    pa.array(deviation, mask=~fits),
                    pa.array(list(away / n @ project), pa.list_(pa.float64())),
                ],
                names=["x", "weight", "deviation", "whitened"],
            )

    distinct.mapInArrow(run_whiten, "x array<long>, weight long, deviation long, whitened array<double>").write.parquet(f"{run}/whitened")
    whitened = spark.read.parquet(f"{run}/whitened")
    mean = _total(whitened, lambda b: b.column("weight").to_numpy() @ _matrix(b, "whitened"), "double") / n
    error = float(np.abs(_covariance(whitened, "whitened", lambda w: w - mean, n) - np.eye(found)).max())

    # Two hashes stand for a vector, which is long. A vector with very many copies is one row here, and Spark splits its rows.
    key = [F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b")]
    numbered = F.zip_with(
        "whitened", F.array(*map(F.lit, explained)), lambda w, share: F.struct(w.alias("whitened"), share.alias("explained"))
    )
    joined = rows.select(col(id), *key).join(whitened.select(*key, "deviation", "whitened"), ["a", "b"])
    each = joined.select(col(id), "deviation", F.posexplode(numbered).alias("component", "at"))
    return each.select(
        col(id), (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "at.*",
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened coordinates of every usable vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return whiten(vectors.select("vec_id", quantise(F.col("embedding")).alias("x")))
