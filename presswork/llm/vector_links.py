"""Find embeddings that point almost the same way.

Vectors are scaled to length one, projected on random lines and cut into cells
(p-stable hashing for Euclidean distance). Vectors that fall into one cell on
every line of a table become candidates, and their exact cosine decides. Many
tables make it likely that a close pair meets in at least one: with the default
settings, 94 percent of the pairs at the threshold and over 99.9 percent of
those with a cosine of 0.95.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.components import connected_components
from presswork.llm.frames import col
from presswork.llm.word_arrays import mix
from presswork.session import new_run_dir

#: Crowded cells are compared in blocks of about this many vectors, by different tasks.
BLOCK_ROWS = 2048

#: Candidate pairs whose cosines are computed at once.
PAIRS_AT_ONCE = 1 << 17


def cell_keys(unit: np.ndarray, tables: int, lines: int, width: float, seed: int) -> np.ndarray:
    """One 64-bit cell key per vector and table."""
    dim = unit.shape[1]
    rng = np.random.default_rng([seed, dim])
    directions, shift = rng.standard_normal((dim, tables * lines)), rng.uniform(0, width, tables * lines)
    cells = np.floor((unit @ directions + shift) / width).astype(np.int64).view(np.uint64).reshape(len(unit), tables, lines)
    keys = np.full((len(unit), tables), dim, np.uint64)
    for k in range(lines):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
    return keys.view(np.int64)


def _hash_vectors(vectors: DataFrame, **settings) -> DataFrame:
    """Add ``unit`` (the scaled vector's doubles as bytes) and ``keys`` to ``node``, ``weight`` and ``vector``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = [np.array(x, float) for x in part.column("vector").to_pylist()]
                rows = [x / np.abs(x).max() for x in rows]
                rows = [x / np.linalg.norm(x) for x in rows]
                keys: list = [None] * len(rows)
                for dim in {len(x) for x in rows}:
                    own = [i for i, x in enumerate(rows) if len(x) == dim]
                    for i, k in zip(own, cell_keys(np.array([rows[i] for i in own]), **settings)):
                        keys[i] = k
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("node"),
                        part.column("weight"),
                        pa.array([x.tobytes() for x in rows], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["node", "weight", "unit", "keys"],
                )

    return vectors.mapInArrow(run, "node long, weight long, unit binary, keys array<long>")


def _compare(cells: DataFrame, threshold: float) -> DataFrame:
    """Per vector and stretch of rows, how many linked vectors it has and the smallest node its links lead to.

    Rows come sorted by cell. A pair that meets in several tables counts in the first.
    """

    def pairs(group: np.ndarray, side: np.ndarray, lone: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        last = np.searchsorted(group, group, side="right")
        i, step = np.arange(len(group)), 1
        while len(i := i[i + step < last[i]]):
            use = i[lone[i] | (side[i] != side[i + step])]
            for at in range(0, len(use), PAIRS_AT_ONCE):
                yield use[at : at + PAIRS_AT_ONCE], use[at : at + PAIRS_AT_ONCE] + step
            step += 1

    def compare(batch: pa.Table) -> pa.RecordBatch:
        number = lambda name: batch.column(name).to_numpy()
        node, weight, table = number("node"), number("weight"), number("no")
        keys = np.array(batch.column("keys").to_pylist(), np.int64)
        raw = batch.column("unit").to_pylist()
        unit = np.zeros((len(raw), max(map(len, raw)) // 8))
        for row, x in zip(unit, raw):
            row[: len(x) // 8] = np.frombuffer(x)
        group = np.cumsum(np.concatenate(([0], _changes(batch))))
        count, root = np.zeros(len(node), np.int64), np.arange(len(node))
        linked = []
        for i, j in pairs(group, number("side"), number("x") == number("y")):
            close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
            i, j = i[close], j[close]
            linked.append((i, j))
            new = ~((keys[i] == keys[j]) & (np.arange(keys.shape[1]) < table[i][:, None])).any(axis=1)
            np.add.at(count, i[new], weight[j[new]])
            np.add.at(count, j[new], weight[i[new]])
        i, j = (np.concatenate([x[k] for x in linked]) if linked else np.empty(0, np.int64) for k in (0, 1))
        while len(i) and (root[i] != root[j]).any():
            least = np.minimum(root[i], root[j])
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        some = np.unique(np.concatenate((i, j)))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[some]), pa.array(count[some]), pa.array(node[root[some]])], names=["a", "n", "b"]
        )

    def _changes(batch: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, batch.num_rows - 1), np.int64)
        for name in ("no", "key", "x", "y"):
            values = batch.column(name).to_numpy()
            new |= values[1:] != values[:-1]
        return new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = pa.Table.from_batches([batch.slice(at, BLOCK_ROWS)])
                held = part if held is None else pa.concat_tables([held, part]).combine_chunks()
                ends = np.flatnonzero(_changes(held))
                if len(ends):  # the last cell may go on
                    yield compare(held.slice(0, ends[-1] + 1).combine_chunks())
                    held = held.slice(ends[-1] + 1)
        if held is not None and held.num_rows:
            yield compare(held.combine_chunks())

    return cells.mapInArrow(run, "a long, n long, b long")


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    tables: int = 40,
    lines: int = 12,
    width: float = 1.8,
    seed: int = 11,
    id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is its own). Vectors that are NULL, zero or hold NULL
    or non-finite numbers are linked with nothing. Equal vectors are compared as
    one and counted each; vectors of different length are never linked.
    """
    run = new_run_dir(vectors.sparkSession, "vector-links")
    rows = vectors.select(col(id).alias("vec_id"), col(embedding).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("vector")))
    distinct = rows.filter("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("weight"), F.any_value("vector").alias("vector"))
    _hash_vectors(distinct, tables=tables, lines=lines, width=width, seed=seed).write.parquet(f"{run}/hashed")
    hashed = vectors.sparkSession.read.parquet(f"{run}/hashed")

    entries = hashed.select("node", F.posexplode("keys").alias("no", "key"))
    crowded = entries.groupBy("no", "key").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    side = F.pmod("node", blocks).cast("int")
    cells = (
        entries.join(crowded, ["no", "key"])
        .select("no", "key", "node", side.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("no", "key", "node", "side", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"))
        .join(hashed, "node")
        .repartition("no", "key", "x", "y")
        .sortWithinPartitions("no", "key", "x", "y")
    )
    _compare(cells, threshold).write.parquet(f"{run}/links")
    links = vectors.sparkSession.read.parquet(f"{run}/links")

    weights = hashed.select("node", F.col("weight") - 1)
    counts = weights.union(links.select("a", "n")).toDF("node", "n").groupBy("node").agg(F.sum("n").alias("n_links"))
    classes = connected_components(links.select("a", "b"))
    placed = rows.drop("vector").join(counts, "node", "left").join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    names = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-equal vectors among all ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
