"""Find documents whose word shingles mostly agree (Jaccard similarity).

Shingles are ordered from rare to frequent. Two sets can only reach the wanted
similarity if they share one of their first few shingles, so only those are
joined. Sizes, places and a short sketch of each set rule out more pairs before
whole sets are compared, once per pair.

Only classes of linked documents are asked for. So equal sets are joined as
one, each set is first compared with a few partners, and the remaining pairs are
compared only if their documents are not in one class by then. A group of
thousands of near copies costs a few comparisons per document, and no link
between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.components import connected_components
from presswork.llm.frames import col, fresh
from presswork.llm.word_arrays import byte_table, find_words, hash_words, mix, slices
from presswork.session import new_run_dir

WORDS = byte_table()

#: Frequencies are counted in this many buckets: enough to tell shingles apart that a thousandth of all texts share.
FREQUENCY_BITS = 20

#: A set's sketch has this many numbers of 64 bits. Each bit tells whether an odd number of shingles falls on it.
SKETCH = 8

#: How often every entry of a shingle is compared with a single other one before all remaining pairs are.
STAR_ROUNDS = 2


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles; all words as one if there are fewer."""
    hashes, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for words in find_words(texts, WORDS):
        hashes.append(hash_words(words))
        rows.append(words.rows)
    word, row = np.concatenate(hashes), np.concatenate(rows)
    step = np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(max(0, len(word) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled * step + word[k : k + len(rolled)])
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for k in range(a, b):
                whole = mix(whole * step + word[k : k + 1])
            yield whole
        else:
            yield np.empty(0, np.uint64)


def _digest(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set."""
    return int(np.bitwise_xor.reduce(mix(shingles + np.uint64(len(shingles)))).view(np.int64))


def count_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur over all documents, by bucket of their hash. The table's size is fixed."""
    size, part = 1 << FREQUENCY_BITS, 1 << 12

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for batch in slices(batches, "text"):
            found = np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column("text"), width)])
            np.add.at(total, (found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), 1)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size // part), pa.int32()), pa.array([x.tobytes() for x in total.reshape(-1, part)], pa.binary())],
                names=["part", "counts"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for no, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[no] = sums.get(no, np.zeros(part, np.int64)) + np.frombuffer(counts, np.uint32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "counts"]
        )

    schema = "part int, counts binary"
    table = np.zeros((size // part, part), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        table[row.part] = np.frombuffer(row.counts, np.int64)
    return table.reshape(-1)


def _least_overlap(size: Column | np.ndarray, percent: int):
    """The fewest common shingles with which a set of ``size`` can reach the similarity: ceil(percent / 100 * size)."""
    return (size * percent + 99) // 100 if isinstance(size, (int, np.ndarray)) else F.ceil(size * percent / 100)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits of which two sets differ in at most as many as there are shingles in only one of the sets."""
    odd = np.bincount((shingles >> np.uint64(8)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def read_prefixes(docs: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document its set's size and digest, the rarest shingles that decide on candidates, and its sketch."""
    parts = [f"s{k}" for k in range(SKETCH)]
    schema = f"doc_id long, n_shingles long, digest long, prefix array<long>, sketch struct<{', '.join(f'{p}: long' for p in parts)}>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, prefixes, sketches = [], [], [], []
            for found in shingle_sets(batch.column("text"), width):
                sizes.append(len(found))
                digests.append(_digest(found) if len(found) else None)
                order = np.lexsort((found, frequencies[(found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]))
                first = found[order[: len(found) - _least_overlap(len(found), percent) + 1]] if len(found) else found
                prefixes.append(first.view(np.int64))
                sketches.append(_sketch(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in zip(*sketches)], parts),
                ],
                names=["doc_id", "n_shingles", "digest", "prefix", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def read_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Whole sets (``digest``, ``shingles``) of the wanted digests, once each.

    A bitmap of fixed size tells most other sets apart before they are moved.
    """
    bits = 1 << 23
    marks = wanted.select(F.pmod("digest", F.lit(bits)).alias("at")).distinct()
    bitmap = np.zeros(bits, bool)
    bitmap[marks.toArrow().column("at").to_numpy()] = True
    bitmap = np.packbits(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            digests, sets = [], []
            for found in shingle_sets(batch.column("text"), width):
                if len(found):
                    digest = _digest(found)
                    at = digest % bits
                    if bitmap[at >> 3] >> (7 - (at & 7)) & 1:
                        digests.append(digest)
                        sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(sets, pa.binary())], names=["digest", "shingles"])

    return (
        docs.select("text").mapInArrow(run, "digest long, shingles binary").groupBy("digest").agg(F.any_value("shingles").alias("shingles"))
        .join(wanted, "digest", "left_semi")
    )


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("digest").alias("b"), F.col("shingles").alias("of_b")), "b")
        .join(sets.select(F.col("digest").alias("a"), F.col("shingles").alias("of_a")), "a")
        .select("a", "b", "of_a", "of_b")
        .mapInArrow(run, "a long, b long")
    )


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two entries of one shingle can belong to similar sets, by the sets' sizes and the shingle's places."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    need = F.ceil((n + m) * percent / (100 + percent))
    return (F.least(n, m) >= _least_overlap(F.greatest(n, m), percent)) & (
        F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place")) >= need
    )


def _alike_in_sketch(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sketches differ in more bits than similar sets can."""
    side = lambda name: nodes.select(F.col("digest").alias(name), F.struct("n", "sketch").alias(f"of_{name}"))
    apart = sum((F.bit_count(F.col(f"of_a.sketch.s{k}").bitwiseXOR(F.col(f"of_b.sketch.s{k}"))) for k in range(SKETCH)), F.lit(0))
    both = F.col("of_a.n") + F.col("of_b.n")
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(apart <= both - 2 * F.ceil(both * percent / (100 + percent))).select("a", "b")


def _star_pairs(placed: DataFrame, step: int, percent: int) -> DataFrame:
    """Pair every entry with one entry of the same shingle that is in another class, picked anew in each step."""
    entry = F.struct("digest", "n", "place", "component")
    centre = placed.groupBy("shingle").agg(F.min_by(entry, F.xxhash64("digest", F.lit(step))).alias("y"))
    return _as_pairs(placed.select("shingle", entry.alias("x")).join(centre, "shingle").filter("x.component <> y.component"), percent)


def _open_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of entries of one shingle that are still in different classes.

    Classes are paired first, so entries of one class never meet, and only if
    their ranges of sizes and the room behind their first places allow a link.
    """
    groups = placed.groupBy("shingle", "component").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("place")).alias("room")
    )
    g, h = groups.alias("g"), groups.alias("h")
    reach = lambda x, y: F.col(f"{x}.most") >= _least_overlap(F.col(f"{y}.least"), percent)
    need = F.ceil((F.col("g.least") + F.col("h.least")) * percent / (100 + percent))
    can_link = reach("g", "h") & reach("h", "g") & (F.least("g.room", "h.room") >= need)
    apart = g.join(
        h, (F.col("g.shingle") == F.col("h.shingle")) & (F.col("g.component") < F.col("h.component")) & can_link
    ).select("g.shingle", F.col("g.component").alias("of_x"), F.col("h.component").alias("of_y"))
    entry = lambda name: placed.select("shingle", F.col("component").alias(f"of_{name}"), F.struct("digest", "n", "place").alias(name))
    return _as_pairs(apart.join(entry("x"), ["shingle", "of_x"]).join(entry("y"), ["shingle", "of_y"]), percent)


def _as_pairs(met: DataFrame, percent: int) -> DataFrame:
    pair = F.least("x.digest", "y.digest").alias("a"), F.greatest("x.digest", "y.digest").alias("b")
    return met.filter(_possible("x", "y", percent)).select(*pair).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Put documents whose shingle sets have a Jaccard similarity of at least ``percent`` in one class.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest ``doc_id`` that links lead to. ``docs`` has ``doc_id`` (long) and
    ``text``. Texts without words are linked with nothing; those with fewer than
    ``width`` words have one shingle. Repeated rows stay. A row without an id
    takes part, and its class is named by the ids in it.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "shingle-join")
    read_prefixes(docs, count_frequencies(docs, width), width, percent).write.parquet(f"{run}/prefixes")
    found = spark.read.parquet(f"{run}/prefixes")
    nodes = found.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.any_value("n_shingles").alias("n"), F.any_value("prefix").alias("prefix"), F.any_value("sketch").alias("sketch")
    )
    entries = nodes.select("digest", "n", F.posexplode("prefix").alias("place", "shingle"))
    shared = entries.groupBy("shingle").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).filter("x < y").select("shingle")
    entries.join(shared, "shingle").write.parquet(f"{run}/shared")
    shared = spark.read.parquet(f"{run}/shared")

    classes = spark.createDataFrame([], "node long, component long")
    for step in range(STAR_ROUNDS + 1):
        placed = shared.join(classes.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
            "component", F.coalesce("component", "digest")
        )
        pairs = _star_pairs(placed, step, percent) if step < STAR_ROUNDS else _open_pairs(placed, percent)
        _alike_in_sketch(pairs, nodes, percent).write.parquet(f"{run}/pairs/step={step}")
        pairs = spark.read.parquet(f"{run}/pairs/step={step}")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
        read_sets(docs, wanted, width).write.parquet(f"{run}/sets/step={step}")
        verify(pairs, spark.read.parquet(f"{run}/sets/step={step}"), percent).write.parquet(f"{run}/links/step={step}")
        classes = connected_components(spark.read.parquet(f"{run}/links").select("a", "b"))
    members = found.join(classes.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "component", F.coalesce("component", "digest")
    )
    names = members.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row of each class of similar documents, and every row without words.

    The row with the smallest id stays; rows without an id come last. Classes are
    told by text, so ids may be missing, repeated or shared by different texts.
    """
    key = fresh("_row", docs)
    digest = F.xxhash64("text")
    row = F.xxhash64(F.col("doc_id").isNull(), F.col("doc_id"), digest)
    classes = similar_documents(docs.select(digest.alias("doc_id"), "text"), **options).filter("n_shingles > 0")
    classes = classes.select(F.col("doc_id").alias("digest"), F.col("component_id").alias("component")).distinct()
    rows = docs.groupBy(row.alias("row"), digest.alias("digest"), "doc_id").agg(F.count("*").alias("n")).join(classes, "digest")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    judged = rows.join(first, "component").select(F.col("row").alias(key), (F.col("row") == F.col("first.row")).alias("stays"), "n")
    keyed = docs.withColumn(key, row)
    once = keyed.join(judged.filter("NOT stays OR n > 1").select(key), key, "left_anti")
    repeated = keyed.join(judged.filter("stays AND n > 1").select(key), key, "left_semi").dropDuplicates([key])
    return once.select(*map(col, docs.columns)).union(repeated.select(*map(col, docs.columns)))


def shingle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of ``documents`` whose four-word shingles agree to 85 percent."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
