"""Find phrases whose words occur together more often than chance would have it.

Counting narrows down in three passes over the texts: first words, then pairs of
frequent words (as hashes), then the phrases that consist of frequent pairs. Only
phrases that can reach the least count are ever moved.

The counts are then read as sorted streams. In prefix order, the phrases that one
begins with stand right before it, and those that go on from it right after. One
pass that remembers the last few rows so finds the counts of all first parts and of
the extensions; a pass in suffix order finds those of all last parts. Nothing is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.frames import col
from presswork.llm.word_arrays import mix
from presswork.session import new_run_dir

#: Characters that end a piece of text, and those that separate words within one.
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

#: About this many bytes of text are counted at once.
BLOCK_BYTES = 2 << 20

#: A task adds up its counts until it holds this many phrases.
HELD_PHRASES = 1 << 18

#: Columns of scored phrases, and the Arrow types of the columns handled here.
SCORED = {"lang": "string", "phrase": "string", "a": "bigint", "l": "bigint", "r": "bigint", "n": "bigint", "score": "bigint"}
ARROW = {
    "string": pa.string(), "bigint": pa.int64(), "array<string>": pa.list_(pa.string()), "array<bigint>": pa.list_(pa.int64()),
}

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """The words of a stretch of texts: numbers into ``words`` and ``langs``, and whether the next word follows in the same piece."""

    words: pa.Array
    word: np.ndarray
    langs: pa.Array
    lang: np.ndarray
    goes_on: np.ndarray

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word and its language."""
        word, lang = (pd.util.hash_array(x.to_numpy(zero_copy_only=False), categorize=False) for x in (self.words, self.langs))
        return mix(word[self.word] + mix(lang)[self.lang])


def _table(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


def _running_count(marks: np.ndarray) -> np.ndarray:
    """How many marks are set before each place, and in all. No text is too long for 32 bits, which halve the memory."""
    count = np.zeros(len(marks) + 1, np.int32)
    np.cumsum(marks, out=count[1:], dtype=np.int32)
    return count


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The words of ``text``, A-Z in lower case, with their ``lang``. Stretches end where pieces do."""
    ends, blanks = _table(PIECE_ENDS), _table(BLANKS)
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string())
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy()
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = offsets[0]
        while at < offsets[-1]:
            end = min(at + BLOCK_BYTES, offsets[-1])
            stop = offsets[np.searchsorted(offsets, end)]
            while end < stop and not ends[data[end - 1]]:
                gap = np.flatnonzero(ends[data[end : min(end + 4096, stop)]])
                end = min(end + 4096, stop) if not len(gap) else end + gap[0] + 1
            part = data[at:end]
            breaks, inside = ends[part], ~(ends | blanks)[part]
            first = offsets[(offsets >= at) & (offsets < end)] - at
            breaks_before = _running_count(breaks)
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            begins[first] = inside[first]
            starts = np.flatnonzero(begins)
            if len(starts):
                letters = _running_count(inside)
                cuts = np.append(letters[starts], letters[-1]).astype(np.int64)
                buffers = [None, pa.py_buffer(cuts), pa.py_buffer(lower[part[inside]])]
                words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
                row = np.searchsorted(offsets, starts + at, side="right") - 1
                goes_on = np.zeros(len(starts), bool)
                goes_on[:-1] = (row[1:] == row[:-1]) & (breaks_before[starts[1:]] == breaks_before[starts[:-1]])
                yield Block(words.dictionary, words.indices.to_numpy(), langs.dictionary, codes[row], goes_on)
            at = end


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(len(bits) * 64)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _mark(keys: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits in which those of all ``key`` values are set. It is put together by Spark."""
    at = F.col("key").bitwiseAND(bits - 1)
    cells = keys.groupBy(F.shiftright(at, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))).alias("set")
    ).toPandas()
    out = np.zeros(bits // 64, np.uint64)
    out[cells["cell"]] = cells["set"].to_numpy(np.int64).view(np.uint64)
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        both = block.lang.astype(np.int64) * len(block.words) + block.word
        _, at, count = np.unique(both, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "lang": block.langs.take(pa.array(block.lang[at])),
            "phrase": block.words.take(pa.array(block.word[at])).cast(pa.string()),
            "key": block.keys()[at].view(np.int64),
            "count": count,
        })


def _added_up(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal phrases, so that a frequent one leaves a task about once."""

    def total(batches: list[pa.RecordBatch]) -> pa.Table:
        return pa.Table.from_batches(batches).group_by(["lang", "phrase"]).aggregate([("count", "sum")]).rename_columns(batches[0].schema.names)

    held, rows = [], 0
    for batch in counts:
        held.append(batch)
        rows += batch.num_rows
        if rows > HELD_PHRASES:
            held = total(held).to_batches()
            rows = sum(b.num_rows for b in held)
            if rows > HELD_PHRASES // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from total(held).to_batches()


def _pairs(block: Block, keys: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two frequent words follow each other, and a hash for each."""
    known = _is_set(frequent, keys)
    at = np.flatnonzero(block.goes_on & known & np.append(known[1:], False))
    return at, mix(keys[at] * _MULTIPLIER + keys[at + 1])


def count_phrases(docs: DataFrame, longest: int, least: int, filter_bits: int, run: str) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with a count of at least ``least``, and the number of all words, per language.

    ``docs`` has ``text`` and ``lang``, both filled.
    """
    spark = docs.sparkSession
    docs.mapInArrow(_count_words, "lang string, phrase string, key long, count long").groupBy("lang", "phrase", "key").agg(
        F.sum("count").alias("count")
    ).write.parquet(f"{run}/words")
    words = spark.read.parquet(f"{run}/words")
    frequent = words.where(F.col("count") >= least)
    known = spark.sparkContext.broadcast(_mark(frequent, filter_bits))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            keys, count = np.unique(_pairs(block, block.keys(), known.value)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "count": count})

    pairs = docs.mapInArrow(count_pairs, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    joined = spark.sparkContext.broadcast(_mark(pairs.where(F.col("count") >= least), filter_bits))

    def count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            at, keys = _pairs(block, block.keys(), known.value)
            follows = np.zeros(len(block.word), bool)
            follows[at[_is_set(joined.value, keys)]] = True
            at, code = np.flatnonzero(follows), block.lang.astype(np.int64) * len(block.words) + block.word
            for length in range(2, longest + 1):
                if not len(at):
                    break
                # Numbers of the phrases one word shorter, together with the next word, tell phrases apart exactly.
                _, first, number, count = np.unique(
                    code[at] * len(block.words) + block.word[at + length - 1], return_index=True, return_inverse=True, return_counts=True
                )
                place = at[first]
                parts = [block.words.take(pa.array(block.word[place + k])) for k in range(length)]
                yield pa.RecordBatch.from_pydict({
                    "lang": block.langs.take(pa.array(block.lang[place])),
                    "phrase": pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                    "count": count,
                })
                code = np.zeros(len(block.word), np.int64)
                code[at] = number
                at = at[follows[at + length - 1]]

    longer = docs.mapInArrow(lambda batches: _added_up(count_longer(batches)), "lang string, phrase string, count long").groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")
    ).where(F.col("count") >= least)
    counts = frequent.select("lang", "phrase", "count").union(longer)
    counts.select("lang", F.split("phrase", " ").alias("words"), "count").write.parquet(f"{run}/counts")
    return spark.read.parquet(f"{run}/counts"), words.groupBy("lang").agg(F.sum("count").alias("n"))


def with_parts(counts: DataFrame, words: Column, parts: str, extended: str) -> DataFrame:
    """Add to each phrase the counts of its first 1, 2, ... ``words``, and the largest of a phrase that is one word longer.

    Read in order of ``words``: with the phrases' own order that gives first
    parts, and with the reverse, last parts. All that begins with one word is in one task.
    """
    stream = counts.withColumn("order", words).repartitionByRange("lang", F.col("order")[0]).sortWithinPartitions("lang", "order")
    kinds = [*counts.dtypes, (parts, "array<bigint>"), (extended, "bigint")]
    schema = pa.schema([(c, ARROW[kind]) for c, kind in kinds])

    def begins(row: dict, other: dict) -> bool:
        return row["lang"] == other["lang"] and row["order"][: len(other["order"])] == other["order"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[dict] = []  # the last phrase and all that it begins with, shortest first
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                while open_ and not begins(row, open_[-1]):
                    done.append(open_.pop())
                row[parts], row[extended] = [x["count"] for x in open_], 0
                if open_:
                    open_[-1][extended] = max(open_[-1][extended], row["count"])
                open_.append(row)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        yield pa.RecordBatch.from_pylist(open_, schema=schema)

    return stream.mapInArrow(scan, ", ".join(f"{c} {kind}" for c, kind in kinds))


def _weakest_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each phrase at the cut where its parts are least bound to each other. Python's numbers have no upper end."""
    schema = pa.schema([(c, ARROW[kind]) for c, kind in SCORED.items()])
    for batch in batches:
        scored = []
        for row in batch.to_pylist():
            a, n, cuts = row["count"], row["n"], zip(row["first_parts"], reversed(row["last_parts"]))
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append(dict(zip(SCORED, (row["lang"], " ".join(row["words"]), a, l, r, n, score))))
        yield pa.RecordBatch.from_pylist(scored, schema=schema)


def find_collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, absorbed: int = 100, filter_bits: int = 1 << 24,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language by how much more often they occur than their parts suggest.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and those into words
    at spaces and tabs; A-Z count as a-z. Languages are kept apart, with a NULL one
    as ``und``. A phrase needs ``least`` occurrences. Its ``score`` is a thousand times its count ``a`` times all words
    ``n``, over the counts ``l`` and ``r`` of its two parts, at the cut where that is lowest
    (the first of equals). A phrase drops out if a longer one around it has at
    least ``absorbed`` percent of its count.

    NULL and empty texts, and an empty table, have no phrases; repeated rows
    count each time; other columns play no part. ``filter_bits``, a power of two,
    is the size of two bitmaps that every task gets: more bits save work when very many words and
    pairs are frequent, and never change the result. Equal scores are ordered by count, then phrase.
    """
    run = new_run_dir(docs.sparkSession, "collocations")
    filled = docs.select(F.coalesce(col(text), F.lit("")).alias("text"), F.coalesce(col(lang), F.lit("und")).alias("lang"))
    counts, totals = count_phrases(filled, longest, least, filter_bits, run)
    with_parts(counts, F.reverse("words"), "last_parts", "before").write.parquet(f"{run}/last")
    streams = with_parts(docs.sparkSession.read.parquet(f"{run}/last"), F.col("words"), "first_parts", "after")
    # Every phrase inside a longer one is at least as frequent, so one word more on either side decides.
    free = (F.size("words") > 1) & (100 * F.greatest("before", "after") < absorbed * F.col("count"))
    scored = streams.where(free).join(totals, "lang").mapInArrow(_weakest_cuts, ", ".join(f"{c} {kind}" for c, kind in SCORED.items()))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
