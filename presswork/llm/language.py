"""Identify the languages of documents as mixtures.

A language's model is the frequency of four-byte n-grams in its labelled texts.
Every word of a document gets its likelihood in each language, and expectation
maximisation finds the proportions of languages that explain the words best.
A document may hold more than one language: sets of growing size are fitted,
and the one with the highest likelihood less a penalty per language is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.llm.frames import col, fresh
from presswork.llm.word_arrays import Words, byte_table, find_words, slices

#: N-grams are counted in this many buckets, whatever the size of the corpus.
BUCKET_BITS = 16

#: Only letters count: every other ASCII character separates words.
LETTERS = byte_table(tuple(b for b in range(1, 128) if not chr(b).isalpha()))

UNKNOWN = "und"

LANGUAGE = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("explained", T.DoubleType()),
])


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram that starts one byte before a byte of a word, and where each word's n-grams start."""
    padded = np.concatenate((np.zeros(1, np.uint8), words.data, np.zeros(2, np.uint8))).astype(np.uint32)
    key = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    bucket = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return bucket[words.data != 0], np.cumsum(words.ends - words.starts) - (words.ends - words.starts)


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """N-gram counts per language over all given documents: ``lang``, ``bucket``, ``n``. NULL languages are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            langs = batch.column("lang").to_pylist()
            for name in set(langs):
                total = counts.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                own = batch.column("text").filter(pc.equal(batch.column("lang"), name))
                for words in find_words(pc.utf8_lower(own), LETTERS):
                    total += np.bincount(_grams(words)[0], minlength=len(total))
        for name, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    rows = docs.select(col(text).alias("text"), col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    return rows.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and, per bucket and language, the log-probability of an n-gram.

    The table has ``2 ** BUCKET_BITS`` rows and a column per language, so its
    size does not depend on the number of documents.
    """
    counts = count_grams(docs).toArrow()
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((1 << BUCKET_BITS, len(names)), 0.1)
    column = np.searchsorted(np.array(names, dtype=object), counts.column("lang").to_numpy(zero_copy_only=False)) if names else []
    np.add.at(table, (counts.column("bucket").to_numpy(), column), counts.column("n").to_numpy())
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def fit_mixtures(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages and log-likelihood for each document.

    ``likelihood`` has a row per word and a column per language, ``first`` the
    row at which each document starts; every document has a word.
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    doc = np.repeat(np.arange(len(first)), sizes)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likelihood * share[doc]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first) / sizes[:, None]
    return share, np.add.reduceat(np.log((likelihood * share[doc]).sum(axis=1)), first)


def choose_languages(word_logs: np.ndarray, first: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Proportions under the chosen set of languages, 0 for the others, and proportions when all are allowed.

    A document's set takes in its next language for as long as that raises the
    likelihood by more than the penalty.
    """
    likelihood = np.maximum(np.exp(word_logs - word_logs.max(axis=1, keepdims=True)), 1e-30)
    words = np.diff(np.append(first, len(likelihood)))
    free, _ = fit_mixtures(likelihood, first, np.ones((len(first), word_logs.shape[1])), 12)
    order = np.argsort(np.argsort(-free, axis=1, kind="stable"), axis=1)
    best, best_score = free.copy(), np.full(len(first), -np.inf)
    growing = np.arange(len(first))
    for size in range(1, word_logs.shape[1] + 1):
        counts = words[growing]
        share, log = fit_mixtures(likelihood, np.cumsum(counts) - counts, (order[growing] < size).astype(float), 1 if size == 1 else 8)
        score = log - penalty * size * np.log(counts + 1)
        better = score > best_score[growing]
        best[growing[better]], best_score[growing[better]] = share[better], score[better]
        if not better.any():
            break
        likelihood, growing = likelihood[np.repeat(better, counts)], growing[better]
    return best, free


def identify_languages(
    docs: DataFrame, names: list[str], table: np.ndarray, text: str = "text", out: str = "language", penalty: float = 2.0
) -> tuple[DataFrame, str]:
    """Add a struct column with ``lang_pred``, ``score``, ``languages`` and ``explained``; return the frame and the column's name.

    ``languages`` is the chosen set, largest share first, ``lang_pred`` its first
    and ``score`` that language's share of the words when all languages compete.
    ``explained`` is the share of the whole set. Texts that are NULL or hold no letter
    are ``und`` with shares of 0 and an empty set, and so is every text if no
    language was learned. All rows and columns stay.
    """
    out, letters = fresh(out, docs), fresh("_letters", docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = [(UNKNOWN, 0.0, [], 0.0)] * batch.num_rows
            logs, rows = [np.empty((0, len(names)), np.float32)], [np.empty(0, np.int64)]
            if names:
                for words in find_words(pc.utf8_lower(batch.column(text)), LETTERS):
                    bucket, first = _grams(words)
                    if len(first):
                        logs.append(np.add.reduceat(table[bucket], first))
                        rows.append(words.rows)
            word_rows = np.concatenate(rows)
            if len(word_rows):
                docs_with_words, first = np.unique(word_rows, return_index=True)
                best, free = choose_languages(np.concatenate(logs), first, penalty)
                lettered = batch.column(letters).to_pylist()
                for row, share, loose in zip(docs_with_words.tolist(), best, free):
                    if not lettered[row]:
                        continue
                    order = [k for k in np.argsort(-share, kind="stable") if share[k] > 0]
                    shares = (float(min(1.0, x)) for x in (loose[order[0]], loose[order].sum()))
                    found[row] = (names[order[0]], next(shares), [names[k] for k in order], next(shares))
            column = pa.StructArray.from_arrays(
                [
                    pa.array([x[0] for x in found], pa.string()),
                    pa.array([x[1] for x in found], pa.float64()),
                    pa.array([x[2] for x in found], pa.list_(pa.string())),
                    pa.array([x[3] for x in found], pa.float64()),
                ],
                names=LANGUAGE.names,
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out])

    marked = docs.withColumn(letters, F.coalesce(col(text).rlike(r"\p{L}"), F.lit(False)))
    return marked.mapInArrow(run, T.StructType([*marked.schema, T.StructField(out, LANGUAGE)])).drop(letters), out


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, least_share: float = 0.3) -> DataFrame:
    """Documents in known languages, however many: rejects those without letters and those that the chosen ones explain badly."""
    names, table = fit_languages(docs.filter(~held_out()))
    told, language = identify_languages(docs, names, table)
    known = (F.col(f"{language}.lang_pred") != UNKNOWN) & (F.col(f"{language}.explained") >= least_share)
    return told.filter(known).drop(language)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from three quarters of ``documents`` and predict that of every text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, table = fit_languages(docs.filter(~held_out()))
    told, language = identify_languages(docs.select("doc_id", "text"), names, table)
    return told.select(
        "doc_id", held_out().alias("held_out"), F.col(f"{language}.lang_pred").alias("lang_pred"), F.col(f"{language}.score").alias("score"),
        F.col(f"{language}.languages").alias("languages"),
    )
