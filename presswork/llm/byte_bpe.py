"""Byte-level BPE encoding and decoding of whole texts.

A text up to ``chunk_chars`` long is encoded as it stands. A longer one is cut
into overlapping chunks that different tasks pre-tokenise at the same time. A
chunk may start inside a pre-token, but the split pattern only looks forward:
as soon as two neighbouring chunks have one boundary in common, all later ones
agree. The text is cut at the first boundary that both have in their overlap,
and the pieces between the cuts are encoded in parallel and joined again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.llm.frames import col, fresh, tokenizer_file

#: How the published vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Boundaries this close to a chunk's end may change with what follows (the longest contraction has 3 characters).
UNSURE_CHARS = 3

TOKENS = T.ArrayType(T.IntegerType(), False)


@lru_cache(maxsize=4)
def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding from the content of a rank file (a base64 token and its rank on each line)."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(hashlib.sha256(ranks).hexdigest(), pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _with_column(batch: pa.RecordBatch, values: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a task holds few texts and their tokens at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _encode(df: DataFrame, text: str, ranks: bytes, out: str) -> DataFrame:
    """Replace column ``text`` by its token ids, each row on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(ranks).encode_ordinary
        for batch in _slices(batches):
            at = batch.schema.get_field_index(text)
            ids = [encode(t or "") for t in batch.column(at).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.fromiter((i for one in ids for i in one), np.int32, offsets[-1])
            yield _with_column(batch.remove_column(at), pa.ListArray.from_arrays(offsets, flat), out)

    kept = [f for f in df.schema if f.name != text]
    return df.mapInArrow(run, T.StructType([*kept, T.StructField(out, TOKENS)]))


def boundaries(text: str, pattern: str = SPLIT_PATTERN) -> list[int]:
    """The ends of all pre-tokens of ``text``."""
    return [m.end() for m in regex.finditer(pattern, text)]


def _seams(chunks: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Add each chunk's boundaries in its first and last ``overlap`` characters, as places in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 64):
            heads, tails = [], []
            for no, part in zip(batch.column("no").to_pylist(), batch.column("part").to_pylist()):
                # A run of spaces splits by what follows it, so no cut comes right after one.
                ends = [e for e in boundaries(part) if e <= len(part) - UNSURE_CHARS and not part[e - 1].isspace()]
                heads.append([no * chunk_chars + e for e in ends if e <= overlap])
                tails.append([no * chunk_chars + e for e in ends if e > chunk_chars])
            yield _with_column(
                _with_column(batch, pa.array(heads, pa.list_(pa.int64())), "heads"), pa.array(tails, pa.list_(pa.int64())), "tails"
            )

    places = T.ArrayType(T.LongType())
    return chunks.mapInArrow(run, T.StructType([*chunks.schema, T.StructField("heads", places), T.StructField("tails", places)]))


def cut_texts(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Cut texts (``digest``, ``text``) into pieces that encode independently: ``digest``, ``start``, ``piece``.

    A text in which two neighbouring chunks have no boundary in common (an
    unbroken run longer than the overlap) stays in one piece.
    """
    count = F.ceil(F.char_length("text") / chunk_chars).cast("int")
    chunks = (
        texts.select(
            "digest",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), count - 1),
                    lambda i: F.substring("text", i * chunk_chars + 1, F.lit(chunk_chars + overlap)),
                )
            ).alias("no", "part"),
        )
        .groupBy("digest", "no")
        .agg(F.any_value("part").alias("part"))
    )
    in_text = Window.partitionBy("digest").orderBy("no")
    whole = Window.partitionBy("digest")
    cut = F.array_min(F.array_intersect("tails", F.lead("heads").over(in_text)))
    last = F.lead("no").over(in_text).isNull()
    seamed = (
        _seams(chunks, chunk_chars, overlap)
        .select("digest", "no", "part", cut.alias("cut"), last.alias("last"))
        .withColumn("sound", F.bool_and(F.col("last") | F.col("cut").isNotNull()).over(whole))
        .withColumn("start", F.coalesce(F.lag("cut").over(in_text), F.lit(0)))
    )
    local = F.col("start") - F.col("no") * chunk_chars
    length = F.coalesce(F.col("cut") - F.col("start"), F.lit(chunk_chars + overlap))
    pieces = seamed.filter("sound").select(
        "digest", "start", F.substring("part", (local + 1).cast("int"), length.cast("int")).alias("piece")
    )
    unbroken = (
        seamed.filter("NOT sound")
        .select("digest", "no", F.when(F.col("last"), F.col("part")).otherwise(F.substring("part", 1, chunk_chars)).alias("part"))
        .groupBy("digest")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("no", "part"))).getField("part"), "").alias("piece"))
        .select("digest", F.lit(0).cast("long").alias("start"), "piece")
    )
    return pieces.unionByName(unbroken)


def encode_texts(
    docs: DataFrame, ranks: bytes, text: str = "text", out: str = "token_ids", chunk_chars: int = 32768, overlap: int = 2048
) -> DataFrame:
    """Replace ``text`` by ``out``, the token ids of the whole text, without special tokens.

    The ids are those that encoding the text in one go gives. ``ranks`` is the
    content of a rank file. NULL and empty texts have no tokens; repeated rows
    stay, and other columns are passed through. Texts over ``chunk_chars``
    characters are encoded once each, whatever the number of rows that hold them.
    If another column is called ``out``, the new one gets an underscore in front.
    """
    if not 0 < overlap < chunk_chars:
        raise ValueError("overlap must be above 0 and below chunk_chars")
    out = fresh(out, docs.drop(text))
    is_long = F.coalesce(F.char_length(col(text)) > chunk_chars, F.lit(False))
    digest, length = fresh("_digest", docs), fresh("_long", docs)
    short = _encode(docs.filter(~is_long), text, ranks, out)
    long = docs.filter(is_long).withColumn(digest, F.sha2(col(text), 256))
    pieces = cut_texts(long.select(col(digest).alias("digest"), col(text).alias("text")), chunk_chars, overlap)
    encoded = (
        _encode(pieces, "piece", ranks, "ids")
        .groupBy("digest")
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("start", "ids"))).getField("ids")).alias(out))
        .withColumnRenamed("digest", length)
    )
    joined = long.drop(text).join(encoded, col(digest) == col(length)).drop(digest, length)
    return short.unionByName(joined)


def decode_tokens(df: DataFrame, ranks: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the token ids stand for; NULL ids give NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in _slices(batches):
            lists = batch.column(ids).to_pylist()
            yield _with_column(batch, pa.array([None if x is None else encoding.decode_bytes(x) for x in lists], pa.binary()), out)

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(out, T.BinaryType())]))


def encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``; per document, the number of tokens and digests of ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
