"""Count tokens with a cache of counts that are already known.

A count depends only on the text and the tokenizer, so it is stored under a
digest of each. A run joins its texts' digests to the stored counts, encodes
every text that is missing once, appends the new counts, and joins again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.frames import col, fresh, tokenizer_file
from presswork.session import new_run_dir

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"

#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class PieceCounter:
    """Token counts of a SentencePiece model, remembered by word.

    When no piece of the vocabulary goes on past a space, merges in one word
    cannot reach the next, and a text has as many tokens as its words have.
    Models for which that does not hold, or that rewrite their input, encode
    whole texts.
    """

    unit = re.compile(" *[^ ]+| +$")

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(len(self.model)))
        plain = "  a  １ﬁ é \t"
        self.by_word = (
            not any("▁" in p.lstrip("▁") for p in pieces)
            and self.model.normalize(plain) == "▁" + plain.replace(" ", "▁")
        )
        self.known: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        """The words with all but one of the spaces before them; the model puts that one back."""
        text = text.replace("▁", " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [u[1:] for u in self.unit.findall(" " + text)]
        return text.split(" ")

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return [len(x) for x in self.model.encode(texts, num_threads=1)]
        split = [self.words(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := list({w for words in split for w in words} - self.known.keys()):
            self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
            self.known[""] = 1  # a lone space at the end of a text
        return [sum(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def load_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, none if nothing has been written to ``path`` yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_texts(texts: DataFrame, model: bytes, tokenizer: str) -> DataFrame:
    """Counts, in the cache's form, of distinct texts given as ``digest`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts = counter.count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tokenizer] * len(counts), pa.string()), part.column("digest"), pa.array(counts, pa.int64())],
                    names=["tokenizer", "digest", "n_tokens"],
                )

    return texts.mapInArrow(run, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, model: bytes, cache_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Replace ``text`` by ``out``, the number of tokens of the whole text, without begin or end tokens.

    ``model`` is the content of a SentencePiece file and ``cache_path`` a folder
    of stored counts that grows with every run. Content is compared as it
    stands, except that a NULL text counts as an empty one: any other
    normalisation could change a count. Repeated rows stay, and other columns
    are passed through; if one is called ``out``, the new one gets an underscore
    in front. Two runs that store the same count do no harm.
    """
    out = fresh(out, docs.drop(text))
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(model).hexdigest()
    digest = fresh("_digest", docs)
    content = F.coalesce(col(text), F.lit(""))
    keyed = docs.withColumn(digest, F.sha2(content, 256))
    known = read_cache(spark, cache_path).filter(F.col("tokenizer") == tokenizer)
    texts = keyed.select(col(digest).alias("digest"), content.alias("text"))
    if not known.isEmpty():  # then most texts need not be moved
        missing = texts.select("digest").distinct().join(known, "digest", "left_anti")
        texts = texts.join(missing, "digest", "left_semi")
    distinct = texts.groupBy("digest").agg(F.any_value("text").alias("text"))
    count_texts(distinct, model, tokenizer).write.mode("append").parquet(cache_path)
    stored, found = fresh("_stored", docs), fresh("_found", docs)
    counts = (
        read_cache(spark, cache_path)
        .filter(F.col("tokenizer") == tokenizer)
        .groupBy(F.col("digest").alias(stored))
        .agg(F.max("n_tokens").alias(found))
    )
    kept = [col(c) for c in docs.columns if c != text]
    return keyed.join(counts, col(digest) == col(stored)).select(*kept, col(found).alias(out))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None, cache_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Size and token count of every text of ``documents``, and whether it exceeds ``limit`` tokens.

    Without a ``cache_path`` the counts are stored in a new folder for this run.
    """
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = count_tokens(docs, model, cache_path or f"{new_run_dir(spark, 'token-counts')}/counts")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
