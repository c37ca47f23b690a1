"""Prepare ``documents`` for training: a list of stages, each of which works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.byte_bpe import decode_tokens, encode_texts
from presswork.llm.frames import tokenizer_file
from presswork.llm.language import keep_identified
from presswork.llm.line_dedup import drop_repeats
from presswork.llm.mixing import take_mix
from presswork.llm.shingle_join import keep_one_of_each
from presswork.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return drop_repeats(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group in which five-word shingles agree to 80 percent."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the target weights of the sources ask for."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as token ids, with a digest of the text that the ids give back.

    NULL and empty texts have no ids and the digest of an empty text; repeated documents stay.
    The ids are written before they are decoded, so that no task needs Python processes for both at once.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    out = new_run_dir(spark, "token-ids")
    encode_texts(docs, ranks).write.parquet(out)
    return decode_tokens(spark.read.parquet(out), ranks).withColumn("decoded", F.sha2("decoded", 256))


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared work folder and read again."""
    out = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for no, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{no}")
        docs = spark.read.parquet(f"{out}/{no}")
    return docs
