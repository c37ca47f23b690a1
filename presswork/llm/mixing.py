"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of
copies is its source's target over its source's size. Documents of a source are
laid out in a fixed order, their expected copies are summed up along it, one
random offset is added, and a document is emitted once per whole number that
its stretch of the running sum crosses. So a document gets the whole number
below or above its expectation, and a source's total stays near its target.

The running sum is built in two levels: documents are grouped into many small
blocks (by size class and hash), blocks are summed up per source, and only the
place inside a block needs a sort. A source that holds most rows is therefore
spread over all tasks. The order runs from short to long documents, which keeps
the words taken within about one document's length of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.frames import col, fresh, word_count
from presswork.session import work_dir

#: Expected copies are held as whole multiples of 2^-24, so running sums are exact.
UNIT_BITS = 24


def share_out(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target``: the words each source should give.

    ``sources`` has ``source`` and ``source_size``, one row per source. Sources
    in code point order (NULL last) weigh ``weights`` in turn and share the sum
    of all sizes. None gets more than ``max_repeats`` times its size; what is
    above that goes to the others by weight. The common level (words per unit of
    weight) is the largest one reached when sources are filled up in the order
    in which they meet their limit. The table has one row per source, so one
    task sorts it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")
    )
    limit = F.col("source_size") * max_repeats
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_fill", limit / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) - before) / open_weight)
        .withColumn("target", F.least(limit.cast("double"), F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_fill", "_level")
    )


def mix_sources(
    docs: DataFrame,
    size: str,
    tie: str,
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    blocks_per_class: int = 1024,
) -> tuple[DataFrame, str]:
    """Add a struct column with ``source_size``, ``target`` and ``copies``; return the frame and the column's name.

    ``size`` names a column with each document's words and ``tie`` one that
    tells documents apart (a hash of id and text): it places them in the order.
    Rows that agree in both are interchangeable. Every row is kept; those not
    taken have 0 copies, and none has more than ``max_repeats``. A NULL source
    is a source of its own, NULL sizes count as 0, and an empty table gives an
    empty result. The same rows and seed give the same copies again.
    """
    work_dir(docs.sparkSession)
    key, cls, block, pos, out = (fresh(n, docs) for n in ("_key", "_class", "_block", "_pos", "mix"))
    words = F.coalesce(col(size), F.lit(0)).cast("long")
    keyed = docs.withColumns({
        key: F.coalesce(F.concat(F.lit("="), col(source)), F.lit("")),
        cls: F.floor(F.log2(words + 1) * 4).cast("int"),
        block: F.pmod(col(tie), F.lit(blocks_per_class)).cast("int"),
    })
    blocks = (
        keyed.groupBy(col(key).alias("k"), col(cls).alias("c"), col(block).alias("b"))
        .agg(F.count("*").alias("n"), F.sum(words).alias("words"), F.first(col(source)).alias("source"))
        .checkpoint()
    )
    sources = share_out(
        blocks.groupBy("k").agg(F.sum("words").alias("source_size"), F.first("source").alias("source")), weights, max_repeats
    )
    step = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * 2**UNIT_BITS)).otherwise(0)
    placed = (
        blocks.select("k", "c", "b", "n")
        .withColumn(
            "before",
            F.coalesce(
                F.sum("n").over(Window.partitionBy("k").orderBy("c", "b").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .join(
            sources.select(
                "k",
                F.struct("source_size", "target").alias("told"),
                step.cast("long").alias("step"),
                F.pmod(F.xxhash64(F.lit(seed), "k"), F.lit(2**UNIT_BITS)).alias("offset"),
            ),
            "k",
        )
        .drop("n")
    )
    within = Window.partitionBy(col(key), col(cls), col(block)).orderBy(col(size), col(tie))
    told = fresh("_placed", docs)
    placed = placed.select(F.struct("*").alias(told))
    p = lambda name: F.col(f"{told}.{name}")
    running = p("offset") + (p("before") + col(pos)) * p("step")
    crossed = F.shiftright(running, UNIT_BITS) - F.shiftright(running - p("step"), UNIT_BITS)
    mixed = (
        keyed.withColumn(pos, F.row_number().over(within))
        .join(placed, (col(key) == p("k")) & (col(cls) == p("c")) & (col(block) == p("b")))
        .withColumn(
            out, F.struct(p("told.source_size").alias("source_size"), p("told.target").alias("target"), crossed.alias("copies"))
        )
    )
    return mixed.drop(key, cls, block, pos, told), out


def measured(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """Add the two columns that ``mix_sources`` asks for; return the frame and their names."""
    size, tie = fresh("size", docs), fresh("_tie", docs)
    return docs.withColumns({size: word_count(col("text")), tie: F.xxhash64("doc_id", "text")}), size, tie


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    frame, size, tie = measured(docs)
    mixed, mix = mix_sources(frame, size, tie, **options)
    copy = fresh("_copy", mixed)
    copies = F.col(f"{mix}.copies")
    return (
        mixed.filter(copies > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), copies.cast("int"))))
        .select(*map(col, docs.columns))
    )


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``, the words that the mix takes from it, beside its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    frame, size, tie = measured(docs)
    mixed, mix = mix_sources(frame.drop("text"), size, tie)
    return mixed.select(
        "doc_id",
        F.col(size).alias("size"),
        F.col(f"{mix}.source_size").alias("source_size"),
        F.col(f"{mix}.target").alias("target"),
        (F.col(f"{mix}.copies") * F.col(size)).alias("taken"),
        F.col(f"{mix}.copies").alias("copies"),
    )
