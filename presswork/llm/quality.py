"""Quality rules whose thresholds adapt to each language and source.

Every document is measured once. Per language and source, mergeable quantile
sketches (KLL) summarise how each measure is spread, and a document is rejected
when it lies far outside its own group. A group with few documents borrows the
merged sketches of its language, or of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.frames import WORD, col, fresh
from presswork.session import work_dir

#: Ratios that are judged, each with the smallest spread it is taken to have: a
#: measure that is 0 almost everywhere must not make every other value an outlier.
RATIOS = {
    "symbols_per_word": 0.05,
    "chars_per_word": 1.0,
    "dup_lines_per_word": 0.01,
    "repeat_word_share": 0.12,
}


def _repeated_words(windows: Column, ordered: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice.

    ``ordered`` has each window's hash and place, sorted; equal windows are neighbours.
    """
    same = lambda x, y: F.coalesce(x.getField("h") == y.getField("h"), F.lit(False))
    places = F.array_sort(
        F.transform(
            F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1))),
            lambda x: x.getField("i"),
        )
    )
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct(
            (acc.getField("n") + F.least(F.lit(3), i - acc.getField("last"))).alias("n"), i.alias("last")
        ),
        lambda acc: acc.getField("n"),
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by counts over the whole text; a NULL text has no words.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in three-word windows that occur
    twice or more, the first occurrence included.
    """
    content, words, windows, ordered = (fresh(n, docs) for n in ("_content", "_words", "_windows", "_ordered"))
    w = col(words)
    lines = F.filter(F.split(col(content), "\n"), lambda line: line.rlike(WORD))
    kept = [col(c) for c in docs.columns if c != text]
    hashes = F.transform(w, lambda x: F.xxhash64(x))
    three = F.when(
        F.size(w) >= 3,
        F.zip_with(
            F.zip_with(F.slice(w, 1, F.size(w) - 2), F.slice(w, 2, F.size(w) - 2), lambda a, b: F.xxhash64(a, b)),
            F.slice(w, 3, F.size(w) - 2),
            lambda ab, c: F.xxhash64(ab, c),
        ),
    ).otherwise(F.array().cast("array<long>"))
    return (
        docs.select(*kept, F.coalesce(col(text), F.lit("")).alias(content))
        .withColumn(words, F.regexp_extract_all(col(content), F.lit(WORD), F.lit(0)))
        .withColumns({
            windows: three,
            "n_words": F.size(w).cast("long"),
            "word_chars": F.char_length(F.array_join(w, "")).cast("long"),
            "n_symbols": F.regexp_count(col(content), F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        })
        .drop(content, words)
        .withColumn(
            ordered,
            F.when(
                F.size(F.array_distinct(col(windows))) < F.size(col(windows)),
                F.array_sort(F.transform(col(windows), lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn("n_repeat_words", F.coalesce(_repeated_words(col(windows), col(ordered)), F.lit(0)).cast("long"))
        .drop(windows, ordered)
    )


def thresholds(measured: DataFrame, reach: float, least_docs: int) -> DataFrame:
    """Upper limits per ``lang`` and ``source``: third quartile plus ``reach`` times the spread above the median.

    Sketches of a group are merged into those of its language and of the corpus;
    the smallest of the three with ``least_docs`` documents sets the limits, or
    else the corpus.
    """
    by_group = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)
    ).checkpoint()
    merged = lambda keys: by_group.groupBy(*keys).agg(
        F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)
    )
    # A single row. Without the hint, Spark may plan a task for every pair of partitions.
    corpus = merged([])
    pick = lambda r: (
        F.when(F.col("g.n") >= least_docs, F.col(f"g.{r}")).when(F.col("l.n") >= least_docs, F.col(f"l.{r}")).otherwise(F.col(f"a.{r}"))
    )
    limit = lambda r: (
        F.kll_sketch_get_quantile_double(r, F.lit(0.75))
        + reach
        * F.greatest(
            F.kll_sketch_get_quantile_double(r, F.lit(0.75)) - F.kll_sketch_get_quantile_double(r, F.lit(0.5)), F.lit(RATIOS[r])
        )
    )
    return (
        by_group.alias("g")
        .join(merged(["lang"]).alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
        .crossJoin(F.broadcast(corpus).alias("a"))
        .select(F.col("g.lang").alias("lang"), F.col("g.source").alias("source"), *(pick(r).alias(r) for r in RATIOS))
        .select("lang", "source", *(limit(r).alias(r) for r in RATIOS))
    )


def judge_quality(
    docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5, reach: float = 4.0, least_docs: int = 100
) -> DataFrame:
    """Measure documents (``doc_id``, ``text``, ``lang``, ``source``) and decide which to keep.

    Adds the counts of ``measure``, ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeat_share`` of them in repeated windows) and
    ``kept``. Documents that fail the base rules do not shape the thresholds.
    A NULL language or source is a group of its own, repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    measured = (
        measure(docs.select("doc_id", "lang", "source", "text"))
        .withColumns({
            "base_failed": (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")),
            "symbols_per_word": F.col("n_symbols") / words,
            "chars_per_word": F.col("word_chars") / words,
            "dup_lines_per_word": F.col("n_dup_lines") / words,
            "repeat_word_share": F.col("n_repeat_words") / words,
        })
        .checkpoint()
    )
    limits = thresholds(measured.filter("NOT base_failed"), reach, least_docs)
    told = limits.select(F.struct("*").alias("limits"))
    within = F.lit(True)
    for r in RATIOS:
        within = within & (F.col(r) <= F.col(f"limits.{r}"))
    return (
        measured.join(
            told,
            measured["lang"].eqNullSafe(F.col("limits.lang")) & measured["source"].eqNullSafe(F.col("limits.source")),
            "left",
        )
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
        .drop("limits", *RATIOS)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
