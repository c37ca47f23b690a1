"""Extract the main text of web pages by what changes from page to page of their site.

The pages of a host share one tree of elements (a site style tree). Menus, notices
and adverts show the same layout and words again and again, while an article's differ.
The entropy of each node's layouts and texts over the host's pages measures that, and
branches that matter much less than their page as a whole are cut out of every page.
The trees of all hosts are merged into one more, which knows what small sites have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.frames import col, fresh
from presswork.llm.html_blocks import digest, read_page
from presswork.session import new_run_dir

#: The name of the tree of all pages. No host is called that.
ALL = "*"

FEATURES = "host string, path array<long>, is_text boolean, feature long"


def host_of(url: str | Column) -> Column:
    """The host of a URL in lower case, without a leading ``www.``; empty if it has none."""
    host = F.regexp_extract(url, r"^\s*[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def _page_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The layout of each node of a page and the texts in it, once per page, with the path of nodes to it."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            found = {"host": [], "path": [], "is_text": [], "feature": []}
            for host, source in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                page = read_page(source, everything=True)
                features = {(path, False, digest(">".join(layout))) for path, layout in page.nodes if path}
                features |= {(path, True, digest(text)) for path, text in page.blocks if path}
                for path, is_text, feature in features:
                    for column, value in zip(found.values(), (host, path, is_text, feature)):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(found, schema=pa.schema([
                ("host", pa.string()), ("path", pa.list_(pa.int64())), ("is_text", pa.bool_()), ("feature", pa.int64()),
            ]))


def node_importance(pages: DataFrame, run: str) -> DataFrame:
    """``importance``, from 0 to 1, of each ``node`` in the merged tree of a ``host``, and how many ``pages`` have it.

    ``pages`` has ``host`` and ``html``. A layout or text that is on k of a node's m pages has an entropy of log k to
    the base m. A node matters as much as the more varied of its layouts and of all texts in it. The tree of all pages
    has the host ``ALL``. Counts go to the folder ``run``, so that pages are read once.
    """
    features = pages.mapInArrow(_page_features, FEATURES).groupBy("host", "path", "is_text", "feature").agg(F.count("*").alias("k"))
    trees = features.withColumn("host", F.explode(F.array("host", F.lit(ALL))))
    seen = trees.groupBy("host", "path", "is_text", "feature").agg(F.sum("k").alias("k"))
    text, k = F.col("is_text"), F.col("k")
    nodes = seen.groupBy("host", "path").agg(
        F.sum(F.when(~text, k)).alias("pages"),
        F.sum(F.when(~text, k * F.ln(k))).alias("layout_sum"),
        F.count_if(text).alias("texts"),
        F.sum(F.when(text, F.ln(k))).alias("text_sum"),
    )
    nodes.write.parquet(f"{run}/counts")
    nodes = pages.sparkSession.read.parquet(f"{run}/counts")
    log_m = F.when(F.col("pages") > 1, F.ln("pages"))  # NULL on one page, where nothing can repeat
    own = nodes.select(
        "host", "path", "pages", "texts",
        F.coalesce(1 - F.col("layout_sum") / (F.col("pages") * log_m), F.lit(1.0)).alias("layout"),
        F.coalesce(F.col("texts") - F.col("text_sum") / log_m, F.col("texts"), F.lit(0)).alias("new_texts"),
    )
    inside = own.select("host", F.explode("path").alias("node"), "texts", "new_texts").groupBy("host", "node").agg(
        (F.sum("new_texts") / F.nullif(F.sum("texts"), F.lit(0))).alias("content")
    )
    return own.withColumn("node", F.element_at("path", -1)).join(inside, ["host", "node"]).select(
        "host", "node", "pages", (F.size("path") == 1).alias("is_root"), F.greatest("layout", F.coalesce("content", F.lit(0.0))).alias("importance")
    )


def extract_main_text(
    pages: DataFrame, least_pages: int = 8, share: float = 0.6, url: str = "url", html: str = "html", out: str = "text"
) -> DataFrame:
    """Replace ``html`` by ``out``, the article of each page: its blocks in page order with an empty line between them.

    A branch is left out if at least ``least_pages`` pages of its host, or of all hosts, have it and its importance is
    under ``share`` of that of the whole page. So are elements whose markup says that they are a menu, header, footer,
    sidebar, notice, advert, form, script, style or reader comment, for these may differ on every page. An ``article``
    or ``main`` element and single headings and paragraphs always stay. Pages without a host count as one site.

    Character references are decoded, and white space inside a block is one space. NULL and empty pages, and those
    without an article, have an empty text. Rows and their other columns stay as they are; if one is called
    ``out``, the new one gets an underscore in front.
    """
    spark = pages.sparkSession
    run = new_run_dir(spark, "main-text")
    out, host, low = fresh(out, pages.drop(html)), fresh("_host", pages), fresh("_low", pages)
    sources = pages.select(host_of(col(url)).alias("host"), F.coalesce(col(html), F.lit("")).alias("html"))
    node_importance(sources, run).write.parquet(f"{run}/nodes")
    nodes = spark.read.parquet(f"{run}/nodes")
    whole = nodes.where("is_root").groupBy("host").agg(F.max("importance").alias("whole"))
    repeated = nodes.join(whole, "host").where((F.col("pages") >= least_pages) & (F.col("importance") < share * F.col("whole")))
    sites, everywhere = nodes.where(F.col("host") != ALL), repeated.where(F.col("host") == ALL)
    minor = repeated.select("host", "node").union(sites.join(everywhere.select("node"), "node", "left_semi").select("host", "node"))
    minor.where(F.col("host") != ALL).groupBy(F.col("host").alias(host)).agg(F.collect_set("node").alias(low)).write.parquet(f"{run}/minor")

    @F.pandas_udf("string")
    def article(sources: pd.Series, minor: pd.Series) -> pd.Series:
        texts = []
        for source, nodes in zip(sources, minor):
            page = read_page(source or "", frozenset() if nodes is None else frozenset(nodes.tolist()))
            texts.append("\n\n".join(text for _, text in page.blocks))
        return pd.Series(texts, dtype=object)

    # One short row per site: Spark sends them to all tasks while they are few, and joins by host when they are not.
    known = pages.withColumn(host, host_of(col(url))).join(spark.read.parquet(f"{run}/minor"), host, "left")
    return known.select(*(col(c) for c in pages.columns if c != html), article(col(html), col(low)).alias(out))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page in ``pages``, with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
