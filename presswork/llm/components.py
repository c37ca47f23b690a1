"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links``.

    ``links`` has two columns of one type, ``a`` and ``b``; order, repeats and
    loops do not matter. Each round hooks every node's larger neighbours, then
    its smaller ones, to the smallest node it knows, so trees shrink quickly.
    Nodes with very many links are aggregated before they are moved. Rounds are
    kept in the checkpoint folder.
    """
    work_dir(links.sparkSession)
    edges = (
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a AND b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
            .select("e.a", F.col("e.m").alias("b"))
            .filter("a <> b")
            .distinct()
            .checkpoint()
        )
    root = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return root.union(root.select("component", "component").distinct())
