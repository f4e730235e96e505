"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.tables import stored


def _smaller_ends(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, and the node, to its least neighbour."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.filter("a != b").distinct()


def _least_first(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every node in ``links``.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self-links
    do not matter, and rows with a NULL end are left out. Two steps alternate
    until nothing changes: each turns a node's neighbourhood into links to its
    least member, so a chain of n nodes needs about log n turns. Only minima
    are gathered per node, never its list of neighbours. Every turn is written
    to the shared folder.
    """
    now = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a != b")
        .distinct(),
        "links",
    )
    state = None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state or not digest[0]:
            break
        state = digest
        now = stored(_least_first(_smaller_ends(now)), "links")
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
