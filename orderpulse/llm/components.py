"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every linked node.

    ``links`` has two long columns; self-links and repeated links change
    nothing, and links with a null end are ignored.

    Every node joins its least neighbour and the links are redrawn between the
    joined nodes, until none is left. "Least" compares the nodes with some bits
    flipped, other ones each time, so that long chains of ascending numbers
    shrink by a share each time too. Each step is written to the shared folder.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    links = staged(links.filter("a <> b").distinct(), "links")
    labels = None
    turn = 0
    while not links.isEmpty():
        flipped = F.lit(0 if turn == 0 else 0x5DEECE66D * (2 * turn + 1) & 0x7FFF_FFFF_FFFF_FFFF)
        ends = links.select("a", "b").union(links.select("b", "a"))
        least = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(flipped)).alias("least"))
        joined = staged(least.select(
            F.col("a").alias("from"), F.least("least", F.col("a").bitwiseXOR(flipped)).bitwiseXOR(flipped).alias("to"),
        ), "joined")
        if labels is None:
            labels = joined.select(F.col("from").alias("node"), F.col("to").alias("label"))
        else:
            labels = staged(labels.join(joined, labels["label"] == joined["from"], "left").select(
                "node", F.coalesce("to", "label").alias("label")), "labels")
        left = joined.select(F.col("from").alias("a"), F.col("to").alias("a1"))
        right = joined.select(F.col("from").alias("b"), F.col("to").alias("b1"))
        redrawn = links.join(left, "a").select("a1", "b").join(right, "b").select(
            F.least("a1", "b1").alias("a"), F.greatest("a1", "b1").alias("b"))
        links = staged(redrawn.filter("a <> b").distinct(), "links")
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
