"""Connected components of a graph given as links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.tables import checkpointed, stored


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Relinks each node's neighbours to the smallest node among itself and its neighbours.

    ``upward`` relinks the larger neighbours only, seen from every node; otherwise the smaller
    ones and the node itself, seen from the larger end of each link. Links are (``low``, ``high``).
    """
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upward:
        ends = ends.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    # Stored, so that Spark can split the links of a node with very many of them over several tasks.
    least = stored(least.withColumn("least", F.least("node", "least")), "least-neighbours")
    if not upward:
        # The smaller neighbours of a node, and the node itself, all hang on the smallest.
        ends = ends.unionByName(least.select("node", F.col("node").alias("other")))
    joined = ends.join(least, "node")
    joined = joined.where(F.col("other") > F.col("node")) if upward else joined
    return (joined.select(F.col("least").alias("low"), F.col("other").alias("high"))
            .where("low < high").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: the smallest node reachable from it.

    ``links`` has two columns of one orderable type, ``a`` and ``b``, in any direction and with
    repeats; links with a null end or from a node to itself say nothing. Alternates the two star
    operations until every component is a star around its smallest node; the number of passes grows
    with the logarithm of a component's size, not with its length. The links of a node with
    very many of them are split by Spark's skew handling, as they only meet one row there.
    """
    links = checkpointed(links.where("a != b").select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    mark = None
    while True:
        links = checkpointed(_stars(_stars(links, upward=True), upward=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high")),
                        F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        mark = now
