"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of comparable ids: one row (node, root), root the smallest id reachable.

    Alternates two star steps: a node's larger neighbours move to its smallest neighbour, then
    its smaller ones do. The number of links never grows, and a few rounds (about the logarithm
    of the longest chain) leave one star per component. Each round is a written table.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links"
    )
    mark = None
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(low, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (
            large.join(least, "v")
            .select(F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
            .select("e.*")
            .where("u != v")
            .distinct()
        )
        edges = stored(small, "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
            )
        mark = seen
