"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with over any number of ``links`` (a, b).

    Nodes without a link to another one are left out. Every round points each
    node's larger neighbours, and then each node and its smaller neighbours,
    at the smallest of them, until each component is one star. The number of
    links never grows, and a node with many links is only ever joined to one
    row, so a skewed join can be split.
    """
    stars, before = links, None
    while True:
        stars = stored(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        stars = larger.join(smallest, "a").select("b", "least").toDF("a", "b").union(smallest)
