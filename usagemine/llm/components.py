"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemine.config import staged


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component.

    ``links`` has two columns of one orderable type; direction, repeats and loops do
    not matter.  Returns ``node, root`` for every node but the roots themselves.  Each
    step links a node's neighbours to the smallest of them, so a component shrinks to
    a star around its smallest node in few steps; only a row count and a checksum
    reach the driver.  An empty table gives an empty result.
    """
    a, b = links.columns
    stars = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    stars, before = staged(stars, "links"), None
    while (now := stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("near"))
        large = (both.join(smallest, "node").filter(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.least("node", "near").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("near"))
        small = (large.join(lowest, "node").filter(F.col("root") != F.col("near"))
                 .select(F.col("root").alias("node"), F.col("near").alias("root"))
                 .unionByName(lowest.withColumnRenamed("near", "root")).distinct())
        stars = staged(small, "links")
    return stars
