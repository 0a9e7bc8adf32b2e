"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it."""
    both = links.select("node", "root").union(links.select(F.col("root"), F.col("node"))).toDF("u", "v")
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.join(low, "u").where("v > u")
            .select(F.col("v").alias("node"), F.least("u", "low").alias("root")).distinct())


def _to_own_smallest(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("node").agg(F.min("root").alias("low"))
    return (links.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(low.select("node", "low")).where("node != root").distinct())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for all linked nodes but roots.

    ``links`` has two columns of ids in any order, with repeats allowed; loops
    and null ends are ignored.  Every round is two joins on node ids and is
    written to the shared folder; the number of rounds grows with the logarithm
    of the longest chain.  Nothing but a row count and a checksum reaches the
    driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = staged(spark, links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        links = staged(spark, _to_own_smallest(_to_smallest(links)), "links")
