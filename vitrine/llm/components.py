"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files behind results that have been checkpointed.

    It does so once the driver's JVM has collected the frames that led to them, which in a
    driver with little to do may come long after the disks are full."""
    spark.sparkContext._jvm.System.gc()


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = links.distinct().checkpoint()
    free_shuffles(links.sparkSession)
    mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
    return links, tuple(mark)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node of
    ``edges`` (columns a and b) other than the roots themselves.

    Alternates two steps until nothing changes: every node hangs its larger neighbours,
    then itself and its smaller ones, on the smallest node it sees.  Long chains shrink
    by a constant factor each time.  Neighbourhoods are only ever reduced to a minimum,
    so a node with very many neighbours is combined before the shuffle.
    """
    links, mark = _settle(edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    while mark[0]:
        both = links.select("node", F.col("root").alias("other")).unionByName(
            links.select(F.col("root").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.join(least, "node").filter("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").filter("root > least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        links, now = _settle(small.unionByName(least.select("node", F.col("least").alias("root"))))
        if now == mark:
            break
        mark = now
    return links
