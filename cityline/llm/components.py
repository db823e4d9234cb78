"""Connected components of a link table, by repeated joins; nothing but row counts reaches the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityline.session import work_dir


def _stored(frame: DataFrame, at: str) -> DataFrame:
    """Written to the shared folder and read again, so that a lost executor costs no earlier round."""
    frame.write.parquet(at)
    return frame.sparkSession.read.parquet(at)


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    chained = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")
    return chained.union(links.groupBy("a").count().where("count > 1").select("a")).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (columns ``a``, ``b``).

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until each node hangs on the smallest of its component. Rounds grow with the
    logarithm of the links, not with the length of a chain.
    """
    spark, base = links.sparkSession, work_dir(links.sparkSession, "components")
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{base}/0")
    rounds = 0
    while not _settled(links):
        rounds += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _stored(small.union(least).distinct(), f"{base}/{rounds}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
