"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.sources.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest reachable node) for every node of ``links``.

    ``links`` has two columns of one orderable type, without nulls. Each round
    hangs neighbours under the smallest node in sight, first larger ones, then
    smaller ones, until only stars are left. The rounds grow with the logarithm of
    the component size. Links are aggregated before they are shuffled, and each
    round is checkpointed, so that a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = _distinct(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")))
    state = None
    while state != (state := _fingerprint(stars)):
        stars = _distinct(_hang_smaller(_distinct(_hang_larger(stars), False)))
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots)


def _distinct(stars: DataFrame, keep: bool = True) -> DataFrame:
    found = stars.where("node <> root").distinct()
    return found.checkpoint() if keep else found


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _hang_larger(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("lowest"))
    return both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("lowest").alias("root"))


def _hang_smaller(stars: DataFrame) -> DataFrame:
    down = stars.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    lowest = down.groupBy("node").agg(F.min("root").alias("lowest"))
    others = down.join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
    return others.unionByName(lowest.select("node", F.col("lowest").alias("root")))
