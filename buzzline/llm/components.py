"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.session import save_rows


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Saved links (a, b), each with ``low``, the smallest of a and all that a links to."""
    links = save_rows(links.distinct())
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(low, "a")


def _settled(links: DataFrame) -> bool:
    """Whether every node points at one node that points nowhere."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
        "out > 1 or out + into > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node each linked node can reach: (node, component); a component's smallest
    node itself has no row.

    links has two columns of one orderable type; nulls and loops are ignored.  Each round
    points larger neighbours, then smaller ones, at the smallest node seen so far; that
    halves distances, so a few rounds settle even long chains.
    """
    a, b = links.columns
    pairs = save_rows(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    while not _settled(pairs):
        around = _point_to_smallest(pairs.union(pairs.select("b", "a")))
        below = _point_to_smallest(around.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = save_rows(below.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                          .where("a > b").distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
