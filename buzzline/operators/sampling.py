"""Repeatable sampling, rebalancing and splitting by hashed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.functions.columns import uniform


def sample_rows(df: DataFrame, fraction: float, key: str, seed: int = 42,
                purpose: str = "sample") -> DataFrame:
    """Keep rows with u('<purpose>:<seed>', key) < fraction.

    Every copy of a key shares the decision, the sample is the same on every run
    and partitioning, and a larger fraction keeps a superset.
    """
    return df.where(uniform(f"{purpose}:{seed}", key) < F.lit(float(fraction)))


def part_of(key: Column | str, weights: Sequence[float], names: Sequence[str], seed: int = 42,
            purpose: str = "split") -> Column:
    """Name of the part a key falls in: the first whose cumulative weight share exceeds
    u('<purpose>:<seed>', key)."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    total = float(sum(weights))
    u = uniform(f"{purpose}:{seed}", key)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def split_rows(df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2),
               names: Sequence[str] = ("train", "test"), seed: int = 42, out: str = "part") -> DataFrame:
    """Tag each row with its part; all rows of a key land in one part."""
    return df.withColumn(out, part_of(key, weights, names, seed))


def class_counts(df: DataFrame, col: str, threshold: float, ratio: float,
                 weight: str | None = None) -> DataFrame:
    """One row: rows at or above the threshold (n_pos), below it (n_neg), and the
    sampling fraction min(1, ratio · n_pos / n_neg) that would rebalance them (null
    without low rows).  Null values count on neither side."""
    w = F.col(weight) if weight else F.lit(1)
    v = F.col(col)
    agg = df.agg(F.sum(F.when(v >= threshold, w).otherwise(0)).cast("long").alias("n_pos"),
                 F.sum(F.when(v < threshold, w).otherwise(0)).cast("long").alias("n_neg"))
    fraction = F.when(F.col("n_neg") == 0, F.lit(None)).otherwise(
        F.least(F.lit(1.0), F.lit(float(ratio)) * F.col("n_pos") / F.col("n_neg")))
    return agg.select("n_pos", "n_neg", fraction.cast("double").alias("fraction"))


def undersample(df: DataFrame, col: str, key: str, fraction: float | None, threshold: float = 100,
                seed: int = 42) -> DataFrame:
    """Keep every row at or above the threshold and a hashed share ``fraction`` of the
    rows below it; rows with a null value are dropped."""
    v = F.col(col)
    low = (v < threshold)
    if fraction is None:
        return df.where(v >= threshold)
    keep_low = low & (uniform(f"undersample:{seed}", key) < F.lit(float(fraction)))
    return df.where((v >= threshold) | keep_low)
