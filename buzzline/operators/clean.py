"""Row and column cleaning operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_sentinel(df: DataFrame, col: str = "comments", sentinel: int = -1) -> DataFrame:
    """Drop rows whose ``col`` equals the sentinel; null values fail the test and go too."""
    return df.where(F.col(col) != F.lit(sentinel))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; names that are absent are ignored."""
    return df.drop(*cols)


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows lacking a value in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null (or NaN, in floating columns) in any column."""
    return df.na.drop(how="any")


def filter_present(df: DataFrame, col: str = "hashtags", marker: str = "null") -> DataFrame:
    """Keep rows whose ``col`` is neither null nor the literal marker text."""
    return df.where(F.col(col) != F.lit(marker))


def deduplicate(df: DataFrame, key: str | None = None, key_alias: str | None = None) -> DataFrame:
    """Whole-row distinct.  With ``key``, rows equal in every other column merge and
    keep the least ``key`` (as ``key_alias``).  Nulls compare equal to nulls.

    Grouping aggregates partially before the shuffle, so copies that sit in one
    partition are merged before they travel.
    """
    if key is None:
        return df.dropDuplicates()
    others = [c for c in df.columns if c != key]
    out = key_alias or key
    return df.groupBy(*others).agg(F.min(key).alias(out)).select(out, *others)
