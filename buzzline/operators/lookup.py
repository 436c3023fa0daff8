"""Joining small lookup tables onto large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 2_000_000
# ... if their values also take no more than this as text.
BROADCAST_MAX_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and their size as text.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the table is
    returned unmarked and Spark shuffles both sides (adaptive execution may still
    pick a broadcast at run time from the measured size).
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    n, taken = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and taken <= max_bytes else df


def scalar(df: DataFrame, column: str):
    """The single value of a one-row aggregate (a count, a bound, a fraction)."""
    row = df.select(column).first()
    return None if row is None else row[0]
