"""Scalar Column functions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside the JVM
and inside whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbered hosts of the GIF CDN stand for one host: every match of this pattern
# (unanchored, case-sensitive, dots match any character) becomes the replacement.
CDN_HOST_PATTERN = r"media\d*.gifhost.example"
CDN_HOST_REPLACEMENT = "media0.gifhost.example"

# Names given to blank link fields.
NO_LINK = "No link"
NO_MIMETYPE = "No mimetype"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(salt: str, key: Column | str) -> Column:
    """A repeatable number in [0, 1) for a key: the first 8 hex digits of
    ``md5(salt + ':' + key)`` read as an integer and divided by 2^32.

    Sampling, splitting and folding hash a salted key instead of drawing random
    numbers, so that a row's side never depends on partitioning or reruns, and all
    rows sharing a key land on the same side.
    """
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def bin_counts(c: Column | str, width: int = 1000, top: int = 13) -> Column:
    """Bin a counter in steps of ``width``: null gives 0, [0, width] gives 1,
    (width·(k-1), width·k] gives k, above width·(top-1) gives ``top``, negative gives null."""
    c = _col(c)
    binned = F.least(F.lit(top), F.greatest(F.lit(1), F.ceil(c / F.lit(float(width)))))
    return (F.when(c.isNull(), F.lit(0))
            .when(c < 0, F.lit(None))
            .otherwise(binned)).cast("int")


def bin_upvotes(c: Column | str = "upvotes") -> Column:
    """The prediction target: upvotes in bins of a thousand, 0 to 13."""
    return bin_counts(c, 1000, 13)


def encode_flag(c: Column | str, null_as: int = 1) -> Column:
    """False gives 0, true gives 1, and a missing flag gives ``null_as``."""
    return F.coalesce(_col(c).cast("int"), F.lit(null_as))


def normalize_domain(c: Column | str, pattern: str = CDN_HOST_PATTERN,
                     replacement: str = CDN_HOST_REPLACEMENT) -> Column:
    """Fold numbered CDN hosts into one host name (every match is replaced)."""
    return F.regexp_replace(_col(c), pattern, replacement)


def fill_blank(c: Column | str, default: str) -> Column:
    """Null or '' becomes ``default``; whitespace-only text is not blank."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def clean_domain(c: Column | str) -> Column:
    return fill_blank(normalize_domain(c), NO_LINK)


def clean_mimetype(c: Column | str) -> Column:
    return fill_blank(c, NO_MIMETYPE)


def number_text(c: Column | str) -> Column:
    """A double as Java writes it: shortest round-trip digits, '17.0', '1.2345678E7'."""
    return _col(c).cast("double").cast("string")


def array_text(c: Column | str) -> Column:
    """Dense text '[a,b,c]' of a numeric array, no spaces, zeros included."""
    parts = F.transform(_col(c), lambda x: x.cast("double").cast("string"))
    return F.concat(F.lit("["), F.array_join(parts, ","), F.lit("]"))


def vector_entries(c: Column | str) -> Column:
    """The stored entries of an ML vector as ``struct<type, size, indices, values>``.

    Read without densifying, so it is cheap for wide sparse vectors (a dense vector
    has null ``indices`` and all its values).
    """
    return F.unwrap_udt(_col(c))


def vector_sum(c: Column | str) -> Column:
    """Sum of a vector's entries, computed without densifying it."""
    values = vector_entries(c)["values"]
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def first_index(c: Column | str) -> Column:
    """Index of the first stored entry of a sparse vector (null when it has none)."""
    return F.get(vector_entries(c)["indices"], F.lit(0))
