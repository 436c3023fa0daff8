"""Text Column functions: word splitting and whitespace tokenizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of ASCII letters, digits and underscore; anything else separates.
WORD_SEPARATOR = r"\W+"


def words(c: Column | str) -> Column:
    """The lower-cased words of a text in order; a null text gives no words.

    'café #Tag' gives ['caf', 'tag']: non-ASCII letters act as separators.
    """
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.split(c, WORD_SEPARATOR)
    return F.transform(F.filter(pieces, lambda w: w != F.lit("")), lambda w: F.lower(w))
