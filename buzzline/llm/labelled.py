"""Labelled rows to learn from, and which rows are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.session import save_rows

#: Labelled documents a model learns from, at most.
MAX_LABELLED = 20_000


def remainder(id_column: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: which part of the corpus a row is in."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, held_out: Column,
                    limit: int = MAX_LABELLED) -> DataFrame:
    """At most ``limit`` labelled documents outside the held-out part: doc_id, text, label
    and half (0 or 1, for cross-fitting).

    The smallest id hashes are taken, so a rerun takes the same ones.  Rows without a
    label, an id or a text are skipped."""
    chosen = (labels.select("doc_id", F.col(target).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return save_rows(docs.select("doc_id", "text").where("text is not null")
                     .join(F.broadcast(chosen), "doc_id")
                     .withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")))
