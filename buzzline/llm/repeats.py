"""Taking rows out of a table by id, and rows that a table holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.session import save_rows


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in ``dropped``, columns unchanged; rows without an id stay."""
    gone = dropped.select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row of those with the same doc_id and the same text, columns unchanged; rows without an id stay.

    Only rows whose id occurs again are compared by text."""
    again = save_rows(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return docs
    twice = docs.join(again.withColumnRenamed("doc_id", "_again"), F.col("doc_id") == F.col("_again"), "left_semi")
    return without_ids(docs, again).union(twice.dropDuplicates(["doc_id", "text"]))
