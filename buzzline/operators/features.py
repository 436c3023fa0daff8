"""Category and label indexing, the dictionaries behind the model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.operators.lookup import broadcast_if_small
from buzzline.operators.ranking import rank_in_groups
from buzzline.session import cut_lineage


# A field with at most this many distinct values is ranked inside one task.
RANK_IN_TASK_MAX_VALUES = 1_000_000


def frequency_index(values: DataFrame, field: str = "field", value: str = "value",
                    weight: str | None = None) -> DataFrame:
    """Code each field's values 0, 1, 2 … by falling frequency, ties by value ascending.

    ``values`` has one row per occurrence (or per group of ``weight`` occurrences).
    Returns (field, value, count, index).  Counting aggregates partially, and the
    counts are saved in the checkpoint folder, so the input is read once.  Fields
    whose number of distinct values is checked to be at most
    ``RANK_IN_TASK_MAX_VALUES`` are ranked by a window per field; otherwise the
    ranking runs over range partitions, so a dictionary with many millions of
    values never sits in one task.
    """
    w = F.col(weight) if weight else F.lit(1)
    counts = cut_lineage(values.groupBy(field, value).agg(F.sum(w).cast("long").alias("count")))
    order = [F.col("count").desc(), F.col(value).asc()]
    widest = counts.groupBy(field).count().agg(F.max("count").alias("n")).first()["n"] or 0
    if widest <= RANK_IN_TASK_MAX_VALUES:
        ranked = counts.withColumn("_rank", F.row_number().over(Window.partitionBy(field).orderBy(*order)))
    else:
        ranked = rank_in_groups(counts, field, order, "_rank")
    return ranked.select(field, value, "count", (F.col("_rank") - 1).cast("double").alias("index"))


def apply_index(df: DataFrame, dictionary: DataFrame, column: str, out: str) -> DataFrame:
    """Look up ``column`` in a (value, index) dictionary; unseen values get the
    number of dictionary entries, as an unseen category does."""
    size = dictionary.count()
    lookup = broadcast_if_small(dictionary.select(F.col("value").alias("_value"), F.col("index").alias(out)))
    joined = df.join(lookup, df[column].eqNullSafe(lookup["_value"]), "left").drop("_value")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(float(size))))


def label_index(df: DataFrame, col: str, label: str = "label") -> DataFrame:
    """Frequency rank of each distinct ``col`` value: (col, count, label).

    0 goes to the most frequent value; equal counts are ordered by the value's text
    as a double ('10.0' before '2.0'), as Spark ML's ``StringIndexer`` orders labels.
    One row per distinct value, so the ranking window is bounded by the number of
    classes.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col(col).cast("double").cast("string").asc())
    return counts.withColumn(label, (F.row_number().over(order) - 1).cast("double"))


def assemble(cols: Sequence[str | Column], to: str = "float") -> Column:
    """The feature columns packed, in order, into one array of the given type."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast(to) for c in cols])
