"""Global positions, ranks and top-k without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.operators.lookup import broadcast_if_small
from buzzline.session import cut_lineage, save_rows


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_index(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_index",
              partitions: int | None = None) -> DataFrame:
    """Add 1-based positions without gaps in the total order ``order_by``.

    Rows are range-partitioned on the order and sorted within each range, so no
    task holds more than its range.  Each range's size is counted, the running
    offsets (one row per range, a bounded table) are broadcast, and a row's position
    is its range's offset plus its place inside the range.  The ranged rows are
    checkpointed first, so the counted sizes and the places always agree, even when
    an executor is lost and a range has to be recomputed.  The order must be total
    (break ties with a unique column) for positions to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_seq") - F.shiftleft(F.col("_range").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + place + F.lit(1))
            .drop("_range", "_seq", "_offset"))


def rank_in_groups(df: DataFrame, group: str, order_by: Sequence[Column | str],
                   name: str = "rank") -> DataFrame:
    """1-based positions restarting in every ``group``, with no group in one task.

    Positions are taken in the total order (group, order_by...) and each group's
    start (the number of rows in earlier groups) is subtracted.  The start table
    has one row per group.
    """
    indexed = row_index(df, [F.col(group), *_cols(order_by)], "_pos")
    starts = indexed.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (indexed.join(broadcast_if_small(starts), group)
            .withColumn(name, F.col("_pos") - F.col("_start") + F.lit(1))
            .drop("_pos", "_start"))


def running_sums(df: DataFrame, group: str, value: str, sums: Sequence[str]) -> DataFrame:
    """(group, value, sums...): the sums over all rows of the group with values up to each value.

    Distinct values are range-partitioned and saved; every range adds what lies in the ranges
    before it, so no group is summed in one task.  A group's start is what earlier groups hold;
    groups are few, as are ranges.
    """
    totals = df.groupBy(group, value).agg(*[F.sum(name).alias(name) for name in sums])
    ranged = save_rows(totals.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()))

    def starts(of: str) -> DataFrame:
        before = Window.orderBy(of).rowsBetween(Window.unboundedPreceding, -1)
        sizes = ranged.groupBy(of).agg(*[F.sum(name).alias(name) for name in sums])
        return F.broadcast(sizes.select(of, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_{of}") for name in sums]))

    within = Window.partitionBy("_range").orderBy(group, value)
    return ranged.join(starts("_range"), "_range").join(starts(group), group).select(
        group, value, *[(F.sum(name).over(within) + F.col(f"{name}__range") - F.col(f"{name}_{group}")).alias(name) for name in sums])


def top_k_per_group(df: DataFrame, group: str, order_by: Sequence[Column | str], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in a total order, ranked 1 to k.

    Written as ``row_number() <= k`` so that Spark limits each group inside every
    map task before the shuffle; only k rows per group and task travel, however
    large a group is.
    """
    w = Window.partitionBy(group).orderBy(*_cols(order_by))
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= k))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, ranked 1 to k.

    ``orderBy().limit()`` keeps k rows per partition and merges them, so only
    k rows per partition are moved.
    """
    order = _cols(order_by)
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w))
