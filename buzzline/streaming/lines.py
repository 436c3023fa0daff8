"""Streaming ingestion of landed dump lines.

Lines arrive as Parquet files in a landing folder.  Each job validates them as
the batch ingest does and keeps its progress in a checkpoint folder, so a
restart neither loses nor repeats lines:

* outputs of a micro-batch are written under that batch's id and replaced when
  the batch is retried, so a replay after a crash leaves one copy;
* the running bin counts live in Spark's checkpointed state store;
* the current-posts table keeps each batch's newest state per post, and readers take
  the greatest per id, which gives the same table however often a batch is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzline.functions.columns import bin_upvotes
from buzzline.plans.ingest import candidates, current_states
from buzzline.sources.dump_lines import split_lines
from buzzline.sources.schemas import DUMP_LINES

STATE_COLUMNS = ["id", "lastseents", "_is_line", "_line_id", "upvotes", "comments", "impressions",
                 "reposts", "source"]
# Batches after which the current-posts table is written as one again.
COMPACT_EVERY = 50


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed line files as a stream, read with the explicit line schema, oldest files first."""
    reader = spark.readStream.schema(DUMP_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(lines: DataFrame, posts_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append valid lines to the posts table and invalid ones to the quarantine table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_lines(batch)
        valid.write.mode("overwrite").parquet(f"{posts_path}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    return _run(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every batch written by a streaming job, without the batch column."""
    return spark.read.parquet(path).drop("batch")


def start_bin_counts(lines: DataFrame, counts_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Running count of valid post records per upvote bin, rewritten after every batch."""
    valid, _ = split_lines(lines)
    counts = (valid.withColumn("upvote_bin", bin_upvotes("upvotes"))
              .where(F.col("upvote_bin").isNotNull())
              .groupBy("upvote_bin").agg(F.count(F.lit(1)).alias("count")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now)


def _written(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the complete folders ``<kind>=<number>`` under ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name, _, number = status.getPath().getName().partition("=")
        if name == kind and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(number))
    return sorted(out)


def read_current(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame | None:
    """The current state of every post: the greatest over the newest compacted table and
    the batches after it (up to batch ``up_to``)."""
    bases = [n for n in _written(spark, path, "base") if up_to is None or n < up_to]
    since = bases[-1] if bases else None
    batches = [n for n in _written(spark, path, "batch") if (since is None or n > since) and (up_to is None or n <= up_to)]
    folders = [f"{path}/base={n}" for n in bases[-1:]] + [f"{path}/batch={n}" for n in batches]
    if not folders:
        return None
    return current_states(spark.read.parquet(*folders).select(*STATE_COLUMNS)).select(*STATE_COLUMNS)


def seed_current(dump: DataFrame, path: str) -> None:
    """Batch -1 of the current-posts table: the newest dump state of every post."""
    if -1 not in _written(dump.sparkSession, path, "batch"):
        current_states(candidates(dump, None)).select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{path}/batch=-1")


def start_current_posts(lines: DataFrame, current_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Upsert each batch of valid post lines into the current-posts table by id.

    A batch writes only its own newest state per post; every ``compact_every`` batches
    the table is written anew as one, so that readers have few folders to merge."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_lines(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        current_states(candidates(None, valid)).select(*STATE_COLUMNS).write.mode("overwrite").parquet(
            f"{current_path}/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            read_current(batch.sparkSession, current_path, up_to=batch_id).write.mode("overwrite").parquet(
                f"{current_path}/base={batch_id}")

    return _run(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now)
