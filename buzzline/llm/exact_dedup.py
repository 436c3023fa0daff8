"""Exact duplicates by a tree merge of sorted digest runs.

Every partition turns its texts into a sorted run of digests.  In each round ``FAN_IN``
runs meet and share the digests out between them: each takes one range, merges the
others' sorted entries of that range into its own, and keeps the smallest identifier of
equal ones.  Runs thus cover narrower ranges of more partitions from round to round, and
none grows.  An entry stands for all copies in its run, so a text that fills a third of
the corpus moves once per run, not once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm.repeats import drop_repeated_rows, without_ids
from buzzline.session import save_rows
from buzzline.sources.tables import read_table

#: Runs that meet in each round: two to the power of DIGIT_BITS, the bits of a digest that share them out.
DIGIT_BITS = 3
FAN_IN = 1 << DIGIT_BITS
#: Longer runs are cut by ranges from the start.
RUN_ENTRIES = 1 << 20
#: Every run of ASCII white space counts as one space.
SPACES = r"[\x20\x09-\x0D]+"
#: A SHA-256 digest, then the text's length as eight bytes.
KEY = np.dtype("S40")


def digest_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the SHA-256 digest and length of its normalised
    text, and the run (partition) it lies in.  A null text counts as empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                    F.length("text").alias("size"), F.spark_partition_id().alias("run"))
            .sortWithinPartitions("digest"))


def merge_sorted(keys: np.ndarray, ids: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Merge sorted runs that lie one after the other: each key once, with its smallest id
    (null only if it has no other) and the sum of its counts."""
    order = np.argsort(keys, kind="stable")     # for bytes a merge sort that takes sorted runs as they are
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    by_id = pc.array_sort_indices(ids).to_numpy()
    rank = np.empty(len(ids), np.int64)
    rank[by_id] = np.arange(len(ids))
    return keys[first], ids.take(pa.array(by_id[np.minimum.reduceat(rank[order], first)])), np.add.reduceat(counts[order], first)


def _segments(run: int, bits: int, keys: np.ndarray, ids: pa.Array, counts: np.ndarray) -> pa.Table:
    """A sorted run cut where the first ``bits`` bits of its digests change."""
    ranges = np.frombuffer(keys.tobytes(), ">u8")[::KEY.itemsize // 8].astype(np.uint64) >> np.uint64(64 - bits)
    value, first = np.unique(ranges, return_index=True)
    ends = pa.array(np.append(first, len(keys)).astype(np.int32))
    return pa.table({"run": pa.array(np.full(len(value), run, np.int32)), "range": value.astype(np.int64),
                     "keys": pa.array([part.tobytes() for part in np.split(keys, first[1:])], pa.binary()),
                     "ids": pa.ListArray.from_arrays(ends, ids), "counts": pa.ListArray.from_arrays(ends, pa.array(counts))})


def _first_segments(rows: DataFrame, schema: str, bits: int) -> DataFrame:
    """The entries of each run, cut by ranges of digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("run").to_numpy()
            starts = np.flatnonzero(np.concatenate([np.ones(min(len(runs), 1), bool), runs[1:] != runs[:-1]]))
            for start, stop in zip(starts, np.append(starts[1:], len(runs))):
                part = batch.slice(start, stop - start)
                keys = np.frombuffer(b"".join(part.column("key").to_pylist()), KEY)
                merged = merge_sorted(keys, part.column("doc_id"), np.ones(len(keys), np.int64))
                yield from _segments(runs[start], bits, *merged).to_batches()

    size = F.unhex(F.lpad(F.hex(F.col("size").cast("long")), 16, "0"))
    return rows.select("run", "doc_id", F.concat("digest", size).alias("key")).mapInArrow(read, schema)


def merge_runs(rows: DataFrame) -> DataFrame:
    """Merge the runs of (doc_id, digest, size, run) round by round until every range of
    digests has one: digest, size, keep_id, group_size.  Equal digests count as copies only
    if the text lengths agree as well."""
    runs, longest = rows.groupBy("run").count().agg(F.max("run"), F.max("count")).first()
    runs, bits = (runs or 0) + 1, DIGIT_BITS
    while (longest or 0) >> (bits - DIGIT_BITS) > RUN_ENTRIES:
        bits += 1
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"run int, range long, keys binary, ids array<{id_type}>, counts array<long>"

    def merged(group: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), KEY)
        ids, counts = (pc.list_flatten(group.column(name)).combine_chunks() for name in ("ids", "counts"))
        return merge_sorted(keys, ids, counts.to_numpy())

    def meet(bits: int):
        return lambda group: _segments(group.column("run")[0].as_py(), bits, *merged(group))

    def finish(group: pa.Table) -> pa.Table:
        keys, ids, counts = merged(group)
        parts = np.frombuffer(keys.tobytes(), np.dtype([("digest", "V32"), ("size", ">i8")]))
        return pa.table({"digest": pa.array([x.tobytes() for x in parts["digest"]], pa.binary()),
                         "size": parts["size"].astype(np.int32), "keep_id": ids, "group_size": counts})

    segments = _first_segments(rows, schema, bits)
    while True:
        runs, bits = -(-runs // FAN_IN), bits + DIGIT_BITS
        meeting = segments.withColumn("run", F.expr(f"run div {FAN_IN}").cast("int")).groupBy("run", "range")
        if runs == 1:
            return meeting.applyInArrow(finish, f"digest binary, size int, keep_id {id_type}, group_size long")
        segments = meeting.applyInArrow(meet(bits), schema)


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` the row that stays for its text.

    Returns doc_id, keep_id (smallest doc_id with an equal text), group_size, kept and
    text_sha256.  Null ids never win over others; rows that repeat an id stand or fall
    together.  An empty table gives no rows; other columns are ignored.
    """
    rows = save_rows(digest_runs(docs))
    # The answer goes back the way it came: to each run's entry, then to the run's rows.
    answers = rows.select("run", "digest", "size").distinct().join(merge_runs(rows), ["digest", "size"])
    return rows.join(answers, ["run", "digest", "size"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has no equal with a smaller doc_id, columns unchanged.

    Of rows that repeat id and text one stays; rows without an id always stay."""
    return drop_repeated_rows(without_ids(docs, find_copies(docs).where("not kept").select("doc_id").distinct()))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of ``documents`` stays for each text, over the whole table."""
    return find_copies(read_table(spark, folder, "documents"))
