"""Near-duplicate documents: a Jaccard join of word n-gram sets by vertical partitioning.

Documents with equal sets count as one.  Sets that might be similar meet in families,
found by ``BANDS`` keys of minimum hashes per set; a pair at the threshold misses all of
them with a probability below 1e-9.  Inside a family the global order of n-grams is cut
into fragments, the overlaps of all pairs are counted fragment by fragment, and the
partial counts are summed per pair, which makes the decision exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm.components import connected_components
from buzzline.llm.repeats import drop_repeated_rows, without_ids
from buzzline.llm.words import Words, mix, packed_texts, pieces, run_hashes, split_words, unpack
from buzzline.session import save_rows
from buzzline.sources.tables import read_table

#: Minimum hashes that make up one key, and the chance that a pair at the threshold shares none.
HASHES_PER_KEY = 6
MISS_CHANCE = 1e-10
#: Sets compared with each other at once, and n-grams counted at once.
BLOCK_SETS = 256
FRAGMENT_GRAMS = 1 << 14
_GRAM_BITS = np.uint64(52)
_GRAM = np.uint64((1 << 52) - 1)


def _gram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams (52-bit hashes) of each text, and where each text's begin.

    A text of fewer words has its whole sequence as its one n-gram."""
    count = np.diff(words.first)
    grams = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    document = np.repeat(np.arange(len(count)), grams)
    start = np.arange(len(document)) - np.repeat(np.cumsum(grams) - grams, grams) + words.first[document]
    stop = np.minimum(start + size, words.first[document + 1])
    hashes = run_hashes(mix(words.hashes), start, stop) >> np.uint64(12)
    keyed = np.sort((document.astype(np.uint64) << _GRAM_BITS) | hashes)
    keyed = keyed[np.concatenate([np.ones(min(len(keyed), 1), bool), keyed[1:] != keyed[:-1]])]
    distinct = np.bincount((keyed >> _GRAM_BITS).astype(np.int64), minlength=len(count))
    first = np.concatenate([np.zeros(1, np.int64), np.cumsum(distinct)])
    return keyed & _GRAM, first


def gram_sketches(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets; null for none) and keys."""
    bands = ceil(log(MISS_CHANCE) / log(1 - (threshold / 100) ** HASHES_PER_KEY))
    factors = np.random.default_rng(1).integers(0, 2**31, (bands, HASHES_PER_KEY), np.uint32) * np.uint32(2) + np.uint32(1)
    weights = np.random.default_rng(2).integers(0, 2**63, (bands, HASHES_PER_KEY), np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                grams, first = _gram_sets(split_words(texts, lower=True), size)
                filled = np.flatnonzero(np.diff(first))
                sets, keys = np.zeros(len(texts), np.uint64), np.zeros((len(texts), bands), np.uint64)
                if len(filled):
                    at, short = first[filled], grams.astype(np.uint32)
                    sets[filled] = np.add.reduceat(mix(grams + np.uint64(1)), at)
                    for band in range(bands):
                        key = np.full(len(filled), band, np.uint64)
                        for factor, weight in zip(factors[band], weights[band]):
                            key += np.minimum.reduceat(short * factor, at) * weight
                        keys[filled, band] = mix(key)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(np.diff(first).astype(np.int64)),
                     pa.array(sets.view(np.int64), mask=np.diff(first) == 0),
                     pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "keys"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {doc_type}, n_shingles long, set_id long, keys array<long>")


def _families(sketches: DataFrame, distinct: DataFrame) -> DataFrame:
    """Sets that share keys, directly or through others: set_id, family (its smallest set_id)."""
    keys = (sketches.join(distinct.select("doc_id"), "doc_id", "left_semi").where("set_id is not null")
            .select("set_id", F.explode("keys").alias("key")))
    shared = (keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
              .where("low < high").select("key", "low"))
    links = connected_components(keys.join(shared, "key").select("set_id", "low").distinct())
    return links.select(F.col("node").alias("set_id"), F.col("component").alias("family")).union(
        links.select("component", "component").distinct())


def _member_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """The n-grams of the families' sets: family, set_id, grams (52-bit hashes in 8 bytes)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [_gram_sets(split_words(pa.array([raw], pa.binary()).cast(pa.string()), lower=True), size)[0].tobytes()
                     for raw in unpack(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("set_id"), pa.array(grams, pa.binary())],
                                             ["family", "set_id", "grams"])

    return packed_texts(docs).join(members, "doc_id").mapInArrow(read, "family long, set_id long, grams binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of every two sets, counted by fragments of the global order."""
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(grams)
    grams, owner = grams[order], owner[order]
    new = np.concatenate([np.ones(min(len(grams), 1), bool), grams[1:] != grams[:-1]])
    which = np.cumsum(new) - 1
    common = np.bincount(which)[which] > 1 if len(which) else new
    which, owner = (np.cumsum(new & common) - 1)[common], owner[common]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(which[-1]) + 1 if len(which) else 0, FRAGMENT_GRAMS):
        low, high = np.searchsorted(which, [start, start + FRAGMENT_GRAMS])
        part = np.zeros((len(sets), int(which[high - 1]) - start + 1), np.float32)
        part[owner[low:high], which[low:high] - start] = 1
        total += (part @ part.T).astype(np.int64)
    return total


def _links(blocks: DataFrame, threshold: int) -> DataFrame:
    """For each set of a block (family, left, right) that is similar to smaller ones of
    the block, directly or through others, the smallest of them: set_id, component."""

    def compare(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table.column("set_id").to_numpy(), return_index=True)
        grams = table.column("grams").combine_chunks()
        sets = [np.frombuffer(grams[int(i)].as_buffer(), np.uint64) for i in at]
        size, shared = np.array([len(x) for x in sets]), overlaps(sets)
        similar = 100 * shared >= threshold * (size[:, None] + size[None, :] - shared)
        np.fill_diagonal(similar, True)
        group = np.arange(len(ids))
        while True:
            lower = np.where(similar, group[None, :], len(ids)).min(axis=1)
            if (lower == group).all():
                break
            group = lower
        linked = group != np.arange(len(ids))
        return pa.table({"set_id": ids[linked], "component": ids[group[linked]]})

    return blocks.groupBy("family", "left", "right").applyInArrow(compare, "set_id long, component long")


def _similar_sets(sets: DataFrame, threshold: int) -> DataFrame:
    """Sets joined by links, directly or through others: set_id, component (a set_id; the
    component's own set has no row)."""
    sizes = sets.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = sets.join(sizes, "family").withColumn("block", F.pmod(F.hash("set_id"), "blocks"))
    small = _links(placed.where("blocks = 1").withColumn("left", F.lit(0)).withColumn("right", F.lit(0)), threshold)
    large = placed.where("blocks > 1")
    return small if large.isEmpty() else small.union(_large_families(save_rows(large), threshold))


def _large_families(sets: DataFrame, threshold: int) -> DataFrame:
    """The same for families of several blocks.  All blocks are first compared with one;
    then the sets outside the largest component so far meet all others."""
    columns = ["family", "left", "right", "set_id", "grams"]
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = sets.withColumn("left", F.lit(0)).select(
        "*", F.explode(F.when(F.col("block") == 0, every).otherwise(F.array("block"))).alias("right"))
    links = save_rows(_links(first.select(*columns), threshold))

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    grouped = sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    largest = (grouped.groupBy("family", "component").agg(F.count("*").alias("n"))
               .groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
    rest = save_rows(grouped.join(largest, "family").where("component <> largest").drop("component", "largest"))
    counts = rest.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("open"))
    blocks = (rest.join(counts, "family").withColumn("left", F.pmod(F.hash("set_id"), "open"))
              .select("*", F.explode(every).alias("right")).select(*columns)
              .union(sets.join(counts, "family").withColumnRenamed("block", "right")
                     .select("*", F.explode(F.sequence(F.lit(0), F.col("open") - 1)).alias("left")).select(*columns)))
    return connected_components(links.union(_links(blocks, threshold))).withColumnRenamed("node", "set_id")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets overlap by ``threshold`` per cent or more.

    Two documents link when 100 * |both| >= threshold * |either|.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links.  Null, empty and
    blank texts have no n-grams and link with nothing; a shorter text counts as one
    n-gram; repeated rows link; an empty table gives no rows; other columns are ignored.
    """
    sketches = save_rows(gram_sketches(docs, size, threshold))
    distinct = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    members = distinct.join(_families(sketches, distinct), "set_id")
    similar = save_rows(_similar_sets(save_rows(_member_sets(docs, members, size)), threshold))
    classes = (distinct.join(similar, "set_id", "left")
               .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("class")))
    smallest = classes.groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return (sketches.select("doc_id", "n_shingles", "set_id")
            .join(classes.join(smallest, "class").select("set_id", "smallest"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group, columns unchanged.

    Of rows that repeat id and text one stays; rows without an id always stay."""
    dropped = near_duplicates(docs, size, threshold).where("doc_id <> component_id").select("doc_id").distinct()
    return drop_repeated_rows(without_ids(docs, dropped))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 90 per cent or more of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, threshold=90)
