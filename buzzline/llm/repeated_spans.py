"""Removal of long passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Following one window to the next is a walk
through a de Bruijn graph whose edges are windows; keeping every edge would multiply the
corpus, so the walk is compacted at once: consecutive windows that share the same
smallest ``NODE_WORDS``-gram form one path.  Equal windows always share that node, in
whatever document they stand.  Where a node has a single path, one row judges all of its
windows; only where paths branch are the windows opened and compared one by one.

Paths and windows meet by 64-bit hashes.  Before any word goes, the words at the source's
coordinates are digested and compared with those that are to be removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm.words import mix, packed_texts, pieces, run_hashes, split_words, unpack
from buzzline.session import save_rows
from buzzline.sources.tables import read_table

WINDOW = 50
NODE_WORDS = 10


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - width + step], values[width - step:])


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _runs(hashes: np.ndarray, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return run_hashes(mix(hashes), starts, starts + size)


def window_paths(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compacted paths of all documents: node, path (hashes), doc_id, start, windows."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                words = split_words(texts)
                n = len(words.hashes)
                if n < window:
                    continue
                document = np.repeat(np.arange(len(texts)), np.diff(words.first))
                grams = _runs(words.hashes, np.arange(n - NODE_WORDS + 1), NODE_WORDS)
                node = _window_minima(grams, window - NODE_WORDS + 1)
                whole = document[:n - window + 1] == document[window - 1:]
                fresh = whole.copy()
                fresh[1:] &= (node[1:] != node[:-1]) | (document[1:n - window + 1] != document[:n - window]) | ~whole[:-1]
                start = np.flatnonzero(fresh)
                if not len(start):
                    continue
                count = np.add.reduceat(whole.astype(np.int64), start)
                path = _runs(words.hashes, start, count + window - 1)
                yield pa.RecordBatch.from_arrays(
                    [_signed(node[start]), _signed(path), batch.column("doc_id").take(pa.array(document[start] + row)),
                     pa.array((start - words.first[document[start]]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["node", "path", "doc_id", "start", "windows"])

    return docs.select("doc_id", "text").mapInArrow(
        walk, f"node long, path long, doc_id {doc_type}, start int, windows int")


def _single_windows(texts: DataFrame, opened: DataFrame, window: int) -> DataFrame:
    """One row for each window of the opened paths: window (hash), doc_id, start."""
    doc_type = texts.schema["doc_id"].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for i, raw in enumerate(unpack(batch)):
                words = split_words(pa.array([raw], pa.binary()).cast(pa.string()))
                start = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spans[i]])
                start = start[start + window <= len(words.hashes)]
                yield pa.RecordBatch.from_arrays(
                    [_signed(_runs(words.hashes, start, window)),
                     batch.column("doc_id").take(pa.array(np.full(len(start), i))), pa.array(start.astype(np.int32))],
                    ["window", "doc_id", "start"])

    spans = opened.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return texts.join(spans, "doc_id").mapInArrow(walk, f"window long, doc_id {doc_type}, start int")


def words_digest(words: list[bytes]) -> bytes:
    """128 bits that tell one passage from any other."""
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _source_digests(texts: DataFrame, sources: DataFrame) -> DataFrame:
    """What stands at the coordinates of each source: node, path, first (its document) and digest.

    Where rows repeat a doc_id with another text, only the text that has the path counts."""
    doc_type = texts.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (raw, wanted) in enumerate(zip(unpack(batch), batch.column("wanted"))):
                node, path, start, size = (wanted.values.field(k).to_numpy() for k in range(4))
                split, words = split_words(pa.array([raw], pa.binary()).cast(pa.string())), raw.split()
                inside = np.flatnonzero(start + size <= len(words))
                found = _runs(split.hashes, start[inside], size[inside]).view(np.int64) if len(inside) else path[:0]
                inside = inside[found == path[inside]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[inside]), pa.array(path[inside]), batch.column("doc_id").take(pa.array(np.full(len(inside), i))),
                     pa.array([words_digest(words[start[k]:start[k] + size[k]]) for k in inside], pa.binary())],
                    ["node", "path", "first", "digest"])

    wanted = sources.groupBy("doc_id").agg(F.collect_list(F.struct("node", "path", "start", "size")).alias("wanted"))
    return (texts.join(wanted, "doc_id").mapInArrow(read, f"node long, path long, first {doc_type}, digest binary")
            .groupBy("node", "path").agg(F.min("first").alias("first"), F.min("digest").alias("digest")))


def repeated_spans(docs: DataFrame, texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges covered by windows that also start in a document with a smaller doc_id:
    doc_id, start, stop, and the digest of the words that the earlier document has there."""
    paths = save_rows(window_paths(docs.where("doc_id is not null"), window))
    shared = paths.groupBy("node").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    met = save_rows(paths.join(shared.select("node"), "node")
                    .select("node", "path", "doc_id", "start", (F.col("windows") + window - 1).alias("size")))

    def earliest(found: DataFrame) -> DataFrame:
        return found.groupBy("node", "path").agg(
            F.min(F.struct("doc_id", "start", "size")).alias("source"), F.max("doc_id").alias("last"))

    firsts = save_rows(earliest(met))
    forks = firsts.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    opened = firsts.join(forks, "node").select("source.doc_id", "source.start", (F.col("source.size") - window + 1).alias("windows"))
    # Single windows are paths without a node.
    windows = save_rows(_single_windows(texts, opened, window).select(
        F.lit(0).cast("long").alias("node"), F.col("window").alias("path"), "doc_id", "start", F.lit(window).alias("size")))
    sources = firsts.union(earliest(windows)).where("source.doc_id < last").select("node", "path", "source.*")
    digests = save_rows(_source_digests(texts, sources))
    return met.union(windows).join(digests, ["node", "path"]).where("first < doc_id").select(
        "doc_id", "start", (F.col("start") + F.col("size")).alias("stop"), "digest")


def kept_words(words: list[bytes], starts: np.ndarray, stops: np.ndarray, digests: list[bytes]) -> list[bytes]:
    """The words outside all ranges; a range counts only if its words have its digest."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, stop, digest in zip(starts.tolist(), stops.tolist(), digests):
        if stop <= len(words) and words_digest(words[start:stop]) == digest:
            depth[start] += 1
            depth[stop] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words that such windows cover.

    Returns doc_id, n_words, n_removed and text (the kept words joined by one space).
    A null text has no words; texts shorter than a window stay whole; repeats within one
    document stay; rows that repeat a doc_id with its text lose the same words, and with
    another text only what an earlier document has; rows without a doc_id lose nothing.  Other columns are ignored.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = packed_texts(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for raw, spans in zip(unpack(batch), batch.column("spans")):
                words = raw.split()
                total.append(len(words))
                if spans.is_valid:
                    start, stop, digest = (spans.values.field(i) for i in range(3))
                    words = kept_words(words, start.to_numpy(), stop.to_numpy(), digest.to_pylist())
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    spans = repeated_spans(docs, texts, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop", "digest")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, f"doc_id {doc_type}, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` once passages of earlier documents are gone."""
    kept = drop_repeated_spans(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
