"""Phrases whose words belong together, mined from a weighted de Bruijn graph.

The nodes of the graph are runs of words one shorter than the longest phrase, and an edge
leads from a run to the word that follows it.  Every word of the corpus starts exactly one
edge; near the end of a piece, where too few words are left, the run simply ends there.  Only
these edges are counted.  All shorter counts follow from them: what flows out of a node, with
what ends there, is the count of its words, and summing over nodes with equal first words
gives the counts of shorter runs down to single words.

Edges travel in compressed packets, one for each part of the graph and megabyte of text.  A
part holds all edges with certain first two words, so their sums are complete there; pairs too
frequent for one part are spread over all of them and summed once more afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm.words import mix, pieces, run_hashes, spans, text_bytes
from buzzline.operators.ranking import top_k_per_group
from buzzline.session import save_rows
from buzzline.sources.tables import read_table

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it has at least this many hundredths of its count.
COVERED = 80
SCALE = 2_000_000
REPORTED = 2000
NO_LANG = "und"
#: Bytes of text whose edges form one part of the graph.
PART_BYTES = 12 << 20
#: Frequent pairs are looked for in so many bytes, or in this share of larger corpora.  They only
#: decide where edges are counted, never the counts.
SAMPLE_BYTES = 8 << 20
SAMPLE_SHARE = 1e-4
SEEN_OFTEN = 100

# For every byte: 0 a blank between words, 1 part of a word, 2 the end of a piece.
_KINDS = np.ones(256, np.uint8)
_KINDS[[9, 32]] = 0
_KINDS[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(31).integers(0, 2**64, (2, 256), np.uint64)


@dataclass
class Edges:
    """Distinct edges of some texts: edge i has the words data[start[i]:end[i]], occurs n[i] times
    in texts of one group, and begins with the pair of words whose hash is pair[i]."""

    data: np.ndarray
    group: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n: np.ndarray
    pair: np.ndarray
    own_hash: np.ndarray


def edges_of(texts: pa.Array, group: np.ndarray, longest: int) -> Edges | None:
    """The edges that start at each word of the texts; group is a number per text."""
    data, offsets = text_bytes(texts)
    kind = _KINDS[data]
    inside = kind == 1
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]])))
    if not len(starts):
        return None
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    piece = np.cumsum((kind == 2) | cut[:-1])[starts]
    group = group[np.searchsorted(offsets, starts, "right") - 1].astype(np.uint64)

    # All words again, now in lower case and with exactly one space between them.
    sizes, n = ends - starts, len(starts)
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    words = np.full(ends[-1] + 1, 32, np.uint8)
    words[spans(starts, sizes)] = _LOWER[data[inside]]

    at = np.arange(n)
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True))
    last = last[np.searchsorted(last, at)]
    pair_end, edge_end = ends[np.minimum(at + 1, last)], ends[np.minimum(at + longest - 1, last)]
    first, second = (run_hashes(codes[words], starts, edge_end) + group for codes in _CODES)
    # Equal neighbours in this order are equal in both hashes; should two different edges share
    # the first hash, they at worst stay uncounted here and are added up later.
    order = np.argsort(first)
    new = np.ones(n, bool)
    new[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
    i = order[new]
    return Edges(words, group[i].astype(np.int64), starts[i], edge_end[i], np.diff(np.append(np.flatnonzero(new), n)),
                 run_hashes(_CODES[0][words], starts[i], pair_end[i]), mix(first[i] - group[i]))


def _frequent_pairs(docs: DataFrame, n_bytes: int, parts: int) -> np.ndarray:
    """Hashes of pairs of words that, judging by a sample, begin too many edges for one part.

    At most one for every SEEN_OFTEN words of the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column("text")):
                edges = edges_of(texts, np.zeros(len(texts), np.int64), 2)
                if edges is not None:
                    often = edges.n > 1
                    yield pa.RecordBatch.from_arrays([pa.array(edges.pair[often].view(np.int64)), pa.array(edges.n[often], pa.int64())],
                                                     ["pair", "n"])

    share = max(SAMPLE_SHARE, SAMPLE_BYTES / n_bytes)
    sample = docs.select("text").sample(share, seed=1) if share < 1 else docs.select("text")
    # An edge takes about six bytes of text.
    least = max(SEEN_OFTEN, min(share, 1) * n_bytes / 6 / (2 * parts))
    rows = sample.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(np.array([row["pair"] for row in rows.select("pair").collect()], np.int64).view(np.uint64))


def _first_words(phrases: pa.Array, size: int) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each phrase, and its first ``size`` words."""
    data, offsets = text_bytes(phrases)
    blanks = np.flatnonzero(data == 32)
    before = np.searchsorted(blanks, offsets)
    n_words = np.diff(before) + 1
    ends = offsets[1:].copy()
    longer = n_words > size
    ends[longer] = blanks[before[:-1][longer] + size - 1]
    return n_words, _strings(data[spans(offsets[:-1], ends - offsets[:-1])], ends - offsets[:-1])


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Strings of the given sizes that lie one after another in data."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def _add_up(phrases: pa.Array, n: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases and their sums."""
    summed = pa.table({"phrase": phrases, "n": pa.array(n, pa.int64())}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
    return summed.column("phrase").combine_chunks(), summed.column("n_sum").to_numpy()


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase, size (words) and f: every phrase of up to ``longest`` words that occurs
    ``min_count`` times; the row with size 0 counts all words of the language."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parts = -(-n_bytes // PART_BYTES)
    frequent = _frequent_pairs(docs, n_bytes, parts) if parts > 1 else np.zeros(0, np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                langs = batch.column("lang").slice(row, len(texts)).dictionary_encode()
                edges = edges_of(texts, langs.indices.to_numpy(), longest)
                if edges is None:
                    continue
                spread = np.isin(edges.pair, frequent)
                part = (np.where(spread, edges.own_hash, edges.pair) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((edges.start, part, spread, edges.group))
                keys = np.stack([edges.group[order], spread[order], part[order]])
                firsts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
                packets = []
                for own in np.split(order, firsts[1:]):
                    sizes = edges.end[own] - edges.start[own]
                    numbers = np.stack([sizes, edges.n[own]]).astype("<i4").tobytes()
                    packets.append((codec.compress(numbers, asbytes=True), len(own),
                                    codec.compress(edges.data[spans(edges.start[own], sizes)], asbytes=True), int(sizes.sum())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[2, firsts]), langs.dictionary.take(pa.array(keys[0, firsts])), pa.array(keys[1, firsts] > 0),
                     *map(pa.array, zip(*packets))], ["part", "lang", "spread", "numbers", "n_edges", "words", "n_bytes"])

    def count(group: pa.Table) -> pa.Table:
        codec, phrases, counts = pa.Codec("zstd"), [], []
        for numbers, n_edges, words, size in zip(*(group.column(name) for name in ("numbers", "n_edges", "words", "n_bytes"))):
            sizes, n = np.frombuffer(codec.decompress(numbers.as_buffer(), 8 * n_edges.as_py()), "<i4").reshape(2, -1)
            phrases.append(_strings(np.frombuffer(codec.decompress(words.as_buffer(), size.as_py()), np.uint8), sizes))
            counts.append(n)
        found, f = _add_up(pa.chunked_array(phrases), np.concatenate(counts))
        partial = group.column("spread")[0].as_py()
        rows = [(pa.array([""]), np.array([f.sum()]), 0)]
        for size in range(longest, 0, -1):
            # Shorter runs among these are ends of pieces, which count for shorter phrases only.
            n_words, shorter = _first_words(found, max(size - 1, 1))
            told = np.flatnonzero((n_words == size) & ((f >= min_count) | (size == 1) | (partial & (size < longest))))
            rows.append((found.take(pa.array(told)), f[told], size))
            if size > 1:
                found, f = _add_up(shorter, f)
        return pa.table({"lang": pa.repeat(group.column("lang")[0], sum(len(f) for _, f, _ in rows)),
                         "phrase": pa.chunked_array([phrase for phrase, _, _ in rows]),
                         "size": np.concatenate([np.full(len(f), size, np.int32) for _, f, size in rows]),
                         "f": np.concatenate([f for _, f, _ in rows])})

    packets = docs.mapInArrow(send, "part long, lang string, spread boolean, numbers binary, n_edges long, words binary, n_bytes long")
    found = packets.groupBy("part", "lang", "spread").applyInArrow(count, "lang string, phrase string, size int, f long")
    return save_rows(found.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
                     .where((F.col("f") >= min_count) | (F.col("size") == 0)))


def _part(first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` phrases of each language whose words keep together most.

    A phrase has 2 to ``longest`` words within one piece of text (pieces end at . , ; : ! ?
    and line breaks) and occurs ``min_count`` times.  It is scored at the cut where its parts,
    with counts l and r, hold together least: 2,000,000 * a / (l + r), rounded down, with a
    its own count.  Nodes whose flow stays on one path are compacted into that path: a phrase
    goes if a longer one around it keeps 80 per cent of its count.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.  A null
    lang is 'und'; null and empty texts hold no phrase; repeated rows each count; texts of any
    length are read whole; an empty table gives no rows; other columns are ignored.
    """
    counts = phrase_counts(docs, longest, min_count)
    phrases = (counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
               .withColumn("words", F.split("phrase", " ")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: _part(first, size))))
    paths = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    wide = "decimal(38,0)"
    kept = (phrases.join(paths, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast(wide) * 100 < F.col("a").cast(wide) * COVERED)))
    cuts = (kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"),
                    _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    parts = counts.where(F.col("size").between(1, longest - 1))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(a as decimal(28,0)) * {SCALE} div (l + r)")))
    weakest = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (top_k_per_group(weakest, "lang", order, reported).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
