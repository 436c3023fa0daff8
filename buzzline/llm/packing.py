"""Packing documents into training sequences with minimum bin slack.

Only the number of pieces of each length decides which pieces share a sequence, so
the plan is made from a histogram of at most ``capacity`` counts: the fullest
combination of lengths is found by subset sums over a bit set, used for as many
sequences as its counts allow, and removed.  The pieces then look up their place by
their rank among pieces of the same length, in parallel.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzline.llm.words import pieces, spans, split_words
from buzzline.session import save_rows
from buzzline.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words whose token ids a Python worker remembers between batches.
REMEMBERED_WORDS = 400_000
_MARK = "\x01"

PIECES = ("doc_id {id}, piece int, start long, length long, ids_crc32 long, run int, place long")
PACKED = ("doc_id {id}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


class WordEncoder:
    """Token ids of words, for tokenizers that never join text across white space.

    Ids are found once per distinct word and batch and gathered for all its uses.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.known = np.zeros(0, np.uint64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word and all ids in order."""
        plain = [i for i, word in enumerate(words) if _MARK not in word]
        groups = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        texts = [f" {_MARK} ".join([words[i] for i in group]) for group in groups]
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(coded.ids, np.uint32)
            for i, part in zip(group, np.split(ids, np.flatnonzero(ids == self.mark[0]))):
                found[i] = part[1:] if len(part) and part[0] == self.mark[0] else part
        for i in set(range(len(words))) - set(plain):
            found[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
        return np.array([len(x) for x in found], np.int64), np.concatenate([*found, np.zeros(0, np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin (one more at the end)."""
        words = split_words(texts, lower=True)
        order = np.argsort(words.hashes)
        ranked = words.hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        distinct, sample = ranked[new], order[new]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1

        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        hit = self.known[at] == distinct if len(self.known) else np.zeros(len(distinct), bool)
        missing = np.flatnonzero(~hit)
        raw = words.data.tobytes()
        sizes, ids = self._encode([raw[a:b].decode() for a, b in
                                   zip(words.starts[sample[missing]].tolist(), words.ends[sample[missing]].tolist())])
        all_sizes, all_ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        begin = np.cumsum(all_sizes) - all_sizes
        entry = at.copy()
        entry[missing] = len(self.sizes) + np.arange(len(missing))
        if len(self.known) + len(missing) <= REMEMBERED_WORDS:
            known = np.concatenate([self.known, distinct[missing]])
            by_hash = np.argsort(known)
            self.known, self.sizes = known[by_hash], all_sizes[by_hash]
            self.ids = all_ids[spans(begin[by_hash], self.sizes)]
        used = entry[which]
        counts = all_sizes[used]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        return all_ids[spans(begin[used], counts)], ends[words.first]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that its remembered words serve every task."""
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and one end id, cut into pieces of at most ``capacity``.

    place is the piece's rank among the pieces of its length in its run (partition)."""
    id_type = docs.schema["doc_id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        run, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                ids, first = encoder.encode(texts)
                out: list[tuple[int, int, int, int, int, int]] = []
                for i in range(len(texts)):
                    own = np.append(ids[first[i]:first[i + 1]], np.uint32(END_ID))
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        out.append((row + i, piece, start, len(part), zlib.crc32(part.astype("<u4")), seen[len(part)]))
                        seen[len(part)] += 1
                if out:
                    rows, piece, start, length, crc, place = map(np.array, zip(*out))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                         pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(np.full(len(out), run), pa.int32()),
                         pa.array(place, pa.int64())],
                        ["doc_id", "piece", "start", "length", "ids_crc32", "run", "place"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(id=id_type.simpleString()))


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    Bit s of a set says that some combination sums to s; the sets after each step lead
    back to the combination.  Larger lengths are tried first and the search ends as
    soon as the room is filled."""
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in lengths:
        if length > room:
            continue
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= (reached << (length * copies)) & within
            left -= copies
            copies *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Which ranks of each length go to which sequences.

    Rows: length, first rank, pieces per sequence, first sequence, offset of the first
    piece.  The longest piece left always takes part, so that long pieces don't pile up
    at the end; a combination serves as many sequences as its counts allow."""
    counts = {k: v for k, v in counts.items() if v}
    lengths = sorted(counts, reverse=True)
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        chosen = fullest(counts, [x for x in lengths if counts[x]], capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
        sequence += times
        lengths = [x for x in lengths if counts[x]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.  A null or
    empty text is one piece holding only the end id; repeated rows are packed as often as
    they occur; an empty table gives no rows; other columns are ignored.
    """
    cut = save_rows(tokenized_pieces(docs, tokenizer, capacity))
    by_run = cut.groupBy("run", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_run.select("run", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # At most one count per length up to the capacity, whatever the size of the corpus.
    plan = plan_sequences({r["length"]: r["n"] for r in by_run.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    keys = plan[:, 0] * (1 << 48) + plan[:, 1] if len(plan) else np.zeros(0, np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(keys, length * (1 << 48) + rank, "right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = cut.join(starts, ["run", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("earlier")).alias("rank"))
    return ranked.mapInArrow(place, PACKED.format(id=docs.schema["doc_id"].dataType.simpleString()))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All of ``documents`` packed into sequences of 4,096 tokens.

    tokenizer_dir defaults to the environment variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), path)
