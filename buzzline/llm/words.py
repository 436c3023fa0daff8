"""Words of whole texts as 64-bit hashes, computed over Arrow columns.

A word is a run of characters other than ASCII white space.  The functions work on
the column's UTF-8 buffer at once, so a task spends a few nanoseconds per byte
instead of a Python call per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes and texts worked on at once; a longer text is one piece of its own.
PIECE_BYTES = 1 << 20
PIECE_TEXTS = 4096

#: For every byte, which kind of run it belongs to; 0 separates runs.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
#: Letters, digits and other signs each form runs of their own.
LETTERS_AND_SIGNS = WORDS * 3 - LETTERS
LETTERS_AND_SIGNS[48:58] = 1
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def _raise(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@functools.cache
def _kept_powers(base: int) -> np.ndarray:
    return _raise(base, PIECE_BYTES + 4096)


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for pieces of usual size, not for longer ones."""
    kept = _kept_powers(base)
    return kept[:n] if n <= len(kept) else _raise(base, n)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of the values follows."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(pow(_BASE, -1, 2**64), len(values)), out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs starts:ends of the values that ``sums`` was made of."""
    return mix((sums[ends] - sums[starts]) * _power(_BASE, len(sums))[starts])


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs values[starts:ends]; equal runs have equal hashes wherever they lie."""
    return hashes_between(running_sums(values), starts, ends)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts: text i has words first[i] to first[i + 1].

    sums gives the hashes of parts of words."""

    data: np.ndarray
    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a column of about PIECE_BYTES each, with the row each begins at."""
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = _offsets(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1
        end = min(max(end, at + 1), at + PIECE_TEXTS, len(texts))
        yield at, texts.slice(at, end - at)
        at = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    found = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]
    return found.astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of a column without nulls, and where each text begins (one more at the end)."""
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer if buffer is not None else b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS) -> Words:
    """Words of a column without nulls: runs of bytes of one kind.

    lower folds A-Z to a-z in the hashes."""
    data, offsets = text_bytes(texts)
    kind = kinds[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    starts, ends = np.flatnonzero(cut[:-1] & (kind > 0)), np.flatnonzero(cut[1:] & (kind > 0)) + 1
    sums = running_sums((_LOWER_CODES if lower else _CODES)[data])
    return Words(data, sums, starts, ends, np.searchsorted(starts, offsets), hashes_between(sums, starts, ends))


def spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions begins[i] .. begins[i] + sizes[i] - 1 for every i, in order."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


def packed_texts(docs: DataFrame) -> DataFrame:
    """Documents with their texts compressed, to halve what a join moves."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            texts = [(text.as_buffer() if text.is_valid else pa.py_buffer(b"")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([text.size for text in texts], pa.int64()),
                 pa.array([codec.compress(text, asbytes=True) if text.size else b"" for text in texts], pa.binary())],
                ["doc_id", "size", "packed"])

    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {doc_type}, size long, packed binary")


def unpack(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch of ``packed_texts``, as UTF-8."""
    codec = pa.Codec("zstd")
    for size, packed in zip(batch.column("size").to_pylist(), batch.column("packed")):
        yield codec.decompress(packed.as_buffer(), size, asbytes=True) if size else b""
