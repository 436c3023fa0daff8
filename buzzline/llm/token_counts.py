"""Token counts of whole texts under a SentencePiece model.

No piece of such a model reaches from a word over the space before the next one, so a text
falls apart into chunks (the spaces before a word, and the word) that are tokenized
independently.  Most chunks are themselves pieces of the vocabulary.  For each of those it
is checked once, before any text is read, that it comes out as that one token; a chunk found
there counts as one without any merging, and only the others go through the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm.words import pieces
from buzzline.sources.tables import read_table

#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 4096
#: Chunks a Python worker remembers besides the vocabulary, and the longest it remembers.
REMEMBERED_CHUNKS = 200_000
REMEMBERED_LENGTH = 40

_SPACE = "▁"  # how the vocabulary writes a space
_CHUNK = re.compile(f"[ {_SPACE}]*[^ {_SPACE}\n]+|[ {_SPACE}]+|\n")


class ChunkCounter:
    """Number of tokens of texts, from the numbers of their chunks.

    Takes models that leave texts as they are but for one space put in front, and whose
    pieces hold no space after another sign and no line feed beside one; others are refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        vocabulary = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        sample = " a  ½ﬁ　B "
        if (self.model.normalize(sample) != (" " + sample).replace(" ", _SPACE)
                or any(re.search(f"[^{_SPACE}]{_SPACE}|.\n|\n.", piece, re.DOTALL) for piece in vocabulary)):
            raise ValueError(f"{path}: chunks of a text can't be tokenized one by one with this model")
        # A line feed stands alone, so what follows it is tokenized as if inside a text.
        self.before = len(self.model.encode("\n"))
        texts = [piece.replace(_SPACE, " ") for piece in vocabulary]
        self.whole = {text: 1 for text, size in zip(texts, self.sizes(texts))
                      if size == 1 and _CHUNK.fullmatch(text)}
        self.known = dict(self.whole)

    def sizes(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk, by the tokenizer itself."""
        return [len(ids) - self.before for ids in self.model.encode(["\n" + chunk for chunk in chunks], num_threads=1)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [_CHUNK.findall(" " + text) if text else [] for text in texts]
        rest = list(set().union(*split).difference(self.known))
        if len(self.known) + len(rest) > len(self.whole) + REMEMBERED_CHUNKS:
            self.known = dict(self.whole)
            rest = list(set().union(*split).difference(self.known))
        self.known.update(zip(rest, self.sizes(rest)))
        counts = [sum(map(self.known.__getitem__, chunks)) for chunks in split]
        for chunk in rest:
            if len(chunk) > REMEMBERED_LENGTH:
                del self.known[chunk]
        return counts


@functools.cache
def chunk_counter(path: str) -> ChunkCounter:
    """One counter per Python worker, so that its checked vocabulary serves every task."""
    return ChunkCounter(path)


def count_tokens(docs: DataFrame, model: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, n_bytes (of UTF-8), n_tokens and over_limit (more than ``limit`` tokens) per row.

    ``model`` is the path of a SentencePiece model that every executor can read; no begin or
    end token is counted.  A null or empty text has 0 of both; texts of any length are read
    whole; repeated rows each give a row; an empty table gives none; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = chunk_counter(model)
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pc.binary_length(texts).cast(pa.int64()),
                     pa.array(counter.count(texts.to_pylist()), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` under the 32,000-piece model.

    tokenizer_dir defaults to the environment variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), path)
