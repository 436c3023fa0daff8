"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse signature and adds up the signatures of
its neighbours over the whole corpus, in one pass and without a word list: words share
``BUCKETS`` vectors by hash.  A document is the mean of its words' vectors and of its bound
neighbour pairs; a two-layer network turns that into a probability, whose temperature is
calibrated on rows the network did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm.corpus_tables import corpus_table
from buzzline.llm.labelled import labelled_sample, remainder
from buzzline.llm.words import LETTERS_AND_SIGNS, Words, pieces, split_words
from buzzline.sources.tables import read_table

BUCKETS = 4096
SIZE = 64
#: Places of a word's signature that hold +1 or -1; the others hold 0.
SIGNATURE_PLACES = 4
#: Words this far apart are bound in pairs; 2 sees past a full stop between them.
DISTANCES = (1, 2)
FEATURES = SIZE * (1 + len(DISTANCES))
HIDDEN = 32
EPOCHS = 40
#: Share of the sample that calibrates the temperature.
CALIBRATION_SHARE = 0.2
THRESHOLD = 0.3


def _signature(hashes: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and sign of one place of each word's signature."""
    bits = hashes >> np.uint64(12 + 8 * place)
    return (bits & np.uint64(SIZE - 1)).astype(np.int64), 1.0 - 2.0 * (bits >> np.uint64(7) & np.uint64(1)).astype(np.float64)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _read(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words and runs of signs, and the positions whose next one is in the same text."""
    words = split_words(texts, kinds=LETTERS_AND_SIGNS)
    last = np.zeros(len(words.hashes) + 1, bool)
    last[words.first] = True
    return words, np.flatnonzero(~last[1:])[:max(len(words.hashes) - 1, 0)]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every bucket of words, from the neighbours in all texts."""

    def index(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, texts in pieces(batch.column("text")):
            words, pair = _read(texts)
            bucket = _bucket(words.hashes) * SIZE
            for place in range(SIGNATURE_PLACES):
                position, sign = _signature(words.hashes, place)
                for word, neighbour in ((pair, pair + 1), (pair + 1, pair)):
                    table += np.bincount(bucket[word] + position[neighbour], sign[neighbour], BUCKETS * SIZE)

    vectors = corpus_table(docs.select("text"), BUCKETS * SIZE, index)
    vectors = vectors.reshape(BUCKETS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and means of bound pairs of each text; zeros without words."""
    words = split_words(texts, kinds=LETTERS_AND_SIGNS)
    document = np.repeat(np.arange(len(texts)), np.diff(words.first))
    out = np.zeros((len(texts), FEATURES))
    uses = np.bincount(document * BUCKETS + _bucket(words.hashes), minlength=len(texts) * BUCKETS)
    out[:, :SIZE] = uses.reshape(len(texts), BUCKETS) @ vectors
    for place in range(SIGNATURE_PLACES):
        position, sign = _signature(words.hashes, place)
        for block, distance in enumerate(DISTANCES, 1):
            left = np.flatnonzero(document[:-distance] == document[distance:])
            # Binding multiplies the signatures, the second one shifted to keep the order.
            bound = (position[left] - position[left + distance]) % SIZE
            out[:, block * SIZE:(block + 1) * SIZE] += np.bincount(
                document[left] * SIZE + bound, sign[left] * sign[left + distance], len(texts) * SIZE).reshape(len(texts), SIZE)
    return out / np.maximum(np.diff(words.first), 1)[:, None]


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.tanh((features - self.mean) / self.spread @ inner + inner_bias) @ outer + outer_bias

    def chance(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def fit_network(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, seed: int = 0) -> QualityModel:
    """Train the two layers with Adam, then calibrate the temperature on held-back rows."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held = int(len(labels) * CALIBRATION_SHARE)
    test, rows = order[:held], order[held:]
    mean, spread = features[rows].mean(axis=0), features[rows].std(axis=0) + 1e-6
    layers = [rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    x, y = (features - mean) / spread, labels.astype(float)
    for _ in range(max(EPOCHS, 3000 // max(len(rows) // 64, 1))):
        for batch in np.array_split(rng.permutation(rows), max(len(rows) // 64, 1)):
            hidden = np.tanh(x[batch] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -50, 50))) - y[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (1 - hidden ** 2)
            slopes = [x[batch].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - 2e-3 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, mean, spread, layers, 1.0)
    if held:
        logits = model.logits(features[test])
        model.temperature = float(min(np.geomspace(0.5, 10, 60), key=lambda t: np.logaddexp(0, np.where(y[test] > 0, -1, 1) * logits / t).sum()))
    return model


def train(docs: DataFrame, labels: DataFrame, held_out: Column) -> QualityModel:
    """Word vectors from all documents; the network from a bounded labelled sample."""
    vectors = word_vectors(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                features = document_vectors(texts, vectors).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), batch.column("label").slice(row, len(texts)),
                     pa.array([x.tobytes() for x in features], pa.binary())], ["doc_id", "label", "features"])

    sample = labelled_sample(docs, labels, "quality", held_out)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.select("doc_id", "label", "text").mapInArrow(
        describe, f"doc_id {doc_type}, label int, features binary").collect())  # at most MAX_LABELLED rows
    features = np.array([np.frombuffer(r["features"], np.float32) for r in rows], np.float64).reshape(-1, FEATURES)
    if not rows:
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES),
                            [np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)], 1.0)
    return fit_network(features, np.array([r["label"] for r in rows]).clip(0, 1), vectors)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, the probability that a text is of good quality.

    Null and empty texts have zeros for a vector and get its score; repeated rows repeat
    their score; without labels every score is 0.5; an empty table gives no rows; other
    columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                chance = model.chance(document_vectors(texts, model.vectors))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), pa.array(chance)], ["doc_id", "score"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_type}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from the labels outside the held-out fifth."""
    docs, held_out = read_table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    model = train(docs, read_table(spark, folder, "labels"), held_out)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
