"""Word embeddings learned in parts, so that no machine holds the whole vocabulary.

Skip-gram training with negative samples amounts to factorising how much more often two words
occur near each other than by chance.  Here the pairs are counted first, and the factors are then
found by alternating least squares, whose blocks of words are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.operators.lookup import broadcast_if_small
from buzzline.operators.ranking import row_index
from buzzline.session import save_rows

# Words whose vectors one task solves for at once.
BLOCK_WORDS = 50_000
# Words of whole sentences whose pairs a task counts together.
WORDS_AT_ONCE = 1_000_000


def near_pairs(sentences: DataFrame, sentence: str, window: int) -> DataFrame:
    """(a, b, n): how often two words stand at most ``window`` places apart, once per pair with a <= b.

    Words are given by their 64-bit hashes.  Tasks count the pairs of many sentences at once, so
    no row is made for a single occurrence."""

    def counted(lists: pa.Array) -> pa.RecordBatch:
        text = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
        words, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        pairs = []
        for d in range(1, window + 1):
            near = np.flatnonzero(text[d:] == text[:-d])
            x, y = place[near], place[near + d]
            pairs.append(np.minimum(x, y) * len(words) + np.maximum(x, y))
        pair, n = np.unique(np.concatenate(pairs), return_counts=True)
        first, second = np.divmod(pair, max(len(words), 1))
        return pa.RecordBatch.from_arrays([pa.array(words[first]), pa.array(words[second]), pa.array(n)], ["a", "b", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for batch in batches:
            some.append(batch.column(0).drop_null())
            size += len(some[-1].flatten())
            if size > WORDS_AT_ONCE:
                yield counted(pa.concat_arrays(some))
                some, size = [], 0
        if some:
            yield counted(pa.concat_arrays(some))

    hashed = sentences.select(F.transform(sentence, lambda word: F.xxhash64(word)).alias("words"))
    return hashed.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def fit_word_vectors(sentences: DataFrame, sentence: str, size: int, window: int = 5, min_count: int = 5,
                     seed: int = 42) -> DataFrame:
    """(word, vector) of every word that occurs ``min_count`` times in the word arrays of ``sentences``.

    A word that never stands near another more often than by chance gets zeros.
    """
    words = sentences.select(F.explode(sentence).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = save_rows(row_index(words.where(F.col("n") >= min_count), [F.col("n").desc(), F.col("word")], "_id")
                           .select("word", F.col("_id").cast("int").alias("id")))
    known = {side: broadcast_if_small(vocabulary.select(F.xxhash64("word").alias(side), F.col("id").alias(f"{side}_id")))
             for side in ("a", "b")}
    once = near_pairs(sentences, sentence, window).join(known["a"], "a").join(known["b"], "b").select("a_id", "b_id", "n")
    both = save_rows(once.select("a_id", "b_id", "n").union(once.where("a_id <> b_id").select("b_id", "a_id", "n")))
    uses = save_rows(both.groupBy(F.col("a_id").alias("id")).agg(F.sum("n").alias("uses")))
    total = uses.agg(F.sum("uses")).first()[0] or 1
    beyond_chance = F.log(F.col("n") * F.lit(float(total)) / F.col("a_uses") / F.col("b_uses"))
    ratings = both
    for side in ("a", "b"):
        ratings = ratings.join(broadcast_if_small(uses.select(F.col("id").alias(f"{side}_id"), F.col("uses").alias(f"{side}_uses"))), f"{side}_id")
    ratings = save_rows(ratings.select("a_id", "b_id", beyond_chance.cast("float").alias("rating")).where(F.col("rating") > 0))
    zeros = F.array(*[F.lit(0.0)] * size)
    if ratings.isEmpty():
        return vocabulary.select("word", zeros.alias("vector"))
    blocks = max(sentences.sparkSession.sparkContext.defaultParallelism, vocabulary.count() // BLOCK_WORDS)
    als = ALS(rank=size, userCol="a_id", itemCol="b_id", ratingCol="rating", implicitPrefs=True, seed=seed,
              numUserBlocks=blocks, numItemBlocks=blocks)
    factors = als.fit(ratings).userFactors.select("id", F.col("features").cast("array<double>").alias("vector"))
    return vocabulary.join(factors, "id", "left").select("word", F.coalesce("vector", zeros).alias("vector"))
