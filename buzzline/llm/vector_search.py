"""Exact top-k inner-product search pruned by statistics of vector segments.

Cut two vectors into the same segments.  With each segment's mean and deviation, the
inner product is at most the sum of size * (mean * mean + deviation * deviation), which
is the same statement as a lower bound of the distance.  Few segments give a cheap,
loose bound and more segments a tighter one, so candidates are dropped coarse to fine and
only the survivors' exact products are computed.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzline.sources.tables import read_table

#: Queries and candidates that meet in one group, and queries pruned together.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
QUERIES_AT_ONCE = 16
SEGMENTS = (2, 8, 32)
#: Every component becomes floor(STEPS * component).
STEPS = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that the inner product of
    two rows bounds the inner product of the vectors from above."""
    parts = [x for x in np.array_split(vectors, segments, axis=1) if x.shape[1]]
    columns = [np.sqrt(x.shape[1]) * f(x, axis=1) for f in (np.mean, np.std) for x in parts]
    return np.stack(columns, axis=1) if columns else np.zeros((len(vectors), 1))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of each query's k best candidates other than itself."""
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    exact = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(vectors.shape[1], 1) < 2**53
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(start, start + QUERIES_AT_ONCE)
        own = query_ids[some, None] == ids[None, :]
        bound = np.where(own, -np.inf, levels[0][0][some] @ levels[0][1].T)
        # The exact scores of a few promising candidates give the score to beat.
        first = np.unique(np.argpartition(-bound, min(k, len(ids) - 1), axis=1)[:, :k + 1])
        sample = np.where(own[:, first], -np.inf, queries[some] @ vectors[first].T)
        least = np.sort(sample, axis=1)[:, -k] if len(first) >= k else np.full(len(sample), -np.inf)
        slack = 1e-9 * np.abs(bound[np.isfinite(bound)]).max(initial=0) + 0.5
        left = np.arange(len(ids))
        for of_queries, of_vectors in levels:
            keep = (of_queries[some] @ of_vectors[left].T >= least[:, None] - slack).any(axis=0)
            left = left[keep]
        if exact:
            scores = (queries[some] @ vectors[left].T).astype(np.int64)
        else:
            scores = queries[some].astype(np.int64) @ vectors[left].astype(np.int64).T
        for row, query in enumerate(query_ids[some]):
            others = np.flatnonzero(ids[left] != query)
            score = scores[row, others]
            if len(others) > k:
                others = others[score >= np.partition(score, -k)[-k]]
                score = scores[row, others]
            best = np.lexsort((ids[left[others]], -score))[:k]
            found += zip([query] * len(best), ids[left[others[best]]], score[best])
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k highest integer inner products among the other vectors.

    Both tables have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and fewer rows come back if there are fewer
    candidates.  Vectors that are null or hold null or non-finite components, and rows
    without a vec_id, take no part; only vectors of one length are compared; an empty
    table gives no rows; other columns are ignored.
    """

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.select("vec_id", F.col("embedding").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & finite).withColumn("size", F.size("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    slices = max(1, ceil(vectors.count() / CANDIDATE_BLOCK))
    blocks = max(1, ceil(queries.count() / QUERY_BLOCK))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    offered = vectors.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("vec_id").to_numpy(), np.floor(STEPS * values).reshape(table.num_rows, -1 if len(values) else 0)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = search_block(*matrix(left), *matrix(right), k) if left.num_rows and right.num_rows else []
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({name: pa.array(np.array(x, np.int64)) for name, x in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["size", "block", "slice"]
    best = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
