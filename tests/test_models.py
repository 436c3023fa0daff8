"""Fitted models, searches and comparisons: coefficients, scores and held-out errors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from buzzline.operators import models as M
from buzzline.plans import ingest, scoring
from buzzline.sources import tables


def rmse(rows, target, prediction="prediction"):
    return math.sqrt(np.mean([(r[target] - r[prediction]) ** 2 for r in rows]))


def beats_mean(rows, target, prediction="prediction"):
    values = [r[target] for r in rows]
    return rmse(rows, target, prediction) < np.std(values) + 1e-12


def test_landed_lines_are_scored_by_the_saved_forest(spark, sf01, tmp_path):
    rows = scoring.score_new_posts(spark, sf01, str(tmp_path / "scorer"))
    valid = {r.line_id: r for r in ingest.ingest_dump_lines(spark, sf01).collect()}
    scores = {r.line_id: r for r in rows.collect()}
    assert scores.keys() == valid.keys()
    for key, line in valid.items():
        lacking = line.comments == -1 or None in (line.comments, line.followers, line.following, line.impressions, line.reposts)
        assert (scores[key].prediction is None) == lacking
    assert beats_mean([r for r in scores.values() if None not in (r.prediction, r.upvote_bin)], "upvote_bin")
    # A line alone, with other upvotes, is scored as among all others.
    lines, key = tables.dump_lines(spark, sf01), next(k for k, r in scores.items() if r.prediction is not None)
    alone = lines.where(F.col("line_id") == key).withColumn("line", F.regexp_replace("line", '"upvotes": ?[0-9]+', '"upvotes": 77777'))
    again = scoring.score_lines(alone, tables.sentiment_lexicon(spark, sf01), str(tmp_path / "scorer")).first()
    assert again.prediction == pytest.approx(scores[key].prediction)


def test_forest_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    rows = M.vectorized(spark.range(1000).select(F.col("id").cast("double").alias("y"), F.array(F.col("id").cast("double")).alias("features")))
    monkeypatch.setattr(M, "ROWS_PER_TASK", 10)
    dealt = M.in_parts(rows.coalesce(2), "y").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in dealt) == 1000 and max(r["count"] for r in dealt) <= 20
