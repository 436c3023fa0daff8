"""Scoring newly landed posts with a forest that was trained once and saved.

Everything fitted to the dump is saved beside the forest: the category codes, the hashtag
scores and the document frequencies of body words.  Later lines are encoded with these
alone, so a line's prediction depends on no other line.
"""

from __future__ import annotations

from pyspark.ml.feature import IDFModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import bin_upvotes, clean_domain, clean_mimetype, encode_flag
from buzzline.operators import models as M
from buzzline.operators.features import apply_index, assemble
from buzzline.operators.lookup import broadcast_if_small
from buzzline.operators.text import apply_significance, sentiment
from buzzline.plans.pipeline import FEATURES, prepare, training_rows
from buzzline.session import save_rows
from buzzline.sources import tables
from buzzline.sources.csv_io import scratch_folder
from buzzline.sources.dump_lines import with_problems

_COUNTS = ["comments", "followers", "following", "impressions", "reposts"]
_LINE = ("id string, body string, " + ", ".join(f"{name} long" for name in [*_COUNTS, "upvotes"])
         + ", verified boolean, hashtags array<string>, urls array<struct<domain: string, metadata: struct<mimeType: string>>>")


def save_scorer(dump: DataFrame, lexicon: DataFrame, path: str) -> None:
    """Train a forest on the upvote bin of all prepared posts and save it with its encodings."""
    prepared = prepare(dump, lexicon)
    rows = M.vectorized(training_rows(prepared.processed)).withColumn("target", F.col("upvote_bin").cast("double"))
    M.fit_forest(save_rows(rows.select("target", M.VECTOR)), "target").write().save(f"{path}/forest")
    prepared.body_idf.write().save(f"{path}/body_idf")
    prepared.categories.write.parquet(f"{path}/categories")
    prepared.hashtags.write.parquet(f"{path}/hashtags")


def score_lines(lines: DataFrame, lexicon: DataFrame, path: str) -> DataFrame:
    """Upvote bin and predicted bin of every valid line, with the scorer saved at ``path``.

    A line with several hashtags or urls gets the mean over their combinations; one that
    lacks a counter gets no prediction.  Domains, MIME types and hashtags that the dump
    didn't have are scored as unseen."""
    spark = lines.sparkSession
    posts = save_rows(with_problems(lines).where("reason is null").select("line_id", F.from_json("line", _LINE).alias("p"))
                      .select("line_id", "p.*"))
    whole = posts.na.drop(subset=_COUNTS).where("comments <> -1")
    moods = sentiment(whole, "body", lexicon, "sentiment_score")
    rows = (apply_significance(moods, "body", "body_significance", IDFModel.load(f"{path}/body_idf"))
            .withColumn("_tag", F.explode_outer("hashtags")).withColumn("_url", F.explode_outer("urls"))
            .withColumn("_domain", clean_domain(F.col("_url.domain")))
            .withColumn("_mime", clean_mimetype(F.col("_url.metadata.mimeType")))
            .withColumn("verified", encode_flag("verified")))
    categories = spark.read.parquet(f"{path}/categories")
    rows = apply_index(rows, categories.where("field = 'mime'"), "_mime", "mime_index")
    rows = apply_index(rows, categories.where("field = 'domain'"), "_domain", "domain_index")
    tags = spark.read.parquet(f"{path}/hashtags").select(F.col("hashtag").alias("_tag"), F.col("significance").alias("_score"))
    rows = (rows.join(broadcast_if_small(tags), "_tag", "left")
            .withColumn("hashtag_significance", F.coalesce("_score", F.lit(0.0))))
    forest = RandomForestRegressionModel.load(f"{path}/forest")
    scored = M.predict(forest, M.vectorized(rows.select("line_id", assemble(FEATURES, "float").alias("features"))))
    means = scored.groupBy("line_id").agg(F.avg("prediction").alias("prediction"))
    return posts.join(means, "line_id", "left").select("line_id", "id", bin_upvotes("upvotes").alias("upvote_bin"), "prediction")


def score_new_posts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train and save a scorer on the dump, then score the landed lines with the saved one."""
    path = path or scratch_folder(spark, "scorer")
    lexicon = tables.sentiment_lexicon(spark, folder)
    save_scorer(tables.post_dump(spark, folder), lexicon, path)
    return score_lines(tables.dump_lines(spark, folder), lexicon, path)
