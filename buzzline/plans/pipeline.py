"""The processed table every model trains on, and the model-ready training table.

``prepare`` turns the raw dump into one row per distinct cleaned post state with
counters, encoded flags, category codes, sentiment, hashtag and body TF-IDF
significance and the upvote bin.  Each fitted stage (category dictionary, hashtag
IDF, body IDF) is returned with the result so later data can be scored alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import bin_upvotes, clean_domain, clean_mimetype, encode_flag
from buzzline.operators.clean import complete_rows
from buzzline.operators.features import apply_index, assemble, label_index
from buzzline.operators.lookup import broadcast_if_small
from buzzline.operators.profile import histogram
from buzzline.operators.reshape import flatten
from buzzline.operators.text import fit_idf, score_terms, sentiment, term_counts
from buzzline.plans.profile import histogram_sql
from buzzline.plans.posts import FLAT_ROWS_SQL, INDEX_CATEGORIES_SQL, category_dictionary, kept_records
from buzzline.plans.text import (BODY_SENTIMENT_SQL, HASHTAG_SIGNIFICANCE_SQL, TOKEN_PARTS_SQL, TOKENS_SQL,
                                 hashtag_scores, term_bucket_sql)
from buzzline.session import save_rows
from buzzline.sources import csv_io, tables

PROCESSED_COLUMNS = ["post_key", "comments", "followers", "following", "impressions", "reposts",
                     "verified", "sensitive", "mime_index", "domain_index", "sentiment_score",
                     "hashtag_significance", "body_significance", "upvote_bin", "body",
                     "createdAtformatted"]

# The eleven model features, in slot order.
FEATURES = ["comments", "followers", "following", "impressions", "reposts", "verified",
            "mime_index", "domain_index", "sentiment_score", "hashtag_significance",
            "body_significance"]

# What tells the rows of the processed table apart, before codes and text scores.
DISTINCT_ON = ["comments", "followers", "following", "impressions", "reposts", "verified",
               "sensitive", "_mime", "_domain", "hashtag_significance", "upvotes", "body",
               "createdAtformatted"]


@dataclass
class PreparedPosts:
    """The processed table with its side outputs and fitted stages."""

    flat: DataFrame
    processed: DataFrame
    categories: DataFrame
    hashtags: DataFrame
    body_idf: IDFModel


def link_rows(dump: DataFrame) -> DataFrame:
    """Cleaned flat rows: one per hashtag and url of each record, with ``_tag``, ``_domain``
    and ``_mime``.  Links are not exploded: no output column holds them, and their copies only
    weigh the fits, which count them by multiplication."""
    cols = ["id", "body", "comments", "createdAtformatted", "followers", "following", "impressions",
            "reposts", "sensitive", "upvotes", "verified"]
    records = kept_records(dump.select(*cols, "hashtags", "urls"))
    return (records.where(F.col("impressions").isNotNull() & F.col("reposts").isNotNull())
            .withColumn("verified", encode_flag("verified"))
            .withColumn("sensitive", encode_flag("sensitive"))
            .select(*cols, F.explode_outer("hashtags").alias("_tag"), "urls")
            .select(*cols, "_tag", F.explode_outer("urls").alias("_u"))
            .select(*cols, "_tag", clean_domain(F.col("_u.domain")).alias("_domain"),
                    clean_mimetype(F.col("_u.metadata.mimeType")).alias("_mime")))


def score_hashtags(rows: DataFrame, tags: DataFrame) -> DataFrame:
    """Replace ``_tag`` by its ``hashtag_significance``, 0 for rows without a scored tag."""
    lookup = broadcast_if_small(tags.select(F.col("hashtag").alias("_tag"), F.col("significance").alias("_sig")))
    return (rows.join(lookup, "_tag", "left")
            .withColumn("hashtag_significance", F.coalesce(F.col("_sig"), F.lit(0.0))).drop("_tag", "_sig"))


def distinct_rows(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct cleaned rows before codes and text scores, and the hashtag scores."""
    tags = save_rows(hashtag_scores(dump))
    return score_hashtags(link_rows(dump), tags).groupBy(*DISTINCT_ON).agg(F.min("id").alias("post_key")), tags


def index_links(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace the cleaned MIME type and domain by their frequency codes."""
    rows = apply_index(rows, categories.where(F.col("field") == "mime"), "_mime", "mime_index")
    return apply_index(rows, categories.where(F.col("field") == "domain"), "_domain", "domain_index")


def read_bodies(rows: DataFrame, lexicon: DataFrame, score: Callable[..., DataFrame] = sentiment) -> DataFrame:
    """Append all that is told by a body alone: ``sentiment_score`` and the hashed ``_terms``."""
    return term_counts(score(rows, "body", lexicon, "sentiment_score"), "body", "_terms")


def score_bodies(rows: DataFrame) -> tuple[DataFrame, IDFModel]:
    """The processed table of saved distinct rows, each one document, and the fitted body IDF."""
    body_idf = fit_idf(rows, "_terms")
    scored = score_terms(rows, "_terms", "body_significance", body_idf)
    return scored.withColumn("upvote_bin", bin_upvotes("upvotes")).select(*PROCESSED_COLUMNS), body_idf


def prepare(dump: DataFrame, lexicon: DataFrame) -> PreparedPosts:
    """Raw dump to processed table.

    1. Records with a known comment count (neither -1 nor null) are flattened over
       hashtags and urls.
    2. Link domains and MIME types are cleaned; their frequency codes and the
       hashtag TF-IDF are fitted over all these flat rows.
    3. Rows lacking impressions or reposts go; the rest are made distinct and keep
       the least id as ``post_key``.  Distinct runs on cleaned link values and raw
       bodies, which is the same as on their codes and sentiment (one-to-one or
       functions of them), so codes and sentiment are joined onto fewer rows.
    4. Body TF-IDF is fitted over the distinct rows, and upvotes are binned.

    The category dictionary, the hashtag scores and the distinct rows are saved in
    the checkpoint folder, so the dump is flattened and deduplicated once however
    many fits read it, and each body is split into words once.
    """
    categories = save_rows(category_dictionary(dump))
    distinct, tags = distinct_rows(dump)
    distinct = save_rows(index_links(distinct, categories))
    processed, body_idf = score_bodies(save_rows(read_bodies(distinct, lexicon)))
    return PreparedPosts(flat=flatten(dump), processed=processed, categories=categories,
                         hashtags=tags, body_idf=body_idf)


def prepare_posts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The processed table of counters, encodings, text scores and upvote bin.

    Every dump shard is read with the explicit dump schema.  With ``output`` the
    table is also written there as a headed CSV folder, replacing earlier output.
    """
    result = prepare(tables.post_dump(spark, folder), tables.sentiment_lexicon(spark, folder))
    if output is not None:
        csv_io.write_csv(result.processed, output, mode="overwrite")
    return result.processed


def training_rows(processed: DataFrame) -> DataFrame:
    """Complete processed rows as (post_key, upvote_bin, label, features).

    ``features`` packs the eleven features as 32-bit floats; ``label`` is the
    frequency rank of the upvote bin over the kept rows.
    """
    complete = complete_rows(processed)
    labels = label_index(complete, "upvote_bin", "label").select("upvote_bin", "label")
    return (complete.join(F.broadcast(labels), "upvote_bin")
            .select("post_key", "upvote_bin", "label", assemble(FEATURES, "float").alias("features")))


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready rows: complete processed rows, eleven float features, frequency-rank label."""
    return training_rows(prepare_posts(spark, folder))


def reload_processed_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The processed table written as a headed CSV folder and read back, all text."""
    processed = prepare_posts(spark, folder)
    return csv_io.round_trip(processed, output, name="processed")


def upvote_histogram_before_after(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """20-bin histograms of raw upvotes on flat rows ('before') and of the upvote bins of
    the processed table ('after').

    Flat rows are not built: each record counts as many values as it flattens into.
    """
    dump = tables.post_dump(spark, folder)
    sizes = [F.greatest(F.lit(1), F.coalesce(F.size(c), F.lit(0))) for c in ("hashtags", "links", "urls")]
    weighted = dump.select("upvotes", (sizes[0] * sizes[1] * sizes[2]).alias("_w"))
    before = histogram(weighted, "upvotes", bins, "_w").withColumn("stage", F.lit("before"))
    distinct, _ = distinct_rows(dump)
    after = histogram(distinct.select(bin_upvotes("upvotes").alias("upvote_bin")), "upvote_bin", bins).withColumn("stage", F.lit("after"))
    return before.unionByName(after).select("stage", "bin", "lower", "upper", "count")


PREPARE_POSTS_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
kept AS (
  SELECT *,
         CASE WHEN u.metadata.mimeType IS NULL OR u.metadata.mimeType = '' THEN 'No mimetype'
              ELSE u.metadata.mimeType END AS mime,
         CASE WHEN d IS NULL OR d = '' THEN 'No link' ELSE d END AS domain
  FROM (SELECT *, regexp_replace(u.domain, 'media[0-9]*.gifhost.example', 'media0.gifhost.example', 'g') AS d
        FROM flat WHERE comments <> -1)
),
cats AS ({INDEX_CATEGORIES_SQL}),
tags AS ({HASHTAG_SIGNIFICANCE_SQL}),
bodies AS (SELECT DISTINCT coalesce(body, '') AS body FROM kept),
moods AS ({BODY_SENTIMENT_SQL}),
rows AS (
  SELECT k.id, k.comments, k.followers, k.following, k.impressions, k.reposts,
         coalesce(CAST(k.verified AS INTEGER), 1) AS verified,
         coalesce(CAST(k.sensitive AS INTEGER), 1) AS sensitive,
         cm.index AS mime_index, cd.index AS domain_index, m.sentiment_score,
         coalesce(t.significance, 0.0) AS hashtag_significance,
         k.upvotes, k.body, k.createdAtformatted
  FROM kept k
  LEFT JOIN cats cm ON cm.field = 'mime' AND cm.value = k.mime
  LEFT JOIN cats cd ON cd.field = 'domain' AND cd.value = k.domain
  LEFT JOIN moods m ON m.body = coalesce(k.body, '')
  LEFT JOIN tags t ON t.hashtag = k.hashtag
  WHERE k.impressions IS NOT NULL AND k.reposts IS NOT NULL
),
docs AS (
  SELECT row_number() OVER () AS doc, * FROM (
    SELECT min(id) AS post_key, comments, followers, following, impressions, reposts, verified, sensitive,
           mime_index, domain_index, sentiment_score, hashtag_significance, upvotes, body, createdAtformatted
    FROM rows
    GROUP BY comments, followers, following, impressions, reposts, verified, sensitive, mime_index,
             domain_index, sentiment_score, hashtag_significance, upvotes, body, createdAtformatted)
),
toks AS (SELECT doc, unnest({TOKENS_SQL}) AS token FROM (SELECT doc, body, {TOKEN_PARTS_SQL} FROM docs)),
buckets AS ({term_bucket_sql("SELECT token FROM toks", 20)}),
df AS (SELECT bucket, count(DISTINCT doc) AS doc_freq FROM toks JOIN buckets USING (token) GROUP BY bucket),
n AS (SELECT count(*) AS n FROM docs),
idf AS (SELECT bucket, ln((n.n + 1) / (doc_freq + 1)) AS idf FROM df, n),
scores AS (SELECT doc, sum(idf) AS s FROM toks JOIN buckets USING (token) JOIN idf USING (bucket) GROUP BY doc)
SELECT post_key, comments, followers, following, impressions, reposts, verified, sensitive,
       mime_index, domain_index, sentiment_score, hashtag_significance,
       coalesce(s, 0.0) AS body_significance,
       CAST(CASE WHEN upvotes IS NULL THEN 0 WHEN upvotes < 0 THEN NULL
                 ELSE least(13, greatest(1, CAST(ceil(upvotes / 1000.0) AS INTEGER))) END AS INTEGER) AS upvote_bin,
       body, createdAtformatted
FROM docs LEFT JOIN scores USING (doc)
"""

TRAINING_TABLE_SQL = f"""
WITH p AS ({PREPARE_POSTS_SQL}),
complete AS (
  SELECT * FROM p
  WHERE post_key IS NOT NULL AND comments IS NOT NULL AND followers IS NOT NULL AND following IS NOT NULL
    AND impressions IS NOT NULL AND reposts IS NOT NULL AND verified IS NOT NULL AND sensitive IS NOT NULL
    AND mime_index IS NOT NULL AND NOT isnan(mime_index) AND domain_index IS NOT NULL AND NOT isnan(domain_index)
    AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score)
    AND hashtag_significance IS NOT NULL AND NOT isnan(hashtag_significance)
    AND body_significance IS NOT NULL AND NOT isnan(body_significance)
    AND upvote_bin IS NOT NULL AND body IS NOT NULL AND createdAtformatted IS NOT NULL
),
counts AS (SELECT upvote_bin, count(*) AS c FROM complete GROUP BY upvote_bin),
labels AS (SELECT upvote_bin,
                  CAST(row_number() OVER (ORDER BY c DESC, CAST(upvote_bin AS VARCHAR) || '.0') - 1 AS DOUBLE) AS label
           FROM counts)
SELECT post_key, upvote_bin, label,
       [CAST(comments AS FLOAT), CAST(followers AS FLOAT), CAST(following AS FLOAT), CAST(impressions AS FLOAT),
        CAST(reposts AS FLOAT), CAST(verified AS FLOAT), CAST(mime_index AS FLOAT), CAST(domain_index AS FLOAT),
        CAST(sentiment_score AS FLOAT), CAST(hashtag_significance AS FLOAT),
        CAST(body_significance AS FLOAT)] AS features
FROM complete JOIN labels USING (upvote_bin)
"""

UPVOTE_HISTOGRAM_BEFORE_AFTER_SQL = f"""
SELECT 'before' AS stage, bin, lower, upper, count
FROM ({histogram_sql(f"SELECT upvotes AS x FROM ({FLAT_ROWS_SQL})")})
UNION ALL
SELECT 'after', bin, lower, upper, count
FROM ({histogram_sql(f"SELECT upvote_bin AS x FROM ({PREPARE_POSTS_SQL})")})
"""
