"""From the nested dump to cleaned, encoded and binned post rows.

Flat rows are one per combination of a record's hashtags, links and urls
elements.  Several jobs only need record-level columns or one array's elements;
they avoid building the full product and count each element with the number of
flat rows it stands for instead (its *weight*), which gives identical results at a
fraction of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzline.functions.columns import (array_text, bin_upvotes, clean_domain, clean_mimetype,
                                        encode_flag)
from buzzline.operators.clean import deduplicate, filter_sentinel, require_columns
from buzzline.operators.features import assemble, frequency_index, label_index
from buzzline.operators.ranking import top_k
from buzzline.operators.reshape import flatten
from buzzline.sources import tables

CLEAN_COLUMNS = ["id", "body", "comments", "createdAtformatted", "followers", "following",
                 "hashtags", "impressions", "reposts", "sensitive", "upvotes", "urls_domain",
                 "urls_metadata_mimeType", "verified"]

COUNTER_FEATURES = ["comments", "followers", "following", "impressions", "reposts", "verified"]


def _fanout(c: str) -> Column:
    """Number of flat rows one element of the other arrays multiplies into for array ``c``."""
    return F.greatest(F.lit(1), F.coalesce(F.size(F.col(c)), F.lit(0)))


def only_posts(dump: DataFrame) -> DataFrame:
    """Original posts only: datatype exactly 'posts'; comments and unknown types go."""
    return dump.where(F.col("datatype") == "posts")


def kept_records(dump: DataFrame) -> DataFrame:
    """Records whose comment count is known: neither the -1 sentinel nor null."""
    return filter_sentinel(dump, "comments", -1)


def clean_records(dump: DataFrame) -> DataFrame:
    """Known comment count and both impressions and reposts present."""
    return require_columns(kept_records(dump), ["impressions", "reposts"])


def url_values(records: DataFrame) -> DataFrame:
    """(urls_domain, urls_metadata_mimeType, weight): one row per url element of each
    record (a null row for a record without urls), weighted by the flat rows it gives."""
    weight = _fanout("hashtags") * _fanout("links")
    return (records.select(F.explode_outer("urls").alias("_u"), weight.alias("weight"))
            .select(F.col("_u.domain").alias("urls_domain"),
                    F.col("_u.metadata.mimeType").alias("urls_metadata_mimeType"), "weight"))


# ---------------------------------------------------------------- flat rows

def flatten_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The dump flattened: one row per combination of a record's hashtags, links and
    urls elements, url and metadata fields as ``urls_*`` columns."""
    return flatten(tables.post_dump(spark, folder))


def clean_flat(dump: DataFrame) -> DataFrame:
    """Flat rows of records with a known comment count and impressions and reposts."""
    needed = dump.select(*[c for c in CLEAN_COLUMNS if not c.startswith("urls_")], "links", "urls")
    flat = flatten(clean_records(needed).select(
        *[c for c in needed.columns if c != "urls"],
        F.transform("urls", lambda u: F.struct(
            u["domain"].alias("domain"),
            F.struct(u["metadata"]["mimeType"].alias("mimeType")).alias("metadata"))).alias("urls")))
    return flat.select(*CLEAN_COLUMNS)


def clean_flat_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows without the comment sentinel and with impressions and reposts,
    reduced to the columns the models use.  Repeated rows stay."""
    return clean_flat(tables.post_dump(spark, folder))


def dedupe_clean(dump: DataFrame) -> DataFrame:
    """Cleaned flat rows made distinct in every column but the id; the least id of
    each group is kept as ``post_key``.

    Links never reach the output, so they are not exploded: they only repeat rows
    that the distinct would merge anyway.
    """
    cols = [c for c in CLEAN_COLUMNS if not c.startswith("urls_")]
    records = clean_records(dump.select(*cols, "urls"))
    flat = flatten(records.select(
        *cols,
        F.transform("urls", lambda u: F.struct(
            u["domain"].alias("domain"),
            F.struct(u["metadata"]["mimeType"].alias("mimeType")).alias("metadata"))).alias("urls")))
    return deduplicate(flat.select(*CLEAN_COLUMNS), key="id", key_alias="post_key")


def dedupe_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned flat rows (ignoring the id) with the least id as post key."""
    return dedupe_clean(tables.post_dump(spark, folder))


# ---------------------------------------------------------------- encodings

def normalize_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw link domain and MIME type among flat rows, with its cleaned form.

    The set of values among flat rows equals the set among url elements (plus null
    for records without urls), so only the urls array is exploded.
    """
    urls = url_values(tables.post_dump(spark, folder))
    domains = urls.select(F.lit("domain").alias("field"), F.col("urls_domain").alias("raw"))
    mimes = urls.select(F.lit("mime").alias("field"), F.col("urls_metadata_mimeType").alias("raw"))
    distinct = domains.unionByName(mimes).distinct()
    cleaned = F.when(F.col("field") == "domain", clean_domain("raw")).otherwise(clean_mimetype("raw"))
    return distinct.withColumn("cleaned", cleaned)


def category_uses(dump: DataFrame) -> DataFrame:
    """(field, value, weight): the cleaned domain and MIME type of every url of records with
    a known comment count, and how many flat rows carry it."""
    urls = url_values(kept_records(dump.select("comments", "hashtags", "links", "urls")))
    return urls.select(
        F.explode(F.array(
            F.struct(F.lit("domain").alias("field"), clean_domain("urls_domain").alias("value")),
            F.struct(F.lit("mime").alias("field"), clean_mimetype("urls_metadata_mimeType").alias("value")),
        )).alias("_c"), "weight").select("_c.field", "_c.value", "weight")


def category_dictionary(dump: DataFrame) -> DataFrame:
    """(field, value, count, index) for cleaned domains and MIME types, counted over
    flat rows of records with a known comment count."""
    return frequency_index(category_uses(dump), "field", "value", "weight")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency codes of cleaned link domains and MIME types, the category features."""
    return category_dictionary(tables.post_dump(spark, folder))


def encode_flags(spark: SparkSession, folder: str) -> DataFrame:
    """verified, sensitive and article as 0/1, each from its own column; missing gives 1."""
    dump = tables.post_dump(spark, folder)
    return dump.select("id", "lastseents", encode_flag("verified").alias("verified"),
                       encode_flag("sensitive").alias("sensitive"),
                       encode_flag("article").alias("article"))


def upvote_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's upvotes binned by thousands into 0 to 13 (negative gives null)."""
    dump = tables.post_dump(spark, folder)
    return dump.select("id", "lastseents", "upvotes", bin_upvotes("upvotes").alias("upvote_bin"))


# ---------------------------------------------------------------- counter features

def counter_rows(dump: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Model-ready post rows from the raw counters: six float features and the bin,
    and the columns named in ``keep``."""
    rows = kept_records(only_posts(dump))
    rows = rows.where(F.col("followers").isNotNull() & F.col("following").isNotNull()
                      & F.col("impressions").isNotNull() & F.col("reposts").isNotNull())
    rows = rows.withColumn("upvote_bin", bin_upvotes("upvotes")).where(F.col("upvote_bin").isNotNull())
    features = assemble(["comments", "followers", "following", "impressions", "reposts",
                         encode_flag("verified")])
    return rows.select("id", "lastseents", features.alias("features"), "upvote_bin",
                       F.col("upvote_bin").cast("double").alias("label_bin"), *keep)


def counter_features(spark: SparkSession, folder: str) -> DataFrame:
    """Six counter and flag features as 32-bit floats plus the upvote bin, complete rows only."""
    return counter_rows(tables.post_dump(spark, folder))


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency rank of each upvote bin among counter rows, the label of Spark models."""
    rows = counter_rows(tables.post_dump(spark, folder))
    return label_index(rows, "upvote_bin", "label").select("upvote_bin", "count", "label")


def vector_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each counter feature vector as dense text '[a,b,...]' for CSV export."""
    rows = counter_rows(tables.post_dump(spark, folder))
    return rows.select("id", "lastseents", array_text("features").alias("features_text"))


def detect_categorical_features(spark: SparkSession, folder: str,
                                max_levels: int = 4) -> DataFrame:
    """Distinct values per feature slot; slots with at most ``max_levels`` are categorical."""
    rows = counter_rows(tables.post_dump(spark, folder))
    slots = F.explode(F.arrays_zip(
        F.array(*[F.lit(i) for i in range(len(COUNTER_FEATURES))]).alias("slot"),
        F.array(*[F.lit(n) for n in COUNTER_FEATURES]).alias("feature"),
        F.col("features").alias("value")))
    pairs = rows.select(slots.alias("_s")).select("_s.slot", "_s.feature", "_s.value").distinct()
    return (pairs.groupBy("slot", "feature").agg(F.count(F.lit(1)).alias("n_distinct"))
            .select(F.col("slot").cast("int"), "feature", "n_distinct",
                    (F.col("n_distinct") <= max_levels).alias("is_categorical")))


# ---------------------------------------------------------------- reports on rows

def engagement_by_bin(dump: DataFrame) -> DataFrame:
    """Distinct cleaned (comments, impressions, reposts, upvotes) rows per upvote bin
    and their mean impressions, reposts and comments.

    These are record-level columns, so the distinct set over flat rows is the
    distinct set over records: nothing is exploded.
    """
    counters = (clean_records(dump.select("comments", "impressions", "reposts", "upvotes"))
                .distinct()
                .withColumn("upvote_bin", bin_upvotes("upvotes"))
                .where(F.col("upvote_bin").isNotNull()))
    return counters.groupBy("upvote_bin").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("impressions").alias("avg_impressions"),
        F.avg("reposts").alias("avg_reposts"),
        F.avg("comments").alias("avg_comments"))


def engagement_by_upvote_bin(spark: SparkSession, folder: str) -> DataFrame:
    """How impressions, reposts and comments vary across upvote bins."""
    return engagement_by_bin(tables.post_dump(spark, folder))


def posts_only(spark: SparkSession, folder: str) -> DataFrame:
    """Original posts without comments, before any post-level analysis."""
    return only_posts(tables.post_dump(spark, folder)).select("id", "lastseents", "creator", "upvotes")


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` dump records by createdAt, id, lastseents, ranked 1 to n."""
    dump = tables.post_dump(spark, folder).select("id", "createdAt", "lastseents", "upvotes", "body")
    ranked = top_k(dump, ["createdAt", "id", "lastseents"], n, "rank")
    return ranked.select(F.col("rank").cast("int"), "id", "createdAt", "lastseents", "upvotes", "body")


ENGAGEMENT_BY_UPVOTE_BIN_SQL = """
WITH counters AS (
  SELECT DISTINCT comments, impressions, reposts, upvotes
  FROM post_dump
  WHERE comments <> -1 AND impressions IS NOT NULL AND reposts IS NOT NULL
), binned AS (
  SELECT *, CASE WHEN upvotes IS NULL THEN 0 WHEN upvotes < 0 THEN NULL
                 ELSE least(13, greatest(1, CAST(ceil(upvotes / 1000.0) AS INTEGER))) END AS upvote_bin
  FROM counters
)
SELECT CAST(upvote_bin AS INTEGER) AS upvote_bin, count(*) AS n_rows,
       avg(impressions) AS avg_impressions, avg(reposts) AS avg_reposts, avg(comments) AS avg_comments
FROM binned WHERE upvote_bin IS NOT NULL GROUP BY upvote_bin
"""

UPVOTE_BINS_SQL = """
SELECT id, lastseents, upvotes,
       CAST(CASE WHEN upvotes IS NULL THEN 0 WHEN upvotes < 0 THEN NULL
                 ELSE least(13, greatest(1, CAST(ceil(upvotes / 1000.0) AS INTEGER))) END AS INTEGER) AS upvote_bin
FROM post_dump
"""

ENCODE_FLAGS_SQL = """
SELECT id, lastseents,
       CAST(coalesce(CAST(verified AS INTEGER), 1) AS INTEGER) AS verified,
       CAST(coalesce(CAST(sensitive AS INTEGER), 1) AS INTEGER) AS sensitive,
       CAST(coalesce(CAST(article AS INTEGER), 1) AS INTEGER) AS article
FROM post_dump
"""

POSTS_ONLY_SQL = """
SELECT id, lastseents, creator, upvotes FROM post_dump WHERE datatype = 'posts'
"""

FLAT_ROWS_SQL = """
WITH h AS (
  SELECT d.*, t.hashtag FROM post_dump d
  LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(d.hashtags) > 0 THEN d.hashtags ELSE [NULL] END) AS hashtag) t ON TRUE
), l AS (
  SELECT h.*, t.link FROM h
  LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(h.links) > 0 THEN h.links ELSE [NULL] END) AS link) t ON TRUE
)
SELECT l.*, t.u FROM l
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(l.urls) > 0 THEN l.urls ELSE [NULL] END) AS u) t ON TRUE
"""

CLEAN_FLAT_POSTS_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT id, body, comments, createdAtformatted, followers, following, hashtag AS hashtags,
       impressions, reposts, sensitive, upvotes, u.domain AS urls_domain,
       u.metadata.mimeType AS urls_metadata_mimeType, verified
FROM flat
WHERE comments <> -1 AND impressions IS NOT NULL AND reposts IS NOT NULL
"""

DEDUPE_CLEAN_ROWS_SQL = f"""
WITH clean AS ({CLEAN_FLAT_POSTS_SQL})
SELECT min(id) AS post_key, body, comments, createdAtformatted, followers, following, hashtags,
       impressions, reposts, sensitive, upvotes, urls_domain, urls_metadata_mimeType, verified
FROM clean
GROUP BY ALL
"""

INDEX_CATEGORIES_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
kept AS (SELECT * FROM flat WHERE comments <> -1),
vals AS (
  SELECT 'domain' AS field,
         CASE WHEN v IS NULL OR v = '' THEN 'No link' ELSE v END AS value
  FROM (SELECT regexp_replace(u.domain, 'media[0-9]*.gifhost.example', 'media0.gifhost.example', 'g') AS v FROM kept)
  UNION ALL
  SELECT 'mime', CASE WHEN u.metadata.mimeType IS NULL OR u.metadata.mimeType = '' THEN 'No mimetype'
                      ELSE u.metadata.mimeType END FROM kept
), counts AS (SELECT field, value, count(*) AS count FROM vals GROUP BY field, value)
SELECT field, value, count,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count DESC, value ASC) - 1 AS DOUBLE) AS index
FROM counts
"""

NORMALIZE_LINKS_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL}),
raw AS (
  SELECT DISTINCT 'domain' AS field, u.domain AS raw FROM flat
  UNION
  SELECT DISTINCT 'mime', u.metadata.mimeType FROM flat
)
SELECT field, raw,
       CASE WHEN field = 'domain' THEN
              CASE WHEN raw IS NULL OR regexp_replace(raw, 'media[0-9]*.gifhost.example', 'media0.gifhost.example', 'g') = ''
                   THEN 'No link'
                   ELSE regexp_replace(raw, 'media[0-9]*.gifhost.example', 'media0.gifhost.example', 'g') END
            ELSE CASE WHEN raw IS NULL OR raw = '' THEN 'No mimetype' ELSE raw END END AS cleaned
FROM raw
"""

COUNTER_ROWS_SQL = """
SELECT id, lastseents,
       [CAST(comments AS FLOAT), CAST(followers AS FLOAT), CAST(following AS FLOAT),
        CAST(impressions AS FLOAT), CAST(reposts AS FLOAT),
        CAST(coalesce(CAST(verified AS INTEGER), 1) AS FLOAT)] AS features,
       upvote_bin, CAST(upvote_bin AS DOUBLE) AS label_bin
FROM (
  SELECT *, CAST(CASE WHEN upvotes IS NULL THEN 0 WHEN upvotes < 0 THEN NULL
                 ELSE least(13, greatest(1, CAST(ceil(upvotes / 1000.0) AS INTEGER))) END AS INTEGER) AS upvote_bin
  FROM post_dump
  WHERE datatype = 'posts' AND comments <> -1 AND followers IS NOT NULL AND following IS NOT NULL
    AND impressions IS NOT NULL AND reposts IS NOT NULL
)
WHERE upvote_bin IS NOT NULL
"""

INDEX_LABEL_SQL = f"""
WITH rows AS ({COUNTER_ROWS_SQL}),
counts AS (SELECT upvote_bin, count(*) AS count FROM rows GROUP BY upvote_bin)
SELECT upvote_bin, count,
       CAST(row_number() OVER (ORDER BY count DESC, CAST(upvote_bin AS VARCHAR) || '.0' ASC) - 1 AS DOUBLE) AS label
FROM counts
"""

DETECT_CATEGORICAL_FEATURES_SQL = f"""
WITH rows AS ({COUNTER_ROWS_SQL}),
slots AS (
  SELECT i - 1 AS slot, features[i] AS value
  FROM rows, range(1, 7) t(i)
)
SELECT CAST(slot AS INTEGER) AS slot,
       ['comments', 'followers', 'following', 'impressions', 'reposts', 'verified'][slot + 1] AS feature,
       count(DISTINCT value) AS n_distinct, count(DISTINCT value) <= 4 AS is_categorical
FROM slots GROUP BY slot
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY createdAt, id, lastseents) AS INTEGER) AS rank,
       id, createdAt, lastseents, upvotes, body
FROM post_dump
ORDER BY createdAt, id, lastseents
LIMIT 20
"""

FLATTEN_DUMP_SQL = f"""
WITH flat AS ({FLAT_ROWS_SQL})
SELECT id, article, body, bodywithurls, color, commentDepth, comments, controversy, conversation, createdAt,
       createdAtformatted, creator, datatype, depth, depthRaw, downvotes, followers, following,
       hashtag AS hashtags, impressions, isPrimary, lastseents, link AS links, media, parent, post, posts,
       preview, replyingTo, reposts, score, sensitive, shareLink, state, upvotes, username, verified,
       u.createdAt AS urls_createdAt, u.domain AS urls_domain, u.id AS urls_id, u.long AS urls_long,
       u.modified AS urls_modified, u.short AS urls_short, u.state AS urls_state,
       u.metadata.length AS urls_metadata_length, u.metadata.mimeType AS urls_metadata_mimeType,
       u.metadata.site AS urls_metadata_site
FROM flat
"""


def _whole_double_text_sql(x: str) -> str:
    """Java's text of a whole-number double: '17.0' below 10^7, '1.2345678E7' from 10^7 up
    (the digits without trailing zeros, one before the point)."""
    digits = f"CAST(CAST(abs({x}) AS HUGEINT) AS VARCHAR)"
    return f"""CASE WHEN abs({x}) < 1e7 THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) || '.0'
     ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.'
          || coalesce(nullif(substr(rtrim({digits}, '0'), 2), ''), '0')
          || 'E' || CAST(length({digits}) - 1 AS VARCHAR) END"""


# The six counter and flag features are whole numbers, so their text is that of
# whole-number doubles.
FEATURES_TEXT_SQL = f"""'[' || array_to_string(
    list_transform(features, lambda f: {_whole_double_text_sql("CAST(f AS DOUBLE)")}), ',') || ']'"""

VECTOR_TEXT_SQL = f"""
SELECT id, lastseents, {FEATURES_TEXT_SQL} AS features_text
FROM ({COUNTER_ROWS_SQL})
"""
