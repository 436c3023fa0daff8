"""Explicit schemas for the inputs, so that no read has to infer one."""

from __future__ import annotations

from pyspark.sql import types as T

URL_METADATA = T.StructType([
    T.StructField("length", T.LongType()),
    T.StructField("mimeType", T.StringType()),
    T.StructField("site", T.StringType()),
])

URL_ELEMENT = T.StructType([
    T.StructField("createdAt", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("long", T.StringType()),
    T.StructField("metadata", URL_METADATA),
    T.StructField("modified", T.StringType()),
    T.StructField("short", T.StringType()),
    T.StructField("state", T.StringType()),
])

# The nested dump of posts and comments, one row per scraped record.
POST_DUMP = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("article", T.BooleanType()),
    T.StructField("body", T.StringType()),
    T.StructField("bodywithurls", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("commentDepth", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("controversy", T.DoubleType()),
    T.StructField("conversation", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("createdAtformatted", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("depth", T.LongType()),
    T.StructField("depthRaw", T.LongType()),
    T.StructField("downvotes", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("following", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("impressions", T.LongType()),
    T.StructField("isPrimary", T.BooleanType()),
    T.StructField("lastseents", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("media", T.LongType()),
    T.StructField("parent", T.StringType()),
    T.StructField("post", T.StringType()),
    T.StructField("posts", T.LongType()),
    T.StructField("preview", T.StringType()),
    T.StructField("replyingTo", T.StringType()),
    T.StructField("reposts", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("sensitive", T.BooleanType()),
    T.StructField("shareLink", T.StringType()),
    T.StructField("state", T.LongType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("urls", T.ArrayType(URL_ELEMENT)),
    T.StructField("username", T.StringType()),
    T.StructField("verified", T.BooleanType()),
])

# Raw dump lines as they land: one JSON text per row.
DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# A landed line's post object.  Every field is read as its raw JSON text first,
# so that validation can tell an integer from '1.2k' and a string from a number.
LINE_FIELDS = [
    "id", "creator", "username", "datatype", "body", "createdAt", "createdAtformatted",
    "lastseents", "upvotes", "comments", "impressions", "reposts", "followers", "following",
    "verified", "sensitive", "hashtags", "urls",
]

LINE_TEXT_FIELDS = ["id", "creator", "username", "datatype", "body", "createdAt",
                    "createdAtformatted", "lastseents"]
LINE_COUNT_FIELDS = ["upvotes", "comments", "impressions", "reposts", "followers", "following"]
LINE_FLAG_FIELDS = ["verified", "sensitive"]

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DecimalType(4, 2)),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("target_mode", T.StringType()),
    T.StructField("train_share", T.DoubleType()),
    T.StructField("params", T.StringType()),
    T.StructField("random_state", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# Records scraped in other regions, in several languages.
REGIONAL_DUMP = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("lastseents", T.StringType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("username", T.StringType()),
])

LANGUAGE_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("language", T.StringType()),
])

TABLE_SCHEMAS = {
    "post_dump": POST_DUMP,
    "dump_lines": DUMP_LINES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "model_runs": MODEL_RUNS,
    "score_log": SCORE_LOG,
    "regional_dump": REGIONAL_DUMP,
    "language_words": LANGUAGE_WORDS,
}
