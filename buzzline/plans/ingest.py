"""Landing raw dump lines, keeping one current state per post, and CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import array_text
from buzzline.plans.posts import COUNTER_ROWS_SQL, FEATURES_TEXT_SQL, counter_rows, only_posts
from buzzline.sources import csv_io, tables
from buzzline.sources.dump_lines import split_lines

UNION_COLUMNS = ["id", "creator", "datatype", "body", "createdAt", "lastseents", "upvotes", "comments",
                 "impressions", "reposts", "followers", "following", "verified", "sensitive", "hashtags"]

CURRENT_COLUMNS = ["id", "lastseents", "source", "upvotes", "comments", "impressions", "reposts"]


def ingest_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed lines parsed with the fixed post schema, one row per line."""
    valid, _ = split_lines(tables.dump_lines(spark, folder))
    return valid


def quarantine_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that failed validation, with their origin and the reason."""
    _, bad = split_lines(tables.dump_lines(spark, folder))
    return bad


def _append_new(df: DataFrame, path: str, key: str) -> int:
    """Append rows whose ``key`` the Parquet table at ``path`` does not hold yet."""
    spark = df.sparkSession
    fresh = df
    if os.path.exists(path) or _exists(spark, path):
        fresh = df.join(spark.read.parquet(path).select(key), key, "left_anti")
    fresh.write.mode("append").parquet(path)
    return 0


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ingest_to_tables(lines: DataFrame, posts_path: str, quarantine_path: str) -> None:
    """Append valid lines to the posts table and invalid ones to the quarantine table.

    Lines already present (by line_id) are skipped, so rerunning over the same
    lines adds nothing twice.
    """
    valid, bad = split_lines(lines)
    _append_new(valid, posts_path, "line_id")
    _append_new(bad, quarantine_path, "line_id")


def union_shards(dump: DataFrame, lines_valid: DataFrame) -> DataFrame:
    """Dump records and landed post lines as one bag of rows, tagged by source."""
    old = dump.select(F.lit("dump").alias("source"), *UNION_COLUMNS)
    new = lines_valid.select(F.lit("lines").alias("source"), *UNION_COLUMNS)
    return old.unionByName(new)


def union_dump_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Old dump shards and newly landed lines read as one table of post records."""
    return union_shards(tables.post_dump(spark, folder), ingest_dump_lines(spark, folder))


def candidates(dump: DataFrame | None, lines_valid: DataFrame | None) -> DataFrame:
    """Post states competing to be current: (id, rank struct, values).

    The rank orders candidates of one id: greater lastseents first (null least),
    then a landed line over a dump row, a greater line_id over a smaller one, and
    between dump rows greater upvotes, comments, impressions, reposts (nulls least).
    """
    parts = []
    if dump is not None:
        d = only_posts(dump)
        parts.append(d.select("id", "lastseents", F.lit(0).alias("_is_line"),
                              F.lit(None).cast("long").alias("_line_id"), F.lit("dump").alias("source"),
                              "upvotes", "comments", "impressions", "reposts"))
    if lines_valid is not None:
        v = only_posts(lines_valid)
        parts.append(v.select("id", "lastseents", F.lit(1).alias("_is_line"),
                              F.col("line_id").alias("_line_id"), F.lit("lines").alias("source"),
                              "upvotes", "comments", "impressions", "reposts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_states(cands: DataFrame) -> DataFrame:
    """One row per id: the greatest candidate by its rank.

    The max over a struct aggregates partially, so a post re-scraped many times
    is reduced inside each task before the shuffle, and applying the same
    candidates twice changes nothing.
    """
    best = F.max(F.struct("lastseents", "_is_line", "_line_id", "upvotes", "comments", "impressions",
                          "reposts", "source")).alias("_b")
    return (cands.groupBy("id").agg(best)
            .select("id", *[F.col(f"_b.{c}").alias(c) for c in CURRENT_COLUMNS[1:]],
                    F.col("_b._is_line").alias("_is_line"), F.col("_b._line_id").alias("_line_id")))


def merge_rescraped(dump: DataFrame, lines_valid: DataFrame) -> DataFrame:
    return current_states(candidates(dump, lines_valid)).select(*CURRENT_COLUMNS)


def merge_rescraped_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One current state per post id across old shards and newly landed lines."""
    return merge_rescraped(tables.post_dump(spark, folder), ingest_dump_lines(spark, folder))


def export_posts_csv(spark: SparkSession, folder: str, output: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Dump records written as a headed CSV folder in parallel and read back as text."""
    rows = tables.post_dump(spark, folder).select("id", "body", "createdAtformatted", "upvotes", "comments")
    return csv_io.round_trip(rows, output, mode, name="posts")


def export_predictions_csv(spark: SparkSession, folder: str, output: str | None = None,
                           mode: str = "errorifexists") -> DataFrame:
    """Model input rows with feature vectors rendered as text, exported and read back."""
    rows = counter_rows(tables.post_dump(spark, folder)).select("id", "features", "label_bin")
    return csv_io.round_trip(csv_io.render_vectors(rows), output, mode, name="predictions")


def export_prediction_column(spark: SparkSession, folder: str, run_id: int | None = None,
                             output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """One run's predictions alone, headed test_predicted_upvotes, exported and read back.

    Without ``run_id`` the run with the smallest id in the score log is taken.
    """
    log = tables.score_log(spark, folder)
    if run_id is None:
        run_id = log.agg(F.min("run_id").alias("r")).first()["r"]
    rows = log.where(F.col("run_id") == F.lit(run_id)).select(
        F.col("prediction").alias("test_predicted_upvotes"))
    return csv_io.round_trip(rows, output, mode, name="prediction-column")




# A landed line is a valid post record when it is one JSON object with a non-empty
# string id, integer counters, boolean flags, an array of strings as hashtags and
# an array of objects as urls (each of these may also be absent or null).
_LINE_CHECKS_SQL = """
WITH parsed AS (SELECT * FROM dump_lines WHERE json_valid(line)),
typed AS (
  SELECT line_id, line,
         json_type(line) AS top, json_type(line, '$.id') AS id_type, json_extract_string(line, '$.id') AS id_text,
         list_transform(['$.upvotes', '$.comments', '$.impressions', '$.reposts', '$.followers', '$.following'],
                        lambda p: json_type(line, p) IS NULL OR json_type(line, p) = 'NULL'
                                  OR (json_type(line, p) IN ('BIGINT', 'UBIGINT')
                                      AND try_cast(json_extract_string(line, p) AS BIGINT) IS NOT NULL)) AS counts_ok,
         list_transform(['$.verified', '$.sensitive'],
                        lambda p: coalesce(json_type(line, p), 'NULL') IN ('NULL', 'BOOLEAN')) AS flags_ok,
         coalesce(json_type(line, '$.hashtags'), 'NULL') AS tags_type, json_type(line, '$.hashtags[*]') AS tag_types,
         coalesce(json_type(line, '$.urls'), 'NULL') AS urls_type, json_type(line, '$.urls[*]') AS url_types
  FROM parsed WHERE json_type(line) = 'OBJECT'
)
SELECT line_id FROM typed
WHERE id_type = 'VARCHAR' AND id_text <> ''
  AND list_bool_and(counts_ok) AND list_bool_and(flags_ok)
  AND (tags_type = 'NULL' OR (tags_type = 'ARRAY' AND len(list_filter(tag_types, lambda t: t <> 'VARCHAR')) = 0))
  AND (urls_type = 'NULL' OR (urls_type = 'ARRAY' AND len(list_filter(url_types, lambda t: t <> 'OBJECT')) = 0))
"""

INGEST_DUMP_LINES_SQL = f"""
SELECT d.line_id,
       json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.creator') AS creator,
       json_extract_string(line, '$.username') AS username, json_extract_string(line, '$.datatype') AS datatype,
       json_extract_string(line, '$.body') AS body, json_extract_string(line, '$.createdAt') AS createdAt,
       json_extract_string(line, '$.createdAtformatted') AS createdAtformatted,
       json_extract_string(line, '$.lastseents') AS lastseents,
       CAST(json_extract_string(line, '$.upvotes') AS BIGINT) AS upvotes,
       CAST(json_extract_string(line, '$.comments') AS BIGINT) AS comments,
       CAST(json_extract_string(line, '$.impressions') AS BIGINT) AS impressions,
       CAST(json_extract_string(line, '$.reposts') AS BIGINT) AS reposts,
       CAST(json_extract_string(line, '$.followers') AS BIGINT) AS followers,
       CAST(json_extract_string(line, '$.following') AS BIGINT) AS following,
       CAST(json_extract_string(line, '$.verified') AS BOOLEAN) AS verified,
       CAST(json_extract_string(line, '$.sensitive') AS BOOLEAN) AS sensitive,
       CASE WHEN json_type(line, '$.hashtags') = 'ARRAY'
            THEN list_transform(json_extract(line, '$.hashtags[*]'), lambda t: json_extract_string(t, '$')) END
         AS hashtags,
       CASE WHEN json_type(line, '$.urls') = 'ARRAY'
            THEN list_transform(json_extract(line, '$.urls[*]'), lambda u: json_extract_string(u, '$.domain')) END
         AS url_domains
FROM dump_lines d JOIN ({_LINE_CHECKS_SQL}) ok USING (line_id)
"""

QUARANTINE_LINE_IDS_SQL = f"""
SELECT line_id FROM dump_lines WHERE line_id NOT IN ({_LINE_CHECKS_SQL})
"""

UNION_DUMP_SHARDS_SQL = f"""
SELECT 'dump' AS source, {", ".join(UNION_COLUMNS)} FROM post_dump
UNION ALL
SELECT 'lines' AS source, {", ".join(UNION_COLUMNS)} FROM ({INGEST_DUMP_LINES_SQL})
"""

MERGE_RESCRAPED_POSTS_SQL = f"""
WITH c AS (
  SELECT id, lastseents, 0 AS is_line, CAST(NULL AS BIGINT) AS line_id, 'dump' AS source,
         upvotes, comments, impressions, reposts
  FROM post_dump WHERE datatype = 'posts'
  UNION ALL
  SELECT id, lastseents, 1, line_id, 'lines', upvotes, comments, impressions, reposts
  FROM ({INGEST_DUMP_LINES_SQL}) WHERE datatype = 'posts'
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY lastseents DESC NULLS LAST, is_line DESC, line_id DESC NULLS LAST, upvotes DESC NULLS LAST,
               comments DESC NULLS LAST, impressions DESC NULLS LAST, reposts DESC NULLS LAST) AS rn
  FROM c
)
SELECT id, lastseents, source, upvotes, comments, impressions, reposts FROM ranked WHERE rn = 1
"""


EXPORT_POSTS_CSV_SQL = """
SELECT id, body, createdAtformatted, CAST(upvotes AS VARCHAR) AS upvotes, CAST(comments AS VARCHAR) AS comments
FROM post_dump
"""

EXPORT_PREDICTIONS_CSV_SQL = f"""
SELECT id, {FEATURES_TEXT_SQL} AS features, CAST(label_bin AS VARCHAR) AS label_bin
FROM ({COUNTER_ROWS_SQL})
"""
