"""Hashtag and domain jobs: hot topics and the engagement they draw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import clean_domain
from buzzline.operators.ranking import top_k
from buzzline.plans.posts import only_posts
from buzzline.sources import tables

# Leading and trailing whitespace, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Tags that the heavy-hitter sketch tracks; its error is about 3.5 / 16,384 of all uses.
HEAVY_HITTER_COUNTERS = 10_000
# Tags asked of the sketch, more than are shown, so that ties at the end are ordered by tag.
SKETCH_ANSWERS = 200


def row_tags(hashtags: Column | str = "hashtags") -> Column:
    """A row's distinct tags: lower-cased and trimmed; null, empty and 'null' skipped."""
    c = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    cleaned = F.transform(c, lambda t: F.regexp_replace(F.lower(t), _EDGE_SPACE, ""))
    kept = F.filter(cleaned, lambda t: t.isNotNull() & (t != F.lit("")) & (t != F.lit("null")))
    return F.array_distinct(kept)


def _scored(upvotes: str = "upvotes") -> Column:
    return F.col(upvotes).isNotNull() & (F.col(upvotes) >= 0)


def engagement(df: DataFrame, key: str) -> DataFrame:
    """n_rows, n_scored (upvotes known and not negative) and their mean upvotes per key."""
    scored = _scored()
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(scored, True)).alias("n_scored"),
        F.avg(F.when(scored, F.col("upvotes"))).alias("avg_upvotes"))


def post_tags(dump: DataFrame) -> DataFrame:
    """(tag, upvotes): one row per post record and distinct tag it carries."""
    return only_posts(dump).select(F.explode(row_tags("hashtags")).alias("tag"), "upvotes")


def top_hashtags(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` tags carried by the most post records, case-insensitively."""
    counts = post_tags(tables.post_dump(spark, folder)).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k(counts, [F.col("n_rows").desc(), F.col("tag").asc()], k, "rank")
    return ranked.select(F.col("rank").cast("int"), "tag", "n_rows")


def hashtag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Mean upvotes of post records per tag."""
    return engagement(post_tags(tables.post_dump(spark, folder)), "tag")


def domain_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Mean upvotes of post records per cleaned linked domain; no link is 'No link'."""
    posts = only_posts(tables.post_dump(spark, folder))
    domains = F.array_distinct(F.transform("urls", lambda u: clean_domain(u["domain"])))
    rows = posts.select(
        F.explode(F.when(F.coalesce(F.size("urls"), F.lit(0)) > 0, domains)
                  .otherwise(F.array(F.lit("No link")))).alias("domain"), "upvotes")
    return engagement(rows, "domain")


def distinct_creators_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct creators and lower-cased hashtags per month of posting, one pass.

    HyperLogLog++ sketches with relative standard deviation ``rsd`` are merged per
    month, so memory per month is fixed however many rows it has.
    """
    dump = tables.post_dump(spark, folder).where(F.col("createdAt").isNotNull())
    rows = dump.select(F.substring("createdAt", 1, 6).alias("month"), "creator",
                       F.explode_outer(F.transform("hashtags", lambda t: F.lower(t))).alias("tag"))
    return rows.groupBy("month").agg(
        F.approx_count_distinct("creator", rsd).alias("creators"),
        F.approx_count_distinct("tag", rsd).alias("hashtags"))


def top_hashtags_approx(spark: SparkSession, folder: str, k: int = 20,
                        counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Estimated top ``k`` tags from a mergeable heavy-hitter sketch of fixed size.

    The sketch forgets tags that are rarer than its error, so where most tags are
    equally rare it may name fewer than ``k``.  The places left are then filled with
    other tags, each estimated at 1, which is within the same error.
    """
    tags = post_tags(tables.post_dump(spark, folder)).select("tag")
    sketch = F.expr(f"approx_top_k(tag, {min(SKETCH_ANSWERS, counters)}, {counters})")
    found = tags.agg(sketch.alias("top")).select(F.inline("top").alias("tag", "est_rows")).collect()
    found = sorted(((r["tag"], r["est_rows"]) for r in found), key=lambda r: (-r[1], r[0].encode()))[:k]
    if len(found) < k:
        others = tags.where(~F.col("tag").isin([tag for tag, _ in found])).distinct()
        found += [(r["tag"], 1) for r in others.orderBy("tag").limit(k - len(found)).collect()]
        found.sort(key=lambda r: (-r[1], r[0].encode()))
    return spark.createDataFrame([(i + 1, *row) for i, row in enumerate(found)], "rank int, tag string, est_rows long")


POST_TAGS_SQL = r"""
SELECT DISTINCT _row, tag, upvotes FROM (
  SELECT _row, upvotes,
         regexp_replace(lower(unnest(hashtags)), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS tag
  FROM (SELECT row_number() OVER () AS _row, hashtags, upvotes FROM post_dump WHERE datatype = 'posts')
) WHERE tag IS NOT NULL AND tag <> '' AND tag <> 'null'
"""

TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, tag) AS INTEGER) AS rank, tag, n_rows
FROM (SELECT tag, count(*) AS n_rows FROM ({POST_TAGS_SQL}) GROUP BY tag)
ORDER BY n_rows DESC, tag LIMIT 20
"""

HASHTAG_ENGAGEMENT_SQL = f"""
SELECT tag, count(*) AS n_rows, count(*) FILTER (WHERE upvotes >= 0) AS n_scored,
       avg(upvotes) FILTER (WHERE upvotes >= 0) AS avg_upvotes
FROM ({POST_TAGS_SQL}) GROUP BY tag
"""

DOMAIN_ENGAGEMENT_SQL = """
WITH posts AS (SELECT row_number() OVER () AS _row, urls, upvotes FROM post_dump WHERE datatype = 'posts'),
domains AS (
  SELECT DISTINCT _row, upvotes,
         CASE WHEN d IS NULL OR d = '' THEN 'No link' ELSE d END AS domain
  FROM (SELECT _row, upvotes,
               regexp_replace(unnest(urls).domain, 'media[0-9]*.gifhost.example', 'media0.gifhost.example', 'g') AS d
        FROM posts WHERE len(urls) > 0)
  UNION ALL
  SELECT _row, upvotes, 'No link' FROM posts WHERE urls IS NULL OR len(urls) = 0
)
SELECT domain, count(*) AS n_rows, count(*) FILTER (WHERE upvotes >= 0) AS n_scored,
       avg(upvotes) FILTER (WHERE upvotes >= 0) AS avg_upvotes
FROM domains GROUP BY domain
"""
