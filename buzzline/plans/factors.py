"""What goes with popularity: attributes, words and an author's track record; and a
profile of every column of a dump."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzline.functions.text import words
from buzzline.operators.clean import drop_columns
from buzzline.operators.reshape import flatten
from buzzline.plans.posts import only_posts
from buzzline.session import save_rows
from buzzline.sources import tables

POPULAR_UPVOTES = 100


def _scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    return only_posts(tables.post_dump(spark, folder)).where("upvotes >= 0")


# ---------------------------------------------------------------- attributes

def _factor_columns() -> dict[str, Column]:
    def length(name: str) -> Column:
        return F.coalesce(F.size(name), F.lit(0))

    counts = ["impressions", "reposts", "followers", "following", "posts"]
    flags = ["verified", "sensitive", "article"]
    return {
        "comments": F.when(F.col("comments") != -1, F.col("comments")),
        **{name: F.col(name) for name in counts},
        "controversy": F.nanvl("controversy", F.lit(None).cast("double")),
        **{name: F.col(name).cast("int") for name in flags},
        "n_hashtags": F.when(F.col("hashtags").isNull(), 0).otherwise(length("hashtags")),
        "n_links": F.when(F.col("links").isNull(), 0).otherwise(length("links")),
        "n_urls": F.when(F.col("urls").isNull(), 0).otherwise(length("urls")),
        "n_words": F.when(F.col("body").isNull(), 0).otherwise(F.size(words("body"))),
    }


def _with_ranks(cells: DataFrame, value: str, out: str) -> DataFrame:
    """cells (feature, value, n) with the mean rank of the rows that share the value.

    Ranks run on from one feature to the next, which shifts a feature's ranks by a
    constant and leaves correlations as they are.  The distinct values are range
    partitioned and saved; each range adds the rows of the ranges before it, so no
    feature is ranked in one task.
    """
    totals = cells.groupBy("feature", value).agg(F.sum("n").alias("_rows"))
    ranged = save_rows(totals.repartitionByRange("feature", value).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.sum("_rows").alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy("feature", value)
    ranks = ranged.join(F.broadcast(starts), "_range").select(
        "feature", value, (F.col("_start") + F.sum("_rows").over(within) - (F.col("_rows") - 1) / 2).alias(out))
    return cells.join(ranks, ["feature", value])


def upvote_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Rank correlation of each post and author attribute with upvotes."""
    factors = _factor_columns()
    rows = _scored_posts(spark, folder).select("upvotes", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), c.cast("double").alias("value")) for name, c in factors.items()])).alias("f"))
    cells = save_rows(rows.where("f.value is not null").groupBy("f.feature", "f.value", "upvotes").agg(F.count(F.lit(1)).alias("n")))
    ranked = _with_ranks(_with_ranks(cells, "value", "x"), "upvotes", "y")
    n = F.col("n")
    means = ranked.groupBy("feature").agg((F.sum(F.col("x") * n) / F.sum(n)).alias("_x"), (F.sum(F.col("y") * n) / F.sum(n)).alias("_y"))
    x, y = F.col("x") - F.col("_x"), F.col("y") - F.col("_y")
    sums = ranked.join(F.broadcast(means), "feature").groupBy("feature").agg(
        F.sum(n).alias("n"), F.sum(n * x * y).alias("_xy"), F.sum(n * x * x).alias("_xx"), F.sum(n * y * y).alias("_yy"),
        F.min("value").alias("_v0"), F.max("value").alias("_v1"), F.min("upvotes").alias("_u0"), F.max("upvotes").alias("_u1"))
    varied = (F.col("_v0") < F.col("_v1")) & (F.col("_u0") < F.col("_u1"))
    names = spark.createDataFrame([(name,) for name in factors], "feature string")
    return F.broadcast(names).join(sums, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).alias("n"),
        F.when(varied, F.col("_xy") / F.sqrt(F.col("_xx") * F.col("_yy"))).alias("rank_correlation"))


# ---------------------------------------------------------------- words

def popular_post_words(spark: SparkSession, folder: str, popular: int = POPULAR_UPVOTES) -> DataFrame:
    """How much likelier each word is in popular posts than in others, as log odds."""
    rows = _scored_posts(spark, folder).select((F.col("upvotes") >= popular).cast("long").alias("p"), "body")
    n_popular, n_all = rows.agg(F.coalesce(F.sum("p"), F.lit(0)), F.count(F.lit(1))).first()
    seen = rows.select("p", F.explode(F.array_distinct(words("body"))).alias("word"))
    counts = seen.groupBy("word").agg(F.sum("p").alias("n_popular"), F.sum(1 - F.col("p")).alias("n_other"))

    def log_odds(n: str, total: int) -> Column:
        return F.log((F.col(n) + 0.5) / (F.lit(total) - F.col(n) + 0.5))

    return counts.withColumn("log_odds", log_odds("n_popular", n_popular) - log_odds("n_other", n_all - n_popular))


# ---------------------------------------------------------------- authors

def latest_state(records: DataFrame, *values: str) -> DataFrame:
    """One row per id with the named values: the state seen last, ties to greater upvotes, then
    to greater values in the order given; nulls are lowest."""
    order = dict.fromkeys(["lastseents", "upvotes", *values])
    return records.groupBy("id").agg(F.max(F.struct(*order)).alias("_b")).select("id", *[f"_b.{name}" for name in values])


def author_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with the number and mean upvotes of its author's earlier posts."""
    return author_history(latest_state(only_posts(tables.post_dump(spark, folder)), "createdAt", "creator", "upvotes"))


def author_history(posts: DataFrame) -> DataFrame:
    """Posts (id, creator, createdAt, upvotes) with ``n_earlier`` and ``avg_upvotes_earlier``.

    An author's posts are summed per day first; a post then adds the days before to the
    posts before it on its own day, so even the busiest account never fills one task.
    """
    posts = posts.withColumn("_day", F.substring("createdAt", 1, 8))
    scored = F.when(F.col("upvotes") >= 0, F.col("upvotes"))
    figures = {"_n": F.count(F.lit(1)), "_scored": F.count(scored), "_sum": F.coalesce(F.sum(scored), F.lit(0))}
    before_day = Window.partitionBy("creator").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    moments = posts.groupBy("creator", "_day", "createdAt").agg(*[f.alias(name) for name, f in figures.items()])
    days = moments.groupBy("creator", "_day").agg(*[F.sum(name).alias(name) for name in figures]).select(
        "creator", "_day", *[F.coalesce(F.sum(name).over(before_day), F.lit(0)).alias(f"{name}_days") for name in figures])
    before = Window.partitionBy("creator", "_day").orderBy("createdAt").rowsBetween(Window.unboundedPreceding, -1)
    within = moments.select("creator", "_day", "createdAt",
                            *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_today") for name in figures])
    earlier = within.join(days, ["creator", "_day"]).select(
        "creator", "createdAt", *[(F.col(f"{name}_days") + F.col(f"{name}_today")).alias(name) for name in figures])
    # Posts without an author have no earlier posts and match nothing here.
    return posts.join(earlier, ["creator", "createdAt"], "left").select(
        "id", "creator", "createdAt", "upvotes", F.coalesce("_n", F.lit(0)).alias("n_earlier"),
        F.when(F.col("_scored") > 0, F.col("_sum") / F.col("_scored")).alias("avg_upvotes_earlier"))


# ---------------------------------------------------------------- column profile

def profile_columns(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Type, missing values and approximate distinct values of every flattened column.

    Values are counted where they stand, not in flat rows: once per record, or once per
    element of their array."""
    dump = tables.post_dump(spark, folder)
    arrays = [f.name for f in dump.schema if isinstance(f.dataType, T.ArrayType)]
    parts = [drop_columns(dump, arrays)] + [flatten(dump.select(F.explode(name).alias(name))) for name in arrays]
    values = []
    for part in parts:
        cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                          F.when(F.col(f.name).isNotNull(), F.xxhash64(f.name)).alias("value")) for f in part.schema]
        values.append(part.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*"))
    return reduce(DataFrame.union, values).groupBy("column_name", "type").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.approx_count_distinct("value", rsd).alias("distinct_approx"))


POPULAR_POST_WORDS_SQL = r"""
WITH rows AS (SELECT row_number() OVER () AS r, upvotes >= 100 AS p, body FROM post_dump WHERE datatype = 'posts' AND upvotes >= 0),
seen AS (SELECT DISTINCT r, p, lower(w) AS word
         FROM (SELECT r, p, unnest(regexp_split_to_array(body, '[^A-Za-z0-9_]+')) AS w FROM rows WHERE body IS NOT NULL) WHERE w <> ''),
counts AS (SELECT word, count(*) FILTER (WHERE p) AS n_popular, count(*) FILTER (WHERE NOT p) AS n_other FROM seen GROUP BY word),
totals AS (SELECT count(*) FILTER (WHERE p) AS a, count(*) FILTER (WHERE NOT p) AS b FROM rows)
SELECT word, n_popular, n_other,
       ln((n_popular + 0.5) / (a - n_popular + 0.5)) - ln((n_other + 0.5) / (b - n_other + 0.5)) AS log_odds
FROM counts, totals
"""

AUTHOR_HISTORY_SQL = """
WITH ranked AS (
  SELECT id, creator, createdAt, upvotes,
         row_number() OVER (PARTITION BY id ORDER BY lastseents DESC, upvotes DESC NULLS LAST, createdAt DESC, creator DESC) AS k
  FROM post_dump WHERE datatype = 'posts'),
posts AS (SELECT * FROM ranked WHERE k = 1)
SELECT p.id, p.creator, p.createdAt, p.upvotes, count(e.id) AS n_earlier,
       avg(e.upvotes) FILTER (WHERE e.upvotes >= 0) AS avg_upvotes_earlier
FROM posts p LEFT JOIN posts e ON e.creator = p.creator AND e.createdAt < p.createdAt
GROUP BY p.id, p.creator, p.createdAt, p.upvotes
"""
