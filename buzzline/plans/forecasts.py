"""Will a forest work on posts it hasn't seen: posts before anyone reads them, newly landed
posts that may look different, and popular posts that are rare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import bin_upvotes, encode_flag, uniform
from buzzline.functions.text import words
from buzzline.operators import models as M
from buzzline.operators.features import assemble
from buzzline.operators.ranking import running_sums
from buzzline.operators.text import sentiment
from buzzline.plans.factors import author_history, latest_state
from buzzline.plans.ingest import INGEST_DUMP_LINES_SQL
from buzzline.plans.models import RunResult
from buzzline.plans.posts import counter_rows, only_posts
from buzzline.session import save_rows
from buzzline.sources import tables
from buzzline.sources.dump_lines import split_lines

# Known before a post is seen, in slot order.
EARLY_FEATURES = ["followers", "following", "verified", "n_earlier", "avg_upvotes_earlier", "hour", "n_hashtags", "n_urls",
                  "n_words", "sentiment_score"]
COUNTS = ["comments", "followers", "following", "impressions", "reposts", "upvotes"]
POPULAR_BIN = 2


def _length(name: str):
    return F.when(F.col(name).isNull(), 0).otherwise(F.size(name))


def _n_words():
    return F.when(F.col("body").isNull(), 0).otherwise(F.size(words("body")))


# ---------------------------------------------------------------- before posting

def forecast(dump: DataFrame, lexicon: DataFrame, share: float = 0.8) -> RunResult:
    """A forest trained on the earlier posts, tested on those after them.

    Posts up to the moment by which ``share`` of all posts were written train; the features are
    the author's standing and track record, the hour, and the text."""
    rows = only_posts(dump).select("id", "lastseents", "createdAt", "creator", "upvotes", "followers", "following", "verified",
                                   _length("hashtags").alias("n_hashtags"), _length("urls").alias("n_urls"), "body")
    posts = save_rows(latest_state(rows, "createdAt", "creator", "upvotes", "followers", "following", "verified", "n_hashtags",
                                   "n_urls", "body"))
    history = author_history(posts.select("id", "creator", "createdAt", "upvotes")).select("id", "n_earlier", "avg_upvotes_earlier")
    written = running_sums(posts.select(F.lit(0).alias("all"), "createdAt", F.lit(1).alias("n")), "all", "createdAt", ["n"])
    until = written.where(F.col("n") >= share * posts.count()).agg(F.min("createdAt")).first()[0]
    known = (sentiment(posts.withColumn("n_words", _n_words()), "body", lexicon, "sentiment_score").join(history, "id")
             .withColumn("verified", encode_flag("verified"))
             .withColumn("hour", F.substring("createdAt", 9, 2).cast("int"))
             .withColumn("upvote_bin", bin_upvotes("upvotes")).where("upvotes >= 0"))
    features = assemble([F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in EARLY_FEATURES], "double")
    ready = save_rows(M.vectorized(known.select("id", "createdAt", "upvote_bin", features.alias("features"))))
    train = ready.where(F.col("createdAt") <= F.lit(until)).withColumn("target", F.col("upvote_bin").cast("double"))
    model = M.fit_forest(M.in_stable_order(train, "id"), "target")
    predictions = M.predict(model, ready.where(F.col("createdAt") > F.lit(until)))
    return RunResult(predictions.select("id", "createdAt", "upvote_bin", "prediction"), model,
                     {"importances": M.importance_table(dump.sparkSession, model, EARLY_FEATURES)})


def predict_before_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted upvote bins of later posts, from what is known before anyone sees them."""
    return forecast(tables.post_dump(spark, folder), tables.sentiment_lexicon(spark, folder)).predictions


# ---------------------------------------------------------------- undersampling

def undersampling_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a forest trained on all rows and of one trained on balanced rows, over the
    same test rows; a training set without rows has no scores."""
    rows = save_rows(M.vectorized(counter_rows(tables.post_dump(spark, folder))).select("id", "upvote_bin", "label_bin", M.VECTOR))
    train, test = M.train_test(rows, "id", 0.8)
    popular = F.col("upvote_bin") >= POPULAR_BIN
    n_popular, n_all = train.agg(F.count(F.when(popular, 1)), F.count(F.lit(1))).first()
    fraction = min(1.0, 0.5 * n_popular / max(n_all - n_popular, 1))
    chosen = {"all": train, "balanced": train.where(popular | (uniform("undersample:42", "id") < F.lit(fraction)))}
    found = F.col("prediction") >= POPULAR_BIN - 0.5
    both = F.count(F.when(found & popular, 1))
    reports = []
    for name, part in chosen.items():
        n_train = part.count()
        scored = (M.predict(M.fit_forest(part, "label_bin"), test) if n_train
                  else test.withColumn("prediction", F.lit(None).cast("double")))
        reports.append(scored.agg(
            F.lit(name).alias("training_set"), F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg((F.col("prediction") - F.col("label_bin")) ** 2)).alias("rmse"),
            F.try_divide(both, F.count(F.when(popular & F.col("prediction").isNotNull(), 1))).alias("recall"),
            F.try_divide(both, F.count(F.when(found, 1))).alias("precision")))
    return reports[0].union(reports[1])


# ---------------------------------------------------------------- drift

def drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How far the distribution of each column differs between two tables of doubles: the
    greatest gap between the shares of values up to any value, and the shares missing."""
    names = old.columns
    sides = [side.select(F.lit(i).alias("side"), F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"))
                                                                     for name in names])).alias("c")).select("side", "c.*")
             for i, side in enumerate((old, new))]
    counts = {f"n_{label}": F.count(F.when(F.col("side") == i, 1)) for i, label in enumerate(("old", "new"))}
    cells = save_rows(sides[0].union(sides[1]).groupBy("feature", "value").agg(*[c.alias(name) for name, c in counts.items()]))
    sums = [F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(n))), F.lit(0)).alias(n) for n in counts]
    missing = [F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(f"n_{s}")).otherwise(0)), F.sum(f"n_{s}")).alias(f"missing_{s}")
               for s in ("old", "new")]
    features = old.sparkSession.createDataFrame([(name,) for name in names], "feature string")
    totals = F.broadcast(cells.groupBy("feature").agg(*sums, *missing))
    below = running_sums(cells.where("value is not null"), "feature", "value", list(counts)).select(
        "feature", F.col("n_old").alias("below_old"), F.col("n_new").alias("below_new"))
    gap = F.abs(F.try_divide("below_old", "n_old") - F.try_divide("below_new", "n_new"))
    gaps = below.join(totals, "feature").groupBy("feature").agg(F.max(gap).alias("gap"))
    return (F.broadcast(features).join(totals, "feature", "left").join(gaps, "feature", "left")
            .select("feature", *[F.coalesce(n, F.lit(0)).alias(n) for n in counts], "missing_old", "missing_new", "gap"))


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the posts of the dump and those that landed after it, per feature."""
    landed, _ = split_lines(tables.dump_lines(spark, folder))

    def features(posts: DataFrame, urls: str) -> DataFrame:
        known = {"comments": F.col("comments") != -1, "upvotes": F.col("upvotes") >= 0}
        columns = {name: F.when(known.get(name, F.lit(True)), F.col(name)) for name in COUNTS}
        columns |= {"n_hashtags": _length("hashtags"), "n_urls": _length(urls), "n_words": _n_words()}
        return only_posts(posts).select(*[c.cast("double").alias(name) for name, c in columns.items()])

    return drift(features(tables.post_dump(spark, folder), "urls"), features(landed, "url_domains"))


def _drift_values_sql(table: str, urls: str) -> str:
    words = "len(list_filter(regexp_split_to_array(body, '[^A-Za-z0-9_]+'), lambda w: w <> ''))"
    values = {"comments": "CASE WHEN comments <> -1 THEN comments END", "followers": "followers", "following": "following",
              "impressions": "impressions", "reposts": "reposts", "upvotes": "CASE WHEN upvotes >= 0 THEN upvotes END",
              "n_hashtags": "coalesce(len(hashtags), 0)", "n_urls": f"coalesce(len({urls}), 0)", "n_words": f"coalesce({words}, 0)"}
    return " UNION ALL ".join(f"SELECT '{name}' AS feature, CAST({value} AS DOUBLE) AS v FROM {table} WHERE datatype = 'posts'"
                              for name, value in values.items())


INPUT_DRIFT_SQL = f"""
WITH landed AS ({INGEST_DUMP_LINES_SQL}),
cells AS (
  SELECT feature, v, sum(o) AS o, sum(1 - o) AS n
  FROM (SELECT feature, v, 1 AS o FROM ({_drift_values_sql("post_dump", "urls")})
        UNION ALL SELECT feature, v, 0 FROM ({_drift_values_sql("landed", "url_domains")}))
  GROUP BY feature, v),
shares AS (
  SELECT feature, sum(o) OVER w / nullif(sum(o) OVER f, 0) AS below_old, sum(n) OVER w / nullif(sum(n) OVER f, 0) AS below_new
  FROM cells WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v), f AS (PARTITION BY feature))
SELECT feature, CAST(coalesce(sum(o) FILTER (WHERE v IS NOT NULL), 0) AS BIGINT) AS n_old,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NOT NULL), 0) AS BIGINT) AS n_new,
       coalesce(sum(o) FILTER (WHERE v IS NULL), 0) / nullif(sum(o), 0) AS missing_old,
       coalesce(sum(n) FILTER (WHERE v IS NULL), 0) / nullif(sum(n), 0) AS missing_new,
       any_value(gap) AS gap
FROM cells LEFT JOIN (SELECT feature, max(abs(below_old - below_new)) AS gap FROM shares GROUP BY feature) USING (feature)
GROUP BY feature
"""
