"""Who talks with whom: the discussion under each post, and the attention authors get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.operators.text import sentiment
from buzzline.plans.factors import latest_state
from buzzline.plans.text import BODY_SENTIMENT_SQL
from buzzline.session import save_rows
from buzzline.sources import tables

# Share of its influence that an author passes on to those it comments on.
PASSED_ON = 0.85
# Influence may still miss this share of its total when the sums end.
TOLERANCE = 1e-9
# Steps of influence worked out in one job.
STEPS = 5


def discussion_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with the number, authors and mean sentiment of the comments in its conversation.

    Comments are summed per conversation and author first, so a thread that holds much of the
    dump never fills one task."""
    records = save_rows(latest_state(tables.post_dump(spark, folder), "upvotes", "createdAt", "creator", "datatype",
                                     "conversation", "body"))
    posts = records.where("datatype = 'posts'").select("id", "creator", "upvotes")
    comments = records.where("datatype = 'comments'").select("conversation", F.col("creator").alias("by"), "body")
    spoken = (sentiment(comments, "body", tables.sentiment_lexicon(spark, folder), "mood").groupBy("conversation", "by")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("mood").cast("double")).alias("mood")))
    own = F.col("by").eqNullSafe(F.col("creator"))
    threads = (spoken.join(posts.select(F.col("id").alias("conversation"), "creator"), "conversation").groupBy("conversation")
               .agg(F.sum("n").alias("n_comments"), F.count(F.when(~own, F.col("by"))).alias("n_commenters"),
                    F.sum(F.when(own, F.col("n")).otherwise(0)).alias("n_own"), (F.sum("mood") / F.sum("n")).alias("avg_sentiment")))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_comments", "n_commenters", "n_own")]
    return posts.join(threads.withColumnRenamed("conversation", "id"), "id", "left").select(
        "id", "creator", "upvotes", *counts, "avg_sentiment")


def spread_influence(authors: DataFrame, votes: DataFrame) -> DataFrame:
    """(creator, influence) for votes (voter, creator, votes) among ``authors`` (creator).

    Everyone has the same share of its own and passes PASSED_ON of its influence on, by votes;
    those without votes pass it on to all.  What goes to all only scales the result, so it is
    left out of the sums and made up for at the end, when all influence is scaled to 1.
    """
    given = votes.groupBy("voter").agg(F.sum("votes").alias("given"))
    links = save_rows(votes.join(given, "voter").select("voter", "creator", (PASSED_ON * F.col("votes") / F.col("given")).alias("share")))
    start = authors.select("creator", F.lit(1.0).alias("x"))
    influence, total, gained = start, authors.count(), float("inf")
    # Each step gains less than the one before, by PASSED_ON at least.
    while gained / STEPS * PASSED_ON / (1 - PASSED_ON) > TOLERANCE * total:
        for _ in range(STEPS):
            passed = links.join(influence.withColumnRenamed("creator", "voter"), "voter")
            influence = (start.union(passed.select("creator", F.col("share") * F.col("x")))
                         .groupBy("creator").agg(F.sum("x").alias("x")))
        influence = save_rows(influence)
        before, total = total, influence.agg(F.coalesce(F.sum("x"), F.lit(0.0))).first()[0]
        gained = total - before
    return influence.select("creator", (F.col("x") / F.lit(float(total or 1))).alias("influence"))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Authors with the comments they got from and gave to others, and the influence that follows."""
    records = save_rows(latest_state(tables.post_dump(spark, folder), "upvotes", "createdAt", "creator", "datatype", "parent"))
    authors = save_rows(records.select("creator").distinct())
    votes = save_rows(records.where("datatype = 'comments'").select(F.col("creator").alias("voter"), F.col("parent").alias("id"))
                      .join(records.select("id", "creator"), "id").where("voter <> creator")
                      .groupBy("voter", "creator").agg(F.count(F.lit(1)).alias("votes")))
    received = votes.groupBy("creator").agg(F.sum("votes").alias("votes_received"))
    given = votes.groupBy(F.col("voter").alias("creator")).agg(F.sum("votes").alias("votes_given"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("votes_received", "votes_given")]
    return (spread_influence(authors, votes).join(received, "creator", "left").join(given, "creator", "left")
            .select("creator", *counts, "influence"))


DISCUSSION_FEATURES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastseents DESC, upvotes DESC NULLS LAST, createdAt DESC, creator DESC,
                               datatype DESC NULLS LAST, conversation DESC NULLS LAST, body DESC NULLS LAST) AS k
  FROM post_dump),
records AS (SELECT * FROM ranked WHERE k = 1),
bodies AS (SELECT DISTINCT coalesce(body, '') AS body FROM records),
moods AS ({BODY_SENTIMENT_SQL}),
comments AS (SELECT conversation, creator, sentiment_score FROM records r JOIN moods m ON m.body = coalesce(r.body, '')
             WHERE datatype = 'comments')
SELECT p.id, p.creator, p.upvotes, count(c.conversation) AS n_comments,
       count(DISTINCT c.creator) FILTER (WHERE c.creator <> p.creator) AS n_commenters,
       count(*) FILTER (WHERE c.creator = p.creator) AS n_own, avg(c.sentiment_score) AS avg_sentiment
FROM records p LEFT JOIN comments c ON c.conversation = p.id
WHERE p.datatype = 'posts'
GROUP BY p.id, p.creator, p.upvotes
"""
