"""Approximate results stay within their bounds and keep every row they promise."""

import pytest
from pyspark.sql import functions as F

from buzzline.plans import factors, profile, text, topics
from buzzline.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_approximate_top_tags(spark, folder, request):
    path = request.getfixturevalue(folder)
    exact = {r.tag: r.n for r in topics.post_tags(tables.post_dump(spark, path)).groupBy("tag").agg(F.count("*").alias("n")).collect()}
    total, rows = sum(exact.values()), topics.top_hashtags_approx(spark, path).orderBy("rank").collect()
    assert len(rows) == len({r.tag for r in rows}) == min(20, len(exact))
    assert all(abs(r.est_rows - exact[r.tag]) <= max(1, 0.001 * total) for r in rows)


def test_places_are_filled_when_all_tags_are_equally_rare(spark, tmp_path):
    tags = spark.range(50_000).select(F.array(F.concat(F.lit("t"), F.col("id").cast("string"))).alias("hashtags"),
                                      F.lit("posts").alias("datatype"), F.lit(1).cast("long").alias("upvotes"))
    tags.write.parquet(str(tmp_path / "post_dump.parquet"))
    rows = topics.top_hashtags_approx(spark, str(tmp_path)).collect()
    assert len({r.tag for r in rows}) == 20 and all(0 < r.est_rows <= 51 for r in rows)


def test_quantiles_outliers_and_distinct_counts(spark, sf01):
    dump = tables.post_dump(spark, sf01)
    kept = profile.remove_upvote_outliers(spark, sf01).count()
    scored = dump.where("datatype = 'posts' and upvotes is not null").count()
    assert 0.95 * scored <= kept <= scored
    exact = {r.month: r.n for r in dump.groupBy(F.substring("createdAt", 1, 6).alias("month")).agg(F.countDistinct("creator").alias("n")).collect()}
    for r in topics.distinct_creators_approx(spark, sf01).collect():
        assert abs(r.creators - exact[r.month]) <= max(2, 0.05 * exact[r.month])


def test_column_profile(spark, sf001):
    dump = tables.post_dump(spark, sf001)
    rows = {r.column_name: r for r in factors.profile_columns(spark, sf001).collect()}
    for name in ("body", "upvotes", "verified", "creator"):
        exact = dump.agg(F.count("*"), F.count_if(F.col(name).isNull()), F.countDistinct(name)).first()
        assert (rows[name].n_values, rows[name].n_null) == tuple(exact)[:2]
        assert abs(rows[name].distinct_approx - exact[2]) <= 0.05 * exact[2]
    elements = dump.select(F.explode("urls").alias("u"))
    assert (rows["urls_domain"].n_values, rows["urls_domain"].n_null) == tuple(elements.agg(F.count("*"), F.sum(F.col("u.domain").isNull().cast("int"))).first())


def test_rank_correlations_agree_with_pandas(spark, sf001):
    rows = {r.feature: r for r in factors.upvote_factors(spark, sf001).collect()}
    posts = tables.post_dump(spark, sf001).where("datatype = 'posts' and upvotes >= 0").select("upvotes", "followers", "reposts").toPandas()
    for name in ("followers", "reposts"):
        own = posts[[name, "upvotes"]].dropna()
        assert rows[name].n == len(own)
        assert rows[name].rank_correlation == pytest.approx(own[name].rank().corr(own.upvotes.rank()), abs=1e-9)


def test_stop_words_are_the_only_words_missing(spark, sf001):
    every = {r.word: r["count"] for r in text.word_counts(spark, sf001).collect()}
    kept = {r.word: r["count"] for r in text.stop_word_removal(spark, sf001).collect()}
    assert kept.items() <= every.items() and "the" not in kept
