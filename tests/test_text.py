import math

import pytest
from pyspark.sql import functions as F

from buzzline.functions.text import words
from buzzline.operators import text as T


def test_words_ascii_only(spark):
    df = spark.createDataFrame([("café #Tag",), (None,), ("News, NEWS_2!",)], "body string")
    got = [r[0] for r in df.select(words("body")).collect()]
    assert got == [["caf", "tag"], None, ["news", "news_2"]]


def test_tokenize_edges(spark):
    df = spark.createDataFrame([("",), (" ",), ("A  b ",), (None,), ("x\ty z",)], "body string")
    got = [r.tokens for r in T.tokenize(df, "body").collect()]
    assert got == [[""], [], ["a", "", "b"], [""], ["x", "y z"]]


def test_token_buckets_match_hashing_tf(spark):
    df = spark.createDataFrame([(t,) for t in ["good", "day", "bad", "very", "news", ""]], "token string")
    got = {r.token: r.bucket for r in T.token_bucket(df, "token").collect()}
    assert got == {"good": 8, "day": 13, "bad": 16, "very": 4, "news": 13, "": 12}


def test_body_significance_golden(spark):
    df = spark.createDataFrame([(1, "good day"), (2, "bad day"), (3, "very good good news"), (4, "")],
                               "k int, body string")
    scored, model = T.significance(df, "body", "s")
    got = {r.k: r.s for r in scored.collect()}
    expected = {1: 0.733969, 2: 1.139434, 3: 2.161086, 4: 0.916291}
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert model.numDocs == 4


def test_whitespace_body_scores_zero(spark):
    df = spark.createDataFrame([(1, " "), (2, "a"), (3, None)], "k int, body string")
    got = {r.k: r.s for r in T.significance(df, "body", "s")[0].collect()}
    assert got[1] == 0.0
    assert got[3] > 0.0


def test_weighted_significance_equals_expanded_documents(spark):
    # Four tag documents: a, a, b and one untagged row that is not a document.
    docs = spark.createDataFrame([("a", 2), ("b", 1)], "hashtag string, n_docs long")
    got = {r.hashtag: r.significance for r in T.weighted_significance(docs, "hashtag", "n_docs").collect()}
    assert got["a"] == pytest.approx(math.log(4 / 3))
    assert got["b"] == pytest.approx(math.log(4 / 2))
    expanded = spark.createDataFrame([("a",), ("a",), ("b",)], "hashtag string")
    direct = {r.hashtag: r.s for r in T.significance(expanded, "hashtag", "s")[0].collect()}
    assert direct == pytest.approx(got)


LEXICON = [("good", "polarity", "0.6"), ("great", "polarity", "0.8"), ("best", "polarity", "1.0"),
           ("bad", "polarity", "-0.6"), ("stupid", "polarity", "-0.8"), ("very", "intensifier", "1.5"),
           ("not", "negator", "-0.5"), ("no", "negator", "-0.5"), ("never", "negator", "-0.5")]


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, value string").select(
        "word", "kind", F.col("value").cast("decimal(4,2)").alias("value"))


def test_sentiment_golden(spark, lexicon):
    bodies = ["good", "not good", "very bad", "not very good", "very best", "good bad", "",
              "Not GOOD!", "very", "no very very good"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.sentiment_score for r in T.sentiment(df, "body", lexicon).collect()}
    expected = {"good": 0.6, "not good": -0.3, "very bad": -0.9, "not very good": -0.45,
                "very best": 1.0, "good bad": 0.0, "": 0.0, "Not GOOD!": -0.3, "very": 0.0,
                "no very very good": 0.9}
    for body, v in expected.items():
        assert got[body] == pytest.approx(v, abs=1e-6), body


def test_word_rarity_counts_occurrences(spark):
    df = spark.createDataFrame([("a a b",), ("a c",)], "body string")
    got = {r.word: r.weight for r in T.word_rarity(df, "body").collect()}
    n = 5
    assert got["a"] == pytest.approx(math.log((n + 1) / (3 + 1)))
    assert got["b"] == pytest.approx(math.log((n + 1) / (1 + 1)))


def test_texts_are_scored_where_they_are(spark, lexicon):
    df = spark.createDataFrame([("not very good best",), ("café bad, NO best",), (None,), ("",)], "body string")
    scored = T.sentiment_in_place(df, "body", lexicon)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert sorted(scored.collect(), key=str) == sorted(T.sentiment(df, "body", lexicon).collect(), key=str)
