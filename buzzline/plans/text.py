"""Text jobs over post bodies and hashtags: vocabulary, tokens, TF-IDF scores, sentiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import bin_upvotes
from buzzline.operators import text as T
from buzzline.operators.language import keep_language
from buzzline.operators.ranking import top_k
from buzzline.plans.posts import kept_records, only_posts
from buzzline.sources import tables


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of all bodies, ties by word."""
    counts = T.word_counts(tables.post_dump(spark, folder), "body")
    ranked = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k, "rank")
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word across all bodies."""
    return T.word_counts(tables.post_dump(spark, folder), "body")


def default_stop_words() -> list[str]:
    """Spark ML's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(counts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Word counts without the given words (compared lower-cased)."""
    stop = sorted({w.lower() for w in stop_words})
    if not stop:
        return counts
    return counts.where(~F.col("word").isin(stop))


def stop_word_removal(spark: SparkSession, folder: str,
                      stop_words: Sequence[str] | None = None) -> DataFrame:
    """Word counts of all bodies with common words removed (Spark's English list by default)."""
    words = default_stop_words() if stop_words is None else stop_words
    return remove_stop_words(word_counts(spark, folder), words)


def tokenize_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each body lower-cased and split at every single whitespace character."""
    dump = tables.post_dump(spark, folder).select("id", "lastseents", "body")
    return T.tokenize(dump, "body", "tokens").select("id", "lastseents", "tokens")


def hashing_term_buckets(spark: SparkSession, folder: str,
                         num_features: int = T.SIGNIFICANCE_BUCKETS) -> DataFrame:
    """Every distinct body token with its hash bucket and number of occurrences."""
    toks = T.tokenize(tables.post_dump(spark, folder).select("body"), "body", "tokens")
    counts = (toks.select(F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    return T.token_bucket(counts, "token", "bucket", num_features).select("token", "bucket", "count")


def post_documents(dump: DataFrame) -> DataFrame:
    """The documents of the body scores: post rows, repeated rows included."""
    return only_posts(dump).select("id", "lastseents", "body")


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of each token bucket over post bodies."""
    _, model = T.significance(post_documents(tables.post_dump(spark, folder)), "body",
                              "body_significance")
    return T.idf_table(spark, model)


def body_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Each post body scored by the sum of its hashed TF-IDF vector."""
    scored, _ = T.significance(post_documents(tables.post_dump(spark, folder)), "body",
                               "body_significance")
    return scored.select("id", "lastseents", "body_significance")


def hashtag_documents(dump: DataFrame) -> DataFrame:
    """(hashtag, n_docs): every flat row carrying a tag is a document.

    A record with a known comment count gives one flat row per combination of a
    hashtag element with its links and urls; instead of building those rows each
    element is counted with the number of combinations it is part of.
    """
    links = F.greatest(F.lit(1), F.coalesce(F.size("links"), F.lit(0)))
    urls = F.greatest(F.lit(1), F.coalesce(F.size("urls"), F.lit(0)))
    tags = (kept_records(dump.select("comments", "hashtags", "links", "urls"))
            .select(F.explode("hashtags").alias("hashtag"), (links * urls).alias("_w"))
            .where(F.col("hashtag") != F.lit("null")))
    return tags.groupBy("hashtag").agg(F.sum("_w").cast("long").alias("n_docs"))


def hashtag_scores(dump: DataFrame) -> DataFrame:
    """(hashtag, n_docs, significance) with the IDF fitted over tagged flat rows."""
    scored = T.weighted_significance(hashtag_documents(dump), "hashtag", "n_docs")
    return scored.select("hashtag", "n_docs", "significance")


def hashtag_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct hashtag text with its documents and hashed TF-IDF weight."""
    return hashtag_scores(tables.post_dump(spark, folder))


def body_sentiment(dump: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(body, sentiment_score) for every distinct body, null read as ''."""
    bodies = dump.select(F.coalesce(F.col("body"), F.lit("")).alias("body")).distinct()
    return T.sentiment(bodies, "body", lexicon, "sentiment_score")


def sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity of every distinct body in [-1, 1]."""
    return body_sentiment(tables.post_dump(spark, folder), tables.sentiment_lexicon(spark, folder))


def sentiment_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Mean body sentiment of post records in each upvote bin."""
    dump = tables.post_dump(spark, folder)
    rows = (only_posts(dump)
            .select(F.coalesce(F.col("body"), F.lit("")).alias("body"), bin_upvotes("upvotes").alias("upvote_bin"))
            .where(F.col("upvote_bin").isNotNull()))
    scored = T.sentiment(rows, "body", tables.sentiment_lexicon(spark, folder), "sentiment_score")
    return (scored.groupBy("upvote_bin")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("sentiment_score").alias("avg_sentiment")))


def word_rarity_tfidf(spark: SparkSession, folder: str, num_features: int = 1 << 18) -> DataFrame:
    """A rarity weight for every word, each occurrence being its own document."""
    return T.word_rarity(tables.post_dump(spark, folder), "body", num_features)


WORDS_SQL = """
SELECT lower(w) AS word
FROM (SELECT unnest(regexp_split_to_array(body, '[^A-Za-z0-9_]+')) AS w FROM post_dump WHERE body IS NOT NULL)
WHERE w <> ''
"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({WORDS_SQL}) GROUP BY word"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 20
"""

HASHTAG_DOCUMENTS_SQL = """
SELECT hashtag, sum(w) AS n_docs FROM (
  SELECT unnest(hashtags) AS hashtag,
         greatest(1, coalesce(len(links), 0)) * greatest(1, coalesce(len(urls), 0)) AS w
  FROM post_dump WHERE comments <> -1
) WHERE hashtag <> 'null' GROUP BY hashtag
"""


def english_only(spark: SparkSession, folder: str) -> DataFrame:
    """Dump records whose body reads as English, all columns kept.

    The dump carries no language field, so the language is guessed per body from
    the common words of Spark's fourteen stop-word languages (see
    :mod:`buzzline.operators.language`): a body is English when it holds at least
    one English common word and no other language's common words more often.
    Bodies with no common word of any language (empty, links only, tags only)
    cannot be told apart and are left out.  Per-row and narrow: no shuffle.
    """
    return keep_language(tables.post_dump(spark, folder), "body", "english")


# ---------------------------------------------------------------- SQL statements of the token jobs
#
# The term-frequency bucket of a token is the 32-bit MurmurHash3 (x86) with seed 42
# of its UTF-8 bytes, read as a signed integer, modulo the bucket count.  DuckDB has
# no such hash, so the statements below spell it out over the token's hex bytes in
# 128-bit integers reduced modulo 2^32 after every step.

_M32 = "4294967296"


def _mod32(x: str) -> str:
    return f"(({x}) % {_M32})"


def _rotl32(x: str, r: int) -> str:
    return f"((({x}) * {2 ** r}) % {_M32} + ({x}) // {2 ** (32 - r)})"


def _scramble(k: str) -> str:
    return _mod32(f"{_rotl32(_mod32(f'({k}) * 3432918353'), 15)} * 461845907")


def _byte(pos: str) -> str:
    return f"CAST(('0x' || substr(hx, {pos}, 2)) AS HUGEINT)"


def _final_mix(h: str) -> str:
    h1 = f"xor({h}, ({h}) // 65536)"
    h2 = _mod32(f"({h1}) * 2246822507")
    h3 = f"xor({h2}, ({h2}) // 8192)"
    h4 = _mod32(f"({h3}) * 3266489909")
    return f"xor({h4}, ({h4}) // 65536)"


def term_bucket_sql(tokens_sql: str, buckets: int) -> str:
    """(token, bucket) for the distinct tokens of ``tokens_sql`` (a query with a ``token`` column)."""
    words = (f"list_transform(range(n // 4), lambda i: {_byte('8*i+1')} + {_byte('8*i+3')} * 256"
             f" + {_byte('8*i+5')} * 65536 + {_byte('8*i+7')} * 16777216)")
    tail = (f"coalesce(list_sum(list_transform(range(n % 4), lambda j: "
            f"{_byte('8*(n // 4) + 2*j + 1')} * CAST(pow(256, j) AS HUGEINT))), 0)")
    body = (f"list_reduce(list_transform({words}, lambda k: {_scramble('k')}), "
            f"lambda h, k: {_mod32(_rotl32('xor(h, k)', 13) + ' * 5 + 3864292196')}, CAST(42 AS HUGEINT))")
    return f"""
SELECT token, CAST(((CASE WHEN hu >= 2147483648 THEN hu - {_M32} ELSE hu END) % {buckets} + {buckets}) % {buckets}
                   AS INTEGER) AS bucket
FROM (SELECT token, {_final_mix('h0')} AS hu
      FROM (SELECT token, xor(xor({body}, {_scramble(tail)}), CAST(n AS HUGEINT)) AS h0
            FROM (SELECT token, hex(encode(token)) AS hx, CAST(strlen(token) AS BIGINT) AS n
                  FROM (SELECT DISTINCT token FROM ({tokens_sql})))))
"""


# Tokens of a body: null read as '', lower-cased, split at each single ASCII
# whitespace character; trailing empty tokens dropped, and '' gives [''].
TOKENS_SQL = """CASE WHEN lower(coalesce(body, '')) = '' THEN ['']
     ELSE parts[1:coalesce(list_max(list_transform(range(1, len(parts) + 1),
                                                   lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0)] END"""

TOKEN_PARTS_SQL = r"string_split_regex(lower(coalesce(body, '')), '[ \t\n\r\f\x0B]') AS parts"

TOKENIZE_BODIES_SQL = f"""
SELECT id, lastseents, {TOKENS_SQL} AS tokens
FROM (SELECT id, lastseents, body, {TOKEN_PARTS_SQL} FROM post_dump)
"""

_ALL_TOKENS_SQL = f"SELECT unnest(tokens) AS token FROM ({TOKENIZE_BODIES_SQL})"

HASHING_TERM_BUCKETS_SQL = f"""
SELECT c.token, b.bucket, c.count
FROM (SELECT token, count(*) AS count FROM ({_ALL_TOKENS_SQL}) GROUP BY token) c
JOIN ({term_bucket_sql(_ALL_TOKENS_SQL, 20)}) b USING (token)
"""

_DOC_TOKENS_SQL = f"""
SELECT doc, id, lastseents, unnest(tokens) AS token FROM (
  SELECT row_number() OVER () AS doc, id, lastseents, {TOKENS_SQL} AS tokens
  FROM (SELECT id, lastseents, body, {TOKEN_PARTS_SQL} FROM post_dump WHERE datatype = 'posts'))
"""

IDF_WEIGHTS_SQL = f"""
WITH docs AS (SELECT count(*) AS n FROM post_dump WHERE datatype = 'posts'),
dt AS ({_DOC_TOKENS_SQL}),
buckets AS ({term_bucket_sql("SELECT token FROM dt", 20)}),
df AS (SELECT bucket, count(DISTINCT doc) AS doc_freq FROM dt JOIN buckets USING (token) GROUP BY bucket)
SELECT CAST(r.bucket AS INTEGER) AS bucket, CAST(coalesce(df.doc_freq, 0) AS BIGINT) AS doc_freq,
       ln((docs.n + 1) / (coalesce(df.doc_freq, 0) + 1)) AS idf
FROM (SELECT unnest(range(20)) AS bucket) r LEFT JOIN df ON df.bucket = r.bucket, docs
"""

BODY_SIGNIFICANCE_SQL = f"""
WITH docs AS (SELECT count(*) AS n FROM post_dump WHERE datatype = 'posts'),
dt AS ({_DOC_TOKENS_SQL}),
buckets AS ({term_bucket_sql("SELECT token FROM dt", 20)}),
df AS (SELECT bucket, count(DISTINCT doc) AS doc_freq FROM dt JOIN buckets USING (token) GROUP BY bucket),
idf AS (SELECT bucket, ln((docs.n + 1) / (doc_freq + 1)) AS idf FROM df, docs),
scores AS (SELECT doc, sum(idf) AS s FROM dt JOIN buckets USING (token) JOIN idf USING (bucket) GROUP BY doc),
all_docs AS (SELECT row_number() OVER () AS doc, id, lastseents FROM post_dump WHERE datatype = 'posts')
SELECT id, lastseents, coalesce(s, 0.0) AS body_significance FROM all_docs LEFT JOIN scores USING (doc)
"""

WORD_RARITY_TFIDF_SQL = f"""
WITH w AS ({WORDS_SQL}),
counts AS (SELECT word, count(*) AS c FROM w GROUP BY word),
buckets AS ({term_bucket_sql("SELECT word AS token FROM counts", 1 << 18)}),
cb AS (SELECT word, bucket, c FROM counts JOIN buckets ON buckets.token = counts.word),
freq AS (SELECT bucket, sum(c) AS doc_freq FROM cb GROUP BY bucket),
total AS (SELECT sum(c) AS n FROM counts)
SELECT word, bucket, ln((total.n + 1) / (freq.doc_freq + 1)) AS weight FROM cb JOIN freq USING (bucket), total
"""

_TAG_PARTS = r"string_split_regex(lower(coalesce(hashtag, '')), '[ \t\n\r\f\x0B]') AS parts"

HASHTAG_SIGNIFICANCE_SQL = f"""
WITH docs AS ({HASHTAG_DOCUMENTS_SQL}),
total AS (SELECT sum(n_docs) AS n FROM docs),
tt AS (SELECT hashtag, n_docs, unnest({TOKENS_SQL.replace("body", "hashtag")}) AS token
       FROM (SELECT hashtag, n_docs, {_TAG_PARTS} FROM docs)),
buckets AS ({term_bucket_sql("SELECT token FROM tt", 20)}),
tb AS (SELECT hashtag, n_docs, bucket FROM tt JOIN buckets USING (token)),
df AS (SELECT bucket, sum(n_docs) AS doc_freq FROM (SELECT DISTINCT hashtag, n_docs, bucket FROM tb) GROUP BY bucket),
idf AS (SELECT bucket, ln((total.n + 1) / (doc_freq + 1)) AS idf FROM df, total),
scores AS (SELECT hashtag, sum(idf) AS s FROM tb JOIN idf USING (bucket) GROUP BY hashtag)
SELECT hashtag, CAST(n_docs AS BIGINT) AS n_docs, coalesce(s, 0.0) AS significance FROM docs LEFT JOIN scores USING (hashtag)
"""

BODY_SENTIMENT_SQL = """
WITH ws AS (SELECT body, list_transform(list_filter(regexp_split_to_array(body, '[^A-Za-z0-9_]+'),
                                                    lambda w: w <> ''), lambda w: lower(w)) AS words
            FROM bodies),
pos AS (SELECT body, words, unnest(range(1, len(words) + 1)) AS i FROM ws),
hits AS (
  SELECT p.body, pol.value AS v, k1.kind AS k1, k1.value AS v1, k2.value AS v2
  FROM pos p
  JOIN sentiment_lexicon pol ON pol.word = p.words[p.i] AND pol.kind = 'polarity'
  LEFT JOIN sentiment_lexicon k1 ON p.i >= 2 AND k1.word = p.words[p.i - 1] AND k1.kind <> 'polarity'
  LEFT JOIN sentiment_lexicon k2 ON p.i >= 3 AND k2.word = p.words[p.i - 2] AND k2.kind = 'negator'
),
contrib AS (
  SELECT body,
         CASE WHEN k1 = 'intensifier' THEN least(1, greatest(-1, v * v1)) ELSE v END AS val,
         CASE WHEN k1 = 'negator' THEN v1 WHEN k1 = 'intensifier' THEN v2 END AS neg
  FROM hits
)
SELECT b.body, CAST(coalesce(avg(CASE WHEN neg IS NOT NULL THEN val * neg ELSE val END), 0) AS FLOAT)
       AS sentiment_score
FROM bodies b LEFT JOIN contrib c USING (body) GROUP BY b.body
"""

SENTIMENT_SCORES_SQL = f"""
WITH bodies AS (SELECT DISTINCT coalesce(body, '') AS body FROM post_dump),
scored AS ({BODY_SENTIMENT_SQL})
SELECT body, sentiment_score FROM scored
"""

SENTIMENT_BY_BIN_SQL = f"""
WITH rows AS (
  SELECT coalesce(body, '') AS body,
         CAST(CASE WHEN upvotes IS NULL THEN 0 WHEN upvotes < 0 THEN NULL
                   ELSE least(13, greatest(1, CAST(ceil(upvotes / 1000.0) AS INTEGER))) END AS INTEGER) AS upvote_bin
  FROM post_dump WHERE datatype = 'posts'
),
bodies AS (SELECT DISTINCT body FROM rows WHERE upvote_bin IS NOT NULL),
scored AS ({BODY_SENTIMENT_SQL})
SELECT upvote_bin, count(*) AS n_rows, avg(sentiment_score) AS avg_sentiment
FROM rows JOIN scored USING (body) WHERE upvote_bin IS NOT NULL GROUP BY upvote_bin
"""
