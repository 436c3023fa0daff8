"""Records scraped in several languages: telling them apart and comparing them.

Text features (sentiment words, common words, word counts) hold for one language, so
records from other regions are sorted by the language of their body before they join
the English dump.  The common words of each language come with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.operators.language import with_main_language, word_lists
from buzzline.plans.profile import POPULAR_UPVOTES
from buzzline.sources.tables import read_table


def regional_record_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every regional record with its body's main language and how clearly it shows (see
    :func:`buzzline.operators.language.with_main_language`).  Per row, without a shuffle."""
    lists = word_lists(read_table(spark, folder, "language_words"))
    return with_main_language(read_table(spark, folder, "regional_dump"), "body", lists)


def english_regional_records(spark: SparkSession, folder: str) -> DataFrame:
    """The regional records that are mainly English, exact copies once, columns unchanged: those
    that can be added to the dump."""
    records = regional_record_languages(spark, folder).where("main_language = 'en'")
    return records.drop("common_words", "main_language", "main_share").distinct()


def language_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Records, authors, mean upvotes and share of popular records per main language.

    Exact copies count once; records without upvotes count as records only."""
    records = regional_record_languages(spark, folder).select(
        "id", "creator", "lastseents", "upvotes", "main_language", F.xxhash64("username", "body", "createdAt", "datatype").alias("rest"))
    return records.distinct().groupBy("main_language").agg(
        F.count("*").alias("records"), F.count_distinct("creator").alias("authors"), F.avg("upvotes").alias("mean_upvotes"),
        F.avg((F.col("upvotes") >= POPULAR_UPVOTES).cast("int")).alias("popular_share"))


# ---------------------------------------------------------------- what these jobs return, in SQL

_RECORD_LANGUAGES = r"""
WITH rows AS (SELECT *, row_number() OVER () AS row_no FROM regional_dump),
words AS (SELECT row_no, unnest(regexp_split_to_array(lower(body), '[^\p{L}\p{M}'']+')) AS word FROM rows),
hits AS (SELECT row_no, language, count(*) AS n FROM words JOIN language_words USING (word) GROUP BY ALL),
best AS (SELECT row_no, sum(n)::INT AS common_words, max(n) AS most, arg_max(language, n) AS language FROM hits GROUP BY row_no),
records AS (
    SELECT rows.* EXCLUDE row_no, coalesce(common_words, 0) AS common_words,
           CASE WHEN 2 * most > common_words THEN language WHEN common_words > 0 THEN 'mixed' END AS main_language,
           most / common_words AS main_share
    FROM rows LEFT JOIN best USING (row_no))
"""

REGIONAL_RECORD_LANGUAGES_SQL = _RECORD_LANGUAGES + "SELECT * FROM records"

ENGLISH_REGIONAL_RECORDS_SQL = _RECORD_LANGUAGES + """
SELECT DISTINCT * EXCLUDE (common_words, main_language, main_share) FROM records WHERE main_language = 'en'"""

LANGUAGE_ENGAGEMENT_SQL = _RECORD_LANGUAGES + f"""
SELECT main_language, count(*) AS records, count(DISTINCT creator) AS authors, avg(upvotes) AS mean_upvotes,
       avg((upvotes >= {POPULAR_UPVOTES})::INT) AS popular_share
FROM (SELECT DISTINCT * FROM records) GROUP BY main_language"""
