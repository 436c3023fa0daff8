"""Language guessing from function words.

Every language's common words (articles, pronouns, prepositions) make up a large
share of any running text in it.  A text is taken to be in the language whose
list of common words it hits most often.  The lists are Spark ML's own stop-word
lists, a fixed few thousand words, held as constant hash sets in the plan: the
guess is a narrow, per-row expression with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The languages Spark ships stop-word lists for.
LANGUAGES = ("danish", "dutch", "english", "finnish", "french", "german", "hungarian", "italian",
             "norwegian", "portuguese", "russian", "spanish", "swedish", "turkish")

# Letters of any script and apostrophes make words; everything else separates.
LETTER_RUNS = r"[^\p{L}\p{M}']+"


def function_words(language: str) -> list[str]:
    """Spark ML's list of common words of ``language``, lower-cased."""
    return sorted({w.lower() for w in StopWordsRemover.loadDefaultStopWords(language)})


def language_hits(text: Column | str, languages: Sequence[str] = LANGUAGES) -> Column:
    """``common_word_hits`` with Spark ML's lists of the named languages."""
    return common_word_hits(text, {lang: function_words(lang) for lang in languages})


def common_word_hits(text: Column | str, lists: dict[str, list[str]]) -> Column:
    """For each language, how many words of the text are in its list of lower-case words,
    as ``struct<language: count, ...>``; a null or wordless text gives all zeros.

    One pass over the words: each list is an ``isin`` over literals, which the
    optimizer turns into a hash-set test, so a word costs one lookup per language.
    """
    text = F.col(text) if isinstance(text, str) else text
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), LETTER_RUNS)
    zero = F.struct(*[F.lit(0).alias(lang) for lang in lists])

    def add(acc: Column, w: Column) -> Column:
        return F.struct(*[(acc[lang] + w.isin(lists[lang]).cast("int")).alias(lang) for lang in lists])

    return F.aggregate(tokens, zero, add)


def is_language(text: Column | str, language: str = "english",
                languages: Sequence[str] = LANGUAGES) -> Column:
    """True when the text hits ``language``'s common words at least once and at least
    as often as any other language's; false otherwise, also for empty texts."""
    hits = language_hits(text, languages)
    own = hits[language]
    others = [hits[lang] for lang in languages if lang != language]
    best_other = F.greatest(*others) if len(others) > 1 else (others[0] if others else F.lit(0))
    return (own > 0) & (own >= best_other)


def keep_language(df: DataFrame, text: str, language: str = "english") -> DataFrame:
    """Rows of ``df`` whose ``text`` reads as ``language``; columns unchanged."""
    return df.where(is_language(text, language))


def word_lists(words: DataFrame, max_words: int = 10_000) -> dict[str, list[str]]:
    """The lists of a (word, language) table, which become part of the plan; a table of
    more than ``max_words`` rows is refused."""
    rows = words.where("word is not null and language is not null").limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"more than {max_words} common words")
    lists: dict[str, list[str]] = {}
    for row in sorted(rows):
        lists.setdefault(row["language"], []).append(row["word"])
    return lists


def with_main_language(df: DataFrame, text: str, lists: dict[str, list[str]]) -> DataFrame:
    """``df`` with common_words (how many of the lists' words the text has), main_language and
    main_share.

    The main language has more than half of the text's common words.  Texts without one, such
    as those that change language midway, are ``mixed``; texts without common words have null."""
    if not lists:
        return df.select("*", F.lit(0).alias("common_words"), F.lit(None).cast("string").alias("main_language"),
                         F.lit(None).cast("double").alias("main_share"))
    counts = F.array(*[F.struct(F.col("_hits")[lang].alias("n"), F.lit(lang).alias("lang")) for lang in lists])
    counted = df.withColumn("_hits", common_word_hits(text, lists)).withColumn("_best", F.array_max(counts))
    total = sum((F.col("_hits")[lang] for lang in lists), F.lit(0))
    main = F.when(2 * F.col("_best.n") > total, F.col("_best.lang")).when(total > 0, "mixed")
    return counted.select(*df.columns, total.alias("common_words"), main.alias("main_language"),
                          F.when(total > 0, F.col("_best.n") / total).alias("main_share"))
