"""Text operators: words, tokens, hashed term frequencies, IDF, sentiment."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions.columns import first_index, vector_entries, vector_sum
from buzzline.functions.text import words
from buzzline.operators.lookup import broadcast_if_small

# Number of hash buckets of the term-frequency vectors behind the text scores.
SIGNIFICANCE_BUCKETS = 20
# Lexicons up to this many words go to every task that scores texts.
LEXICON_MAX_WORDS = 100_000
_WORD = re.compile(r"\w+", re.ASCII)


def extract_words(df: DataFrame, text: str, out: str = "word") -> DataFrame:
    """One row per word occurrence of ``text`` (see :func:`buzzline.functions.text.words`)."""
    return df.select(F.explode(words(text)).alias(out))


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """(word, count) over every occurrence; counted partially before the shuffle."""
    return extract_words(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at every single whitespace character (Spark ML ``Tokenizer``).

    A null text is taken as ''.  Leading and inner empty tokens stay and trailing
    ones go: '' gives [''], ' ' gives [] and 'A  b ' gives ['a', '', 'b'].
    """
    tmp = f"_{out}_text"
    filled = df.withColumn(tmp, F.coalesce(F.col(text), F.lit("")))
    return Tokenizer(inputCol=tmp, outputCol=out).transform(filled).drop(tmp)


def hashing_tf(df: DataFrame, tokens: str, out: str = "tf",
               num_features: int = SIGNIFICANCE_BUCKETS) -> DataFrame:
    """Raw token counts per MurmurHash3 bucket (Spark ML ``HashingTF``)."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)


def token_bucket(df: DataFrame, token: str, out: str = "bucket",
                 num_features: int = SIGNIFICANCE_BUCKETS) -> DataFrame:
    """The bucket ``HashingTF`` puts a single token in, read from its sparse vector."""
    tmp_in, tmp_tf = f"_{out}_tokens", f"_{out}_tf"
    one = df.withColumn(tmp_in, F.array(F.col(token)))
    hashed = HashingTF(inputCol=tmp_in, outputCol=tmp_tf, numFeatures=num_features).transform(one)
    return hashed.withColumn(out, first_index(tmp_tf).cast("int")).drop(tmp_in, tmp_tf)


def fit_idf(df: DataFrame, tf: str) -> IDFModel:
    """Fit ``idf[b] = ln((N + 1) / (doc_freq[b] + 1))`` over the rows of ``df``."""
    return IDF(inputCol=tf, outputCol=f"{tf}_idf").fit(df)


def idf_table(spark, model: IDFModel) -> DataFrame:
    """The fitted IDF as a table (bucket, doc_freq, idf), one row per bucket."""
    rows = [(i, int(d), float(v)) for i, (d, v) in enumerate(zip(model.docFreq, model.idf.toArray()))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def term_counts(df: DataFrame, text: str, out: str, num_features: int = SIGNIFICANCE_BUCKETS) -> DataFrame:
    """Append the hashed term counts of each text, from which its significance follows."""
    return hashing_tf(tokenize(df, text, f"_{out}_tokens"), f"_{out}_tokens", out, num_features).drop(f"_{out}_tokens")


def score_terms(df: DataFrame, terms: str, out: str, model: IDFModel) -> DataFrame:
    """Replace hashed term counts by the sum of their TF-IDF vector, ``Σ tf[b] · idf[b]``."""
    weighted = model.setInputCol(terms).setOutputCol(f"_{out}_idf").transform(df)
    return weighted.withColumn(out, vector_sum(f"_{out}_idf")).drop(terms, f"_{out}_idf")


def significance(df: DataFrame, text: str, out: str,
                 num_features: int = SIGNIFICANCE_BUCKETS) -> tuple[DataFrame, IDFModel]:
    """Score each row by the sum of its hashed TF-IDF vector.

    The IDF is fitted over the rows given (each row one document) and applied in
    place, so no row is ever paired with another by position.  Returns the scored
    rows and the fitted model.
    """
    counted = term_counts(df, text, "_terms", num_features)
    model = fit_idf(counted, "_terms")
    return score_terms(counted, "_terms", out, model), model


def apply_significance(df: DataFrame, text: str, out: str, model: IDFModel) -> DataFrame:
    """Score each row as :func:`significance` does, with an IDF fitted before."""
    return score_terms(term_counts(df, text, "_terms", len(model.idf)), "_terms", out, model)


def weighted_significance(docs: DataFrame, text: str, weight: str,
                          num_features: int = SIGNIFICANCE_BUCKETS) -> DataFrame:
    """TF-IDF significance of each distinct text, where a text stands for ``weight`` documents.

    ``docs`` has one row per distinct text and the number of documents carrying it.
    Returns (text, weight, significance).  Document frequencies are sums of weights,
    so the result equals fitting over the expanded documents without building them.
    """
    tok, tf = "_tok", "_tf"
    hashed = hashing_tf(tokenize(docs, text, tok), tok, tf, num_features)
    entries = hashed.withColumn("_e", vector_entries(tf))
    # Every document adds its weight to each bucket it touches and to the counter -1.
    touched = entries.select(
        F.explode(F.array_union(F.col("_e.indices"), F.array(F.lit(-1)))).alias("bucket"),
        F.col(weight).alias("_w"))
    spark = docs.sparkSession
    zeros = spark.range(-1, num_features).select(F.col("id").cast("int").alias("bucket"),
                                                 F.lit(0).cast("long").alias("_w"))
    freq = touched.unionByName(zeros).groupBy("bucket").agg(F.sum("_w").alias("doc_freq"))
    # The frequency table has num_features + 1 rows, so this window is bounded.
    n_docs = F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))).over(Window.partitionBy())
    idf = (freq.withColumn("_n", n_docs).where(F.col("bucket") >= 0)
           .select("bucket", F.log((F.col("_n") + 1) / (F.col("doc_freq") + 1)).alias("idf")))
    per_bucket = entries.select(
        text, weight,
        F.explode(F.arrays_zip(F.col("_e.indices").alias("bucket"), F.col("_e.values").alias("tf"))).alias("_z"))
    scores = (per_bucket.join(F.broadcast(idf), F.col("_z.bucket") == F.col("bucket"))
              .groupBy(text, weight).agg(F.sum(F.col("_z.tf") * F.col("idf")).alias("significance")))
    # Texts without tokens (only whitespace) score 0.
    return (docs.select(text, weight).join(scores, [text, weight], "left")
            .withColumn("significance", F.coalesce("significance", F.lit(0.0))))


def word_rarity(df: DataFrame, text: str, num_features: int = 1 << 18) -> DataFrame:
    """A rarity weight per word, each word occurrence being its own document.

    ``weight = ln((N + 1) / (doc_freq + 1))`` with N the number of occurrences and
    doc_freq the occurrences whose word shares its hash bucket.  Returns
    (word, bucket, weight).  The bucket table has at most ``num_features`` rows.
    """
    counts = token_bucket(word_counts(df, text), "word", "bucket", num_features)
    per_bucket = counts.groupBy("bucket").agg(F.sum("count").alias("doc_freq"))
    total = F.sum("doc_freq").over(Window.partitionBy())
    per_bucket = per_bucket.withColumn("_n", total)
    # Every counted word has a bucket, so a left join keeps the same rows.  An inner
    # join would let the optimizer push "bucket is not null" below the word count,
    # hashing every word occurrence instead of every distinct word.
    return (counts.join(per_bucket, "bucket", "left")
            .select("word", "bucket",
                    F.log((F.col("_n") + 1) / (F.col("doc_freq") + 1)).alias("weight")))


def text_key(text: str) -> Column:
    """128-bit hash that stands for a text (null as '') in joins and groupings."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def sentiment(bodies: DataFrame, text: str, lexicon: DataFrame, out: str = "sentiment_score") -> DataFrame:
    """Lexicon polarity of each row's text in [-1, 1], appended as ``out`` (float).

    Words are taken in order.  A word whose lexicon kind is 'polarity' contributes
    its value; an 'intensifier' just before it multiplies that value (clamped to
    [-1, 1]); a 'negator' just before the word, or just before its intensifier,
    multiplies it by the negator's value.  The score is the mean contribution, 0
    when there is none, summed in decimals so equal texts score identically.

    Texts may repeat, and nulls are read as ''.  Word positions are exploded, polarity
    words are kept by a broadcast join with the lexicon (a dictionary of checked size),
    the two preceding words are looked up the same way, and contributions are averaged
    per text.  A 128-bit hash stands for the text in the grouping and the join;
    texts without words, which may be many, score 0 and take no part in it.
    """
    spoken = F.coalesce(F.col(text).rlike(r"\w"), F.lit(False))
    silent, bodies = bodies.where(~spoken).withColumn(out, F.lit(0).cast("float")), bodies.where(spoken)
    lex = broadcast_if_small(lexicon.select("word", "kind", "value"))
    polarity = lex.where(F.col("kind") == "polarity").select(
        F.col("word").alias("_w"), F.col("value").alias("_v"))
    before1 = lex.where(F.col("kind") != "polarity").select(
        F.col("word").alias("_p1"), F.col("kind").alias("_k1"), F.col("value").alias("_v1"))
    before2 = lex.where(F.col("kind") == "negator").select(
        F.col("word").alias("_p2"), F.col("value").alias("_v2"))
    ws = words(text)
    exploded = (bodies.select(text_key(text).alias("_key"), ws.alias("_ws"))
                .select("_key", "_ws", F.posexplode("_ws").alias("_pos", "_w"))
                .select("_key", "_w",
                        F.when(F.col("_pos") >= 1, F.element_at("_ws", F.col("_pos"))).alias("_p1"),
                        F.when(F.col("_pos") >= 2, F.element_at("_ws", F.col("_pos") - 1)).alias("_p2")))
    hits = (exploded.join(polarity, "_w")
            .join(before1, "_p1", "left")
            .join(before2, "_p2", "left"))
    intensified = F.when(F.col("_k1") == "intensifier",
                         F.least(F.lit(1), F.greatest(F.lit(-1), F.col("_v") * F.col("_v1"))))
    value = F.coalesce(intensified, F.col("_v"))
    negation = (F.when(F.col("_k1") == "negator", F.col("_v1"))
                .when(F.col("_k1") == "intensifier", F.col("_v2")))
    contribution = F.when(negation.isNotNull(), value * negation).otherwise(value)
    scores = hits.groupBy("_key").agg(F.avg(contribution).alias("_s"))
    return (bodies.withColumn("_key", text_key(text)).join(scores, "_key", "left")
            .withColumn(out, F.coalesce(F.col("_s"), F.lit(0)).cast("float"))
            .drop("_key", "_s").union(silent))


def _hundredths(values: dict) -> dict[str, int]:
    return {word: int(value * 100) for word, value in values.items()}


def mood(text: str | None, polarity: dict[str, int], intensifiers: dict[str, int], negators: dict[str, int]) -> float:
    """The score that :func:`sentiment` gives a text, with the lexicon's values in hundredths."""
    total = n = 0
    found = [word.lower() for word in _WORD.findall(text or "")]
    for i, word in enumerate(found):
        if word not in polarity:
            continue
        value, before = polarity[word] * 100, found[i - 1] if i else None
        negation = negators.get(before)
        if before in intensifiers:
            value = min(10_000, max(-10_000, polarity[word] * intensifiers[before]))
            negation = negators.get(found[i - 2]) if i > 1 else None
        total += value * (100 if negation is None else negation)
        n += 1
    # Millionths, averaged to ten digits with halves away from zero.
    return (-1 if total < 0 else 1) * ((2 * abs(total) * 10_000 + n) // (2 * n)) / 1e10 if n else 0.0


def sentiment_in_place(bodies: DataFrame, text: str, lexicon: DataFrame, out: str = "sentiment_score") -> DataFrame:
    """:func:`sentiment` without moving a text: every task holds the lexicon.

    A lexicon too large for that, or one that repeats words, is joined as there.
    """
    entries = lexicon.select("word", "kind", "value").limit(LEXICON_MAX_WORDS + 1).collect()
    if (len(entries) > LEXICON_MAX_WORDS or len({e["word"] for e in entries}) < len(entries)
            or any(None in e for e in entries)):
        return sentiment(bodies, text, lexicon, out)
    kinds = [_hundredths({e["word"]: e["value"] for e in entries if e["kind"] == kind})
             for kind in ("polarity", "intensifier", "negator")]

    @F.pandas_udf("float")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda one: mood(one, *kinds)).astype("float32")

    return bodies.withColumn(out, F.coalesce(score(F.col(text)), F.lit(0).cast("float")))
