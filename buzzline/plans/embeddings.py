"""Word embeddings learned from body word sequences, similarity search and post vectors."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.text import words
from buzzline.operators.embeddings import fit_word_vectors
from buzzline.operators.lookup import broadcast_if_small
from buzzline.operators.ranking import top_k
from buzzline.operators.text import text_key
from buzzline.session import checkpoint_dir
from buzzline.sources import tables

VECTOR_SIZE = 10
MIN_COUNT = 5


def sentences(dump: DataFrame) -> DataFrame:
    """The words of each body in order; null bodies give no sentence."""
    return dump.where(F.col("body").isNotNull()).select(words("body").alias("sentence"))


def _inputs_state(dump: DataFrame) -> str:
    """Name, size and time of change of every file behind ``dump``, as one hash; Spark's tasks
    read them, whatever the number of files."""
    files = dump.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("state"))
    found = files.distinct().agg(F.count("state"), F.coalesce(F.bit_xor("state"), F.lit(0))).first()
    return hashlib.sha256(repr((*found, VECTOR_SIZE, MIN_COUNT)).encode()).hexdigest()[:32]


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """10-dimensional embeddings of every word occurring at least five times.

    The vectors are trained once for the input files as they are, saved in the shared
    checkpoint folder, and read by every job that needs them.
    """
    dump = tables.post_dump(spark, folder)
    path = f"{checkpoint_dir(spark)}/word-vectors-{_inputs_state(dump)}"
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        fit_word_vectors(sentences(dump), "sentence", VECTOR_SIZE, min_count=MIN_COUNT).write.mode("overwrite").parquet(path)
    return spark.read.schema("word string, vector array<double>").parquet(path)


def _norm(a):
    return F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda s, x: s + x))


def nearest_words(vectors: DataFrame, probe: str, k: int = 40) -> DataFrame:
    """The ``k`` words most similar to ``probe`` by cosine, ties by word.

    The probe's vector (one vocabulary entry) is read once and compared with every
    word as a literal; the top k come from per-partition limits merged once.
    """
    spark = vectors.sparkSession
    row = vectors.where(F.col("word") == probe).select("vector").first()
    if row is None or row["vector"] is None:
        return spark.createDataFrame([], "rank int, word string, similarity double")
    p = [float(x) for x in row["vector"]]
    p_norm = sum(x * x for x in p) ** 0.5
    probe_col = F.array(*[F.lit(x) for x in p])
    dot = F.aggregate(F.zip_with(F.col("vector"), probe_col, lambda x, y: x * y), F.lit(0.0),
                      lambda s, x: s + x)
    norm = _norm(F.col("vector"))
    sim = F.when((norm == 0) | F.lit(p_norm == 0), F.lit(0.0)).otherwise(dot / (norm * F.lit(p_norm)))
    scored = vectors.where(F.col("word") != probe).select("word", sim.alias("similarity"))
    ranked = top_k(scored, [F.col("similarity").desc(), F.col("word").asc()], k, "rank")
    return ranked.select(F.col("rank").cast("int"), "word", "similarity")


def similar_words(spark: SparkSession, folder: str, probe: str = "shares", k: int = 40) -> DataFrame:
    """The forty words closest to 'shares' in the learned embedding."""
    return nearest_words(word_vectors(spark, folder), probe, k)


def body_embeddings(rows: DataFrame, vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """``rows`` with ``embedding``, the element-wise mean of the vectors of the body's words.

    Every word occurrence counts; words without a vector are skipped; no known word, as
    in an empty or null body, gives zeros.  A 128-bit hash stands for the body, so its
    text is never a join key, and bodies without words take no part in the join.
    """
    has_words = F.coalesce(F.col("body").rlike(r"\w"), F.lit(False))
    spoken = rows.where(has_words).withColumn("_key", text_key("body"))
    dimensions = [f"_d{i}" for i in range(size)]
    # Copies of a body have the mean of one, so they needn't be told apart before.
    means = (spoken.select("_key", F.explode(words("body")).alias("word")).join(broadcast_if_small(vectors), "word")
             .select("_key", *[F.col("vector")[i].alias(d) for i, d in enumerate(dimensions)])
             .groupBy("_key").agg(*[F.avg(d).alias(d) for d in dimensions]))
    embedding = F.array(*[F.coalesce(d, F.lit(0.0)) for d in dimensions])
    zeros = F.array(*[F.lit(0.0)] * size)
    return (spoken.join(means, "_key", "left").select(*rows.columns, embedding.alias("embedding"))
            .union(rows.where(~has_words).select(*rows.columns, zeros.alias("embedding"))))


def embedding_post_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each dump record's body as the mean of its word vectors."""
    rows = tables.post_dump(spark, folder).select("id", "lastseents", "body")
    return body_embeddings(rows, word_vectors(spark, folder)).select("id", "lastseents", "embedding")
