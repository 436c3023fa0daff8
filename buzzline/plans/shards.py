"""The processed table kept up to date as dump shards land.

What a shard contributes is worked out once, when it is added: how often its link categories
and hashtags occur, and its cleaned rows with the sentiment and term counts of their bodies.
Counts of different shards add up, so the codes and document frequencies of the whole follow
from what is stored, and no raw record is read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.operators.features import frequency_index
from buzzline.operators.lookup import broadcast_if_small
from buzzline.operators.text import sentiment_in_place, weighted_significance
from buzzline.plans.pipeline import (DISTINCT_ON, PreparedPosts, index_links, link_rows, read_bodies, score_bodies,
                                     score_hashtags)
from buzzline.plans.posts import category_uses
from buzzline.plans.text import hashtag_documents
from buzzline.session import save_rows
from buzzline.sources import tables
from buzzline.sources.csv_io import scratch_folder
from buzzline.sources.dump_lines import with_problems
from buzzline.sources.schemas import POST_DUMP

_PARTS = ("rows", "categories", "hashtags", "shards")
_ROW = [name for name in DISTINCT_ON if name != "hashtag_significance"] + ["_tag"]


def _finished(spark: SparkSession, store: str) -> list[str]:
    """Folders of the additions that were completed; one folder for each, never one per shard."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    done = jvm.org.apache.hadoop.fs.Path(f"{store}/*/{_PARTS[-1]}/_SUCCESS")
    return sorted(found.getPath().getParent().getParent().toString() for found in done.getFileSystem(conf).globStatus(done) or [])


def _stored(spark: SparkSession, store: str, part: str) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/{part}" for folder in _finished(spark, store)])


def add_shards(records: DataFrame, lexicon: DataFrame, store: str) -> None:
    """Add the shards named in the column ``shard`` of nested dump records to the store.

    Shards that the store already has are skipped.  An addition counts once its last file is
    there: after a stop, adding the same shards again gives the same table.  One job may add
    to a store at a time.
    """
    spark = records.sparkSession
    if _finished(spark, store):
        known = broadcast_if_small(_stored(spark, store, "shards"))
        records = records.join(known, "shard", "left_anti")
    new = save_rows(records)
    rows = link_rows(new).groupBy(*_ROW).agg(F.min("id").alias("post_key"))
    parts = {
        "rows": read_bodies(save_rows(rows), lexicon, sentiment_in_place),
        "categories": category_uses(new).groupBy("field", "value").agg(F.sum("weight").cast("long").alias("weight")),
        "hashtags": hashtag_documents(new),
        "shards": new.select("shard").distinct(),
    }
    folder = f"{store}/{uuid.uuid4().hex}"
    for part in _PARTS:
        parts[part].write.parquet(f"{folder}/{part}")


def prepared_table(spark: SparkSession, store: str) -> PreparedPosts:
    """The processed table of all shards in the store, as if prepared from them together,
    with the category codes, hashtag scores and body IDF that follow from the stored counts."""
    categories = save_rows(frequency_index(_stored(spark, store, "categories"), weight="weight"))
    documents = _stored(spark, store, "hashtags").groupBy("hashtag").agg(F.sum("n_docs").alias("n_docs"))
    tags = save_rows(weighted_significance(documents, "hashtag", "n_docs"))
    rows = _stored(spark, store, "rows")
    # Equal bodies have equal sentiments and terms.
    distinct = score_hashtags(rows, tags).groupBy(*DISTINCT_ON).agg(
        *[F.min("post_key").alias("post_key")], *[F.first(name).alias(name) for name in ("sentiment_score", "_terms")])
    processed, body_idf = score_bodies(save_rows(index_links(distinct, categories)))
    return PreparedPosts(flat=rows, processed=processed, categories=categories, hashtags=tags, body_idf=body_idf)


def landed_records(lines: DataFrame) -> DataFrame:
    """The valid landed lines as nested dump records, each with its ``shard``.

    A url's domain or MIME type that is missing or no text is null, like every column of the
    dump that lines lack."""
    text = "if(schema_of_variant({0}) = 'STRING', cast({0} as string), null)"
    urls = (f"transform(urls, u -> named_struct('domain', {text.format('u.domain')}, "
            f"'metadata', named_struct('mimeType', {text.format('u.metadata.mimeType')})))")
    given = ["id", "body", "createdAtformatted", "comments", "followers", "following", "impressions", "reposts", "upvotes",
             "verified", "sensitive", "hashtags"]
    schema = ", ".join(f"{name} {POST_DUMP[name].dataType.simpleString()}" for name in given)
    parsed = with_problems(lines).where("reason is null").select(
        "shard", F.from_json("line", f"{schema}, urls array<struct<domain: variant, metadata: struct<mimeType: variant>>>").alias("p"))
    return parsed.select("shard", "p.*").withColumn("urls", F.expr(urls)).withColumn("links", F.lit(None).cast("array<string>"))


def add_dump_shards(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The processed table of the dump and of all shards that landed after it, added in turn."""
    store, lexicon = store or scratch_folder(spark, "prepared"), tables.sentiment_lexicon(spark, folder)
    landed = landed_records(tables.dump_lines(spark, folder))
    dump = tables.post_dump(spark, folder).select(F.lit("post_dump").alias("shard"), *[c for c in landed.columns if c != "shard"])
    for records in (dump, landed):
        add_shards(records, lexicon, store)
    return prepared_table(spark, store).processed
