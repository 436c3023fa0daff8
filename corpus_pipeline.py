"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps; the
last returns where every piece of every document lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm import exact_dedup, mixing, packing, similarity_join, toxicity
from buzzline.llm.labelled import remainder
from buzzline.session import remove_saved_rows, save_rows, saved_so_far
from buzzline.sources.tables import read_table

#: Documents at least this likely to be toxic go.
TOXIC = 0.5


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the clause grammar, trained on the folder's labels, calls toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"), remainder("doc_id", 4) == 2)
    return toxicity.drop_toxic(docs, model, TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles."""
    return similarity_join.keep_one_per_group(docs, size=5, threshold=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return mixing.keep_mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 4,096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is saved and read again, and what
    was saved before it is deleted."""
    docs, earlier = read_table(spark, sf_dir, "documents"), saved_so_far()
    for _, stage in STAGES:
        docs = save_rows(stage(spark, docs, sf_dir))
        remove_saved_rows(spark, since=earlier, but_last=True)
    return docs
