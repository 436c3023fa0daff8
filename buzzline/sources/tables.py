"""Parquet tables of a data folder, each read with its explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from buzzline.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables use their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def post_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_dump")


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_lexicon")


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def score_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_log")
