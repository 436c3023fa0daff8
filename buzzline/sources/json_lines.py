"""Nested dumps as JSON-lines files: one JSON object per line."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzline.sources.dump_lines import read_value

_BROKEN = "_broken_line"


def _is_object(line: str) -> bool:
    try:
        return isinstance(read_value(line), dict)
    except (ValueError, RecursionError):
        return False


@F.pandas_udf(T.BooleanType())
def is_one_object(lines: pd.Series) -> pd.Series:
    """Whether each whole line is one JSON object, with nothing before or after it."""
    return lines.map(_is_object)


def import_json_lines(spark: SparkSession, path: str, schema: T.StructType, quarantine: str | None = None) -> DataFrame:
    """The records of every whole line under ``path``, typed by ``schema``, never inferred.

    Lines that are no JSON object or don't fit the schema are left out; with
    ``quarantine`` they are written there as Parquet with file and line.  Empty lines
    are skipped.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"))
    target = T.StructType([*schema.fields, T.StructField(_BROKEN, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN}
    parsed = lines.where(F.trim("value") != "").withColumn("one", is_one_object("value")).withColumn("record", F.from_json("value", target, options))
    whole = F.col(f"record.{_BROKEN}").isNull() & F.col("one")
    if quarantine is not None:
        parsed.where(~whole).select("file", F.col("value").alias("line")).write.mode("overwrite").parquet(quarantine)
    return parsed.where(whole).select(*[F.col(f"record.{name}").alias(name) for name in schema.names])
