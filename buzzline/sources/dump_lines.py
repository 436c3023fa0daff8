"""Validation and parsing of raw dump lines as they land.

A line is valid when the whole line is one JSON object with a non-empty string
``id``; integer counters, boolean flags, an array of string ``hashtags`` and an
array of object ``urls``, each of which may also be absent or null.  Unknown
fields are ignored.  Validation runs as an Arrow-batched pandas UDF with Python's
strict JSON parser (it rejects truncation, trailing text and byte-order marks);
valid lines are then parsed in the JVM with an explicit schema, never inferred.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzline.sources.schemas import LINE_COUNT_FIELDS, LINE_FLAG_FIELDS, LINE_TEXT_FIELDS

_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1

# The fields a landed post line is parsed into.
LINE_POST = T.StructType(
    [T.StructField(n, T.StringType()) for n in LINE_TEXT_FIELDS]
    + [T.StructField(n, T.LongType()) for n in LINE_COUNT_FIELDS]
    + [T.StructField(n, T.BooleanType()) for n in LINE_FLAG_FIELDS]
    + [T.StructField("hashtags", T.ArrayType(T.StringType())),
       T.StructField("urls", T.ArrayType(T.StructType([T.StructField("domain", T.StringType())])))]
)

POST_COLUMNS = ["line_id", *LINE_TEXT_FIELDS, *LINE_COUNT_FIELDS, *LINE_FLAG_FIELDS, "hashtags",
                "url_domains"]


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_value(line: str):
    """The one JSON value that a whole line is; raises ValueError if it isn't."""
    return json.loads(line, parse_constant=_no_constant)


def line_problem_text(line: str | None) -> str | None:
    """Why a line is not a valid post record, or None when it is."""
    if line is None or line.strip() == "":
        return "empty line"
    try:
        obj = read_value(line)
    except ValueError as err:
        return f"not one JSON value: {str(err).split(':')[0]}"
    except RecursionError:
        return "nested too deeply"
    if not isinstance(obj, dict):
        return "not a JSON object"
    rid = obj.get("id")
    if not isinstance(rid, str) or rid == "":
        return "id missing or not a non-empty string"
    for name in LINE_COUNT_FIELDS:
        v = obj.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)
                              or not _LONG_MIN <= v <= _LONG_MAX):
            return f"{name} is not an integer"
    for name in LINE_FLAG_FIELDS:
        v = obj.get(name)
        if v is not None and not isinstance(v, bool):
            return f"{name} is not a boolean"
    tags = obj.get("hashtags")
    if tags is not None and (not isinstance(tags, list) or not all(isinstance(t, str) for t in tags)):
        return "hashtags is not an array of strings"
    urls = obj.get("urls")
    if urls is not None and (not isinstance(urls, list) or not all(isinstance(u, dict) for u in urls)):
        return "urls is not an array of objects"
    return None


@F.pandas_udf(T.StringType())
def line_problem(lines: pd.Series) -> pd.Series:
    """Vectorised :func:`line_problem_text` over a batch of lines."""
    return lines.map(line_problem_text)


def with_problems(lines: DataFrame, line: str = "line", out: str = "reason") -> DataFrame:
    return lines.withColumn(out, line_problem(F.col(line)))


def parsed_post(line: Column | str = "line") -> Column:
    """The post fields of a valid line, parsed with the explicit line schema."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_json(c, LINE_POST)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid posts, quarantined lines) of a table of landed lines.

    Valid posts carry ``line_id`` and the parsed fields, with ``url_domains`` the
    domains of the urls elements in order.  Quarantined lines keep line_id,
    shard, line_no, the line as landed and the reason it failed.
    """
    checked = with_problems(lines)
    valid = (checked.where(F.col("reason").isNull())
             .select("line_id", parsed_post("line").alias("_p"))
             .select("line_id", *[F.col(f"_p.{n}").alias(n) for n in LINE_TEXT_FIELDS + LINE_COUNT_FIELDS
                                  + LINE_FLAG_FIELDS + ["hashtags"]],
                     F.transform("_p.urls", lambda u: u["domain"]).alias("url_domains")))
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_id", "shard", "line_no", "line", "reason")
    return valid, quarantine
