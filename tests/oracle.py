"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["post_dump", "dump_lines", "sentiment_lexicon", "model_runs", "score_log",
          "regional_dump", "language_words"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def bag(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(spark_df, folder: str, sql: str, digits: int = 6):
    con = duck(folder)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = bag(got, digits), bag(expected, digits)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; "
                             f"missing {missing}; extra {extra}")
