"""Lines that break parsers are set aside, and repeated imports add nothing twice."""

import pytest
from pyspark.sql import functions as F

from buzzline.operators.reshape import NameClashError, flatten
from buzzline.plans import ingest
from buzzline.sources import tables
from buzzline.sources.dump_lines import line_problem_text
from buzzline.sources.json_lines import import_json_lines
from buzzline.sources.schemas import POST_DUMP


def test_deep_nesting_and_non_json_numbers_are_problems():
    assert line_problem_text('{"id": "a", "x": ' + "[" * 200_000 + "]" * 200_000 + "}")
    assert line_problem_text('{"id": "a", "x": NaN}') and line_problem_text('{"id": "a", "x": -Infinity}')
    assert line_problem_text('{"id": "a", "x": 1.5}') is None


def test_a_second_ingest_adds_nothing(spark, sf001, tmp_path):
    lines, posts, bad = tables.dump_lines(spark, sf001), str(tmp_path / "posts"), str(tmp_path / "bad")
    ingest.ingest_to_tables(lines, posts, bad)
    counts = [spark.read.parquet(p).count() for p in (posts, bad)]
    ingest.ingest_to_tables(lines, posts, bad)
    assert [spark.read.parquet(p).count() for p in (posts, bad)] == counts and sum(counts) == lines.count()


def test_nested_dump_survives_json_lines(spark, sf001, tmp_path):
    dump = tables.post_dump(spark, sf001).withColumn("controversy", F.nanvl("controversy", F.lit(None).cast("double")))
    lines = dump.select(F.to_json(F.struct(*dump.columns)).alias("line"))
    broken = spark.createDataFrame([('{"id": "x", "body": "cut',), ("[1]",), ("null",), ('{"id": "x"} more',), ("",),
                                    ('{"id": "x"} {"id": "y"}',), ('{"id": "z"}}',)], "line string")
    lines.union(broken).write.text(str(tmp_path / "dump"))
    rows = import_json_lines(spark, str(tmp_path / "dump"), POST_DUMP, str(tmp_path / "broken"))
    assert rows.exceptAll(dump).isEmpty() and dump.exceptAll(rows).isEmpty()
    assert spark.read.parquet(str(tmp_path / "broken")).count() == 6


def test_flattening_refuses_clashing_names(spark):
    with pytest.raises(NameClashError):
        flatten(spark.sql("select named_struct('b', 1) as a, 2 as a_b"))
