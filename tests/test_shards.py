"""The processed table of a store of shards equals that of all records prepared together."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from buzzline.plans import pipeline, shards
from buzzline.sources import tables


def bag(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def inputs(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    landed = shards.landed_records(tables.dump_lines(spark, folder))
    dump = tables.post_dump(spark, folder).select(F.lit("post_dump").alias("shard"), *landed.columns[1:])
    return folder, dump, landed, tables.sentiment_lexicon(spark, folder)


def test_shards_give_the_table_of_all_records(spark, inputs, tmp_path):
    folder, dump, landed, lexicon = inputs
    together = pipeline.prepare(dump.unionByName(landed, allowMissingColumns=True), lexicon).processed
    expected = bag(together)
    got = shards.add_dump_shards(spark, folder)
    assert got.dtypes == together.dtypes and bag(got) == expected

    # Other cuts in another order, one shard twice, and an addition that was stopped half way.
    store = str(tmp_path / "store")
    cut = landed.withColumn("shard", F.concat(F.lit("lines/"), F.pmod(F.hash("id"), F.lit(3))))
    shards.add_shards(cut.where("shard <> 'lines/0'"), lexicon, store)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shards, "_PARTS", ("rows", "missing"))
        with pytest.raises(KeyError):
            shards.add_shards(dump, lexicon, store)
    shards.add_shards(dump, lexicon, store)
    shards.add_shards(cut, lexicon, store)
    shards.add_shards(cut, lexicon, store)
    assert bag(shards.prepared_table(spark, store).processed) == expected


def test_urls_of_lines_keep_only_text(spark):
    # Made-up lines.
    line = '{"id": "a", "urls": [{"domain": 5, "metadata": {"mimeType": "t/x"}}, {"domain": "d", "metadata": 7}, {}]}'
    lines = spark.createDataFrame([(1, "s", 1, line), (2, "s", 2, '{"id": 1}')], "line_id long, shard string, line_no long, line string")
    (row,) = shards.landed_records(lines).collect()
    assert [(u.domain, u.metadata.mimeType) for u in row.urls] == [(None, "t/x"), ("d", None), (None, None)]
