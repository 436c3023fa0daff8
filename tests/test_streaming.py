"""Streaming ingest survives restarts: lines landed after a stop are picked up,
and a batch whose commit was lost is replayed without leaving a second copy."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from buzzline.functions.columns import bin_upvotes
from buzzline.plans.ingest import merge_rescraped
from buzzline.sources import tables
from buzzline.sources.dump_lines import split_lines
from buzzline.sources.schemas import DUMP_LINES
from buzzline.streaming import lines as S


def _post(i: int, upvotes) -> str:
    # Made-up post records for the test.
    return json.dumps({"id": f"p{i}", "creator": f"c{i % 3}", "datatype": "posts", "body": f"body {i}",
                       "lastseents": f"2024011{i % 10}000000", "upvotes": upvotes, "comments": i,
                       "impressions": 10 * i, "reposts": 1, "hashtags": ["t"]})


LINES = [_post(1, 5), "{not json", _post(2, 1500), _post(3, None), "", _post(4, 99999),
         '{"id": 7, "upvotes": 1}', _post(5, 2000), _post(6, 1000), '{"id": "p9", "upvotes": "1.2k"}']


def _land(spark, landing: str, rows: list[tuple[int, str]]) -> None:
    frame = spark.createDataFrame(
        [(1000 + i, "shard_a", i, datetime(2024, 1, 20, 0, i), line) for i, line in rows], DUMP_LINES)
    frame.coalesce(1).write.mode("append").parquet(landing)


def _all_lines(spark):
    return spark.createDataFrame(
        [(1000 + i, "shard_a", i, datetime(2024, 1, 20, 0, i), line) for i, line in enumerate(LINES)], DUMP_LINES)


def test_ingest_restart_and_replay(spark):
    ws = tempfile.mkdtemp(prefix="stream-")
    landing, posts, bad, ckpt = (os.path.join(ws, d) for d in ("landing", "posts", "bad", "ckpt"))
    rows = list(enumerate(LINES))
    _land(spark, landing, rows[:5])
    S.start_ingest(S.line_stream(spark, landing), posts, bad, ckpt).awaitTermination()
    _land(spark, landing, rows[5:])
    S.start_ingest(S.line_stream(spark, landing), posts, bad, ckpt).awaitTermination()
    # Lose the record that the last batch finished; the restart must replay it.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    S.start_ingest(S.line_stream(spark, landing), posts, bad, ckpt).awaitTermination()

    valid, quarantined = split_lines(_all_lines(spark))
    got = S.read_batches(spark, posts)
    assert sorted(map(tuple, got.select(*valid.columns).collect())) == sorted(map(tuple, valid.collect()))
    assert sorted(r.line_id for r in S.read_batches(spark, bad).collect()) == \
        sorted(r.line_id for r in quarantined.collect())


def test_bin_counts_restart(spark):
    ws = tempfile.mkdtemp(prefix="stream-")
    landing, counts, ckpt = (os.path.join(ws, d) for d in ("landing", "counts", "ckpt"))
    rows = list(enumerate(LINES))
    _land(spark, landing, rows[:4])
    S.start_bin_counts(S.line_stream(spark, landing), counts, ckpt).awaitTermination()
    _land(spark, landing, rows[4:])
    S.start_bin_counts(S.line_stream(spark, landing), counts, ckpt).awaitTermination()
    valid, _ = split_lines(_all_lines(spark))
    expected = (valid.withColumn("upvote_bin", bin_upvotes("upvotes")).where(F.col("upvote_bin").isNotNull())
                .groupBy("upvote_bin").count())
    got = spark.read.parquet(counts)
    assert sorted(map(tuple, got.select("upvote_bin", "count").collect())) == \
        sorted(map(tuple, expected.collect()))


def test_current_posts_restart_replay_and_compaction(spark, sf001):
    ws = tempfile.mkdtemp(prefix="stream-")
    landing, current, bad, ckpt = (os.path.join(ws, d) for d in ("landing", "current", "bad", "ckpt"))
    dump = tables.post_dump(spark, sf001).where(F.col("id").startswith("0"))
    seen = [r.id for r in dump.select("id").limit(3).collect()]
    # Made-up re-scrapes of posts that the dump holds, and of new ones.
    rows = list(enumerate(LINES + [_post(2, 7), *(_post(i, 3).replace(f'"p{i}"', f'"{post}"') for i, post in enumerate(seen))]))
    S.seed_current(dump, current)
    for part in (rows[:4], rows[4:9], rows[9:]):
        _land(spark, landing, part)
        S.start_current_posts(S.line_stream(spark, landing), current, bad, ckpt, compact_every=2).awaitTermination()
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    S.start_current_posts(S.line_stream(spark, landing), current, bad, ckpt, compact_every=2).awaitTermination()

    frame = spark.createDataFrame([(1000 + i, "shard_a", i, datetime(2024, 1, 20, 0, i), line) for i, line in rows], DUMP_LINES)
    want = merge_rescraped(dump, split_lines(frame)[0])
    assert sorted(map(repr, S.read_current(spark, current).select(*want.columns).collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(f"{current}/batch=2").count() <= len(rows[9:])
