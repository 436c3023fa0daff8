import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from buzzline.llm import exact_dedup
from tests.llm.rows import by_id, documents, odd_texts


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_texts_by_their_smallest_id(spark):
    texts = odd_texts()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(normal(text), []).append(i)
    found = by_id(exact_dedup.find_copies(documents(spark, texts).repartition(20)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        group, row = groups[normal(text)], found[i]
        assert (row.keep_id, row.group_size, row.kept) == (group[0], len(group), i == group[0])
        assert row.text_sha256 == hashlib.sha256(normal(text).encode()).hexdigest()


def test_drops_all_but_the_smallest_and_keeps_columns(spark):
    docs = documents(spark, ["a b", "a  b", "c", None, ""])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_null_ids_stay_and_never_win(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (7, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.find_copies(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(None, 5, 3), (5, 5, 3), (7, 5, 3), (None, None, 1)}
    assert sorted(str(r.doc_id) for r in exact_dedup.drop_copies(docs).collect()) == ["5", "None", "None"]


def test_empty_table(spark):
    assert exact_dedup.find_copies(documents(spark, [])).collect() == []


def test_merges_sorted_runs_to_smallest_ids():
    keys = np.array([b"a", b"c", b"d", b"a", b"b", b"d", b"d"], exact_dedup.KEY)
    ids = pa.array([7, None, 5, 3, None, 9, 4])
    merged, smallest, counts = exact_dedup.merge_sorted(keys, ids, np.array([1, 2, 1, 1, 1, 3, 1]))
    assert merged.tolist() == [b"a", b"b", b"c", b"d"]
    assert smallest.to_pylist() == [3, None, None, 4]
    assert counts.tolist() == [2, 1, 2, 5]


def test_many_runs_and_runs_cut_from_the_start(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "RUN_ENTRIES", 2)
    rng = random.Random(3)
    rows = [(f"id{rng.randrange(10**6):06}", f"t{rng.choice([0, rng.randrange(300)])}") for _ in range(900)]
    want = {}
    for name, text in rows:
        least, n = want.get(text, (name, 0))
        want[text] = (min(least, name), n + 1)
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id string, text string").repartition(70)).collect()
    text_of = {hashlib.sha256(text.encode()).hexdigest(): text for text in want}
    assert len(found) == len(rows)
    assert all((r.keep_id, r.group_size) == want[text_of[r.text_sha256]] for r in found)
