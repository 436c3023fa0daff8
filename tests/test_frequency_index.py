"""Frequency codes of category values: the per-field window and the range-partitioned
ranking (taken for very wide fields) give the same codes as a brute-force count."""

from collections import Counter

import pytest

from buzzline.operators import features


def brute_force(rows):
    counts = Counter()
    for field, value, weight in rows:
        counts[(field, value)] += weight
    out = {}
    for field in {f for f, _ in counts}:
        ranked = sorted(((v, c) for (f, v), c in counts.items() if f == field), key=lambda p: (-p[1], p[0]))
        for i, (v, c) in enumerate(ranked):
            out[(field, v)] = (c, float(i))
    return out


ROWS = [
    # ties on count are ordered by value; weights stand for repeated flat rows
    ("domain", "b.example", 2), ("domain", "a.example", 2), ("domain", "c.example", 1),
    ("domain", "a.example", 1), ("domain", "No link", 5), ("mime", "text/html", 1),
    ("mime", "No mimetype", 1), ("mime", "image/gif", 3), ("mime", "Text/HTML", 1),
]


@pytest.mark.parametrize("widest", [features.RANK_IN_TASK_MAX_VALUES, 0])
def test_codes_match_brute_force(spark, monkeypatch, widest):
    monkeypatch.setattr(features, "RANK_IN_TASK_MAX_VALUES", widest)
    df = spark.createDataFrame(ROWS, "field string, value string, weight long").repartition(3)
    got = {(r.field, r.value): (r["count"], r["index"])
           for r in features.frequency_index(df, "field", "value", "weight").collect()}
    assert got == brute_force(ROWS)
