import numpy as np
import pytest

from buzzline.llm import vector_search


def brute_force(rows, queries, k):
    usable = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in usable:
            scored = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:k]
            out |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored)}
    return out


@pytest.mark.parametrize("block", [8192, 30])
def test_agrees_with_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(12)]  # ties
    rows += [(300, None), (301, [None] * 24), (302, [float("nan")] * 24), (303, [float("inf")] * 24), (304, [1.0, 2.0]), (None, rows[1][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    found = {tuple(r) for r in vector_search.top_k(table, table.where("vec_id % 4 = 0"), 5).collect()}
    assert found == brute_force([(i, None if v is None else [None if x is None else np.float32(x) for x in v]) for i, v in rows], range(0, 400, 4), 5)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_k(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.top_k(table.where("false"), table).collect() == []


def test_statistics_bound_the_inner_product():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(20, 30)), rng.normal(size=(40, 30))
    exact, before = a @ b.T, None
    for segments in (1, 2, 8, 30):
        bound = vector_search.segment_statistics(a, segments) @ vector_search.segment_statistics(b, segments).T
        assert (bound >= exact - 1e-9).all()
        assert before is None or bound.mean() <= before
        before = bound.mean()
