"""Word vectors are trained once; neighbours and body embeddings follow from them."""

import random

import numpy as np
import pytest

from buzzline.functions.text import words
from buzzline.operators.embeddings import fit_word_vectors, near_pairs
from buzzline.plans import embeddings
from buzzline.plans.text import word_counts
from buzzline.sources import tables


@pytest.fixture(scope="module")
def vectors(spark, sf001):
    return {r.word: np.array(r.vector) for r in embeddings.word_vectors(spark, sf001).collect()}


def test_every_frequent_word_has_a_finite_vector(spark, sf001, vectors):
    counts = {r.word: r["count"] for r in word_counts(spark, sf001).collect()}
    assert set(vectors) == {w for w, n in counts.items() if n >= 5}
    assert all(v.shape == (10,) and np.isfinite(v).all() for v in vectors.values())


def test_words_used_alike_lie_close(spark):
    rng = random.Random(1)
    rows = [([rng.choice([f"{'abcd'[i % 4]}{rng.randrange(30)}", f"x{rng.randrange(20)}"]) for _ in range(12)],) for i in range(1600)]
    rows += [(["alone"],)] * 6 + [([],), (None,)]
    found = {r.word: np.array(r.vector) for r in fit_word_vectors(spark.createDataFrame(rows, "s array<string>"), "s", 10).collect()}
    assert found.pop("alone").tolist() == [0.0] * 10 and len(found) == 140
    names = sorted(found)
    unit = np.stack([found[n] / np.linalg.norm(found[n]) for n in names])
    nearest = np.argsort(-unit @ unit.T, axis=1)[:, 1:11]
    same = [names[j][0] == n[0] for n, row in zip(names, nearest) if n[0] != "x" for j in row]
    assert np.mean(same) > 0.9


def test_neighbours_follow_from_the_vectors(spark, sf001, vectors):
    probe = "shares" if "shares" in vectors else next(iter(sorted(vectors)))
    cosine = {w: float(v @ vectors[probe] / np.linalg.norm(v) / np.linalg.norm(vectors[probe])) for w, v in vectors.items() if w != probe}
    want = sorted(cosine, key=lambda w: (-cosine[w], w))[:40]
    rows = embeddings.similar_words(spark, sf001, probe).orderBy("rank").collect()
    assert [r.word for r in rows] == want and all(abs(r.similarity - cosine[r.word]) < 1e-9 for r in rows)


def test_body_embeddings_are_means_of_word_vectors(spark, sf001, vectors):
    dump = tables.post_dump(spark, sf001)
    want = {}
    for r in dump.select("id", "lastseents", words("body").alias("words")).collect():
        known = [vectors[w] for w in r.words or [] if w in vectors]
        want.setdefault((r.id, r.lastseents), []).append(np.mean(known, axis=0) if known else np.zeros(10))
    rows = embeddings.embedding_post_features(spark, sf001).collect()
    assert len(rows) == dump.count()
    assert all(min(np.abs(v - r.embedding).max() for v in want[r.id, r.lastseents]) < 1e-9 for r in rows)


def test_pairs_are_counted_before_they_become_rows(spark):
    rows = spark.createDataFrame([(["a", "b", "a"],)] * 500 + [(["a"],), ([],), (None,)], "s array<string>").coalesce(1)
    pairs = near_pairs(rows, "s", 5)
    names = {r.h: r.w for r in spark.sql("select w, xxhash64(w) as h from values ('a'), ('b') as t(w)").collect()}
    assert {tuple(sorted((names[r.a], names[r.b]))): r.n for r in pairs.collect()} == {("a", "b"): 1000, ("a", "a"): 500}
    assert "Generate" not in pairs._jdf.queryExecution().executedPlan().toString()
