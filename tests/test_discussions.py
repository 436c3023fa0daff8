"""Influence of authors, against a direct solution of its equation."""

import numpy as np
import pytest

from buzzline.plans import discussions

SCHEMA = "id string, creator string, datatype string, parent string, lastseents string, upvotes long, createdAt string"


def solved(records):
    """Influence by a dense matrix, for records that occur once per id."""
    owner = {r[0]: r[1] for r in records}
    names = sorted({r[1] for r in records})
    votes = np.zeros((len(names), len(names)))
    for _, creator, kind, parent, *_ in records:
        if kind == "comments" and parent in owner and owner[parent] != creator:
            votes[names.index(creator), names.index(owner[parent])] += 1
    given = votes.sum(1, keepdims=True)
    passed = np.where(given > 0, votes / np.maximum(given, 1), 1 / len(names))
    influence = np.linalg.solve(np.eye(len(names)) - 0.85 * passed.T, np.full(len(names), 0.15 / len(names)))
    return {n: (votes[:, i].sum(), votes[i].sum(), influence[i]) for i, n in enumerate(names)}


@pytest.mark.parametrize("n_comments", [0, 400])
def test_influence_solves_its_equation(spark, n_comments):
    rng = np.random.default_rng(5)
    records = [(f"p{i}", f"a{i % 17}", "posts", None, "2", i, "1") for i in range(40)]
    for i in range(n_comments):
        parent = rng.choice(["p0", f"p{rng.integers(40)}", f"c{rng.integers(max(i, 1))}", "gone"])
        records.append((f"c{i}", f"a{rng.integers(12)}", "comments", str(parent), "2", None, "1"))
    older = [(*r[:1], "other", *r[2:4], "1", *r[5:]) for r in records[:20]]  # earlier scrapes don't count
    folder = {"post_dump": spark.createDataFrame(records + records[::3] + older, SCHEMA)}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(discussions.tables, "post_dump", lambda spark, name: folder["post_dump"])
        got = {r.creator: (r.votes_received, r.votes_given, r.influence) for r in discussions.author_influence(spark, "").collect()}
    expected = solved(records)
    assert set(got) == set(expected)
    assert all(got[n] == pytest.approx(expected[n], rel=1e-6) for n in expected)
    assert sum(v[2] for v in got.values()) == pytest.approx(1)
