"""Reports on approximate quantiles, fitted linear models and authors without a name."""

import numpy as np
import pytest
from buzzline.plans import factors, profile
from buzzline.sources import tables


def test_approximate_quantiles_are_close_in_rank(spark, sf01):
    upvotes = np.sort([r.upvotes for r in tables.post_dump(spark, sf01).where("upvotes is not null").select("upvotes").collect()])
    for r in profile.upvote_quantiles_approx(spark, sf01).collect():
        low, high = np.searchsorted(upvotes, [r.value, r.value + 1]) / len(upvotes)
        assert low - 1e-3 <= r.p <= high + 1e-3


def test_posts_without_an_author_keep_their_row(spark):
    posts = spark.createDataFrame([("a", None, "1", 5), ("b", None, "2", 6), ("c", "x", "1", 7), ("d", "x", "2", None)],
                                  "id string, creator string, createdAt string, upvotes long")
    rows = {r.id: (r.n_earlier, r.avg_upvotes_earlier) for r in factors.author_history(posts).collect()}
    assert rows == {"a": (0, None), "b": (0, None), "c": (0, None), "d": (1, 7.0)}
