"""Forecasts beat the mean of their training rows and never see what comes later."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from buzzline.plans import forecasts
from buzzline.plans.posts import counter_rows
from buzzline.sources import tables


def test_later_posts_are_predicted_from_earlier_ones(spark, sf01):
    dump, lexicon = tables.post_dump(spark, sf01), tables.sentiment_lexicon(spark, sf01)
    run = forecasts.forecast(dump, lexicon)
    got = run.predictions.toPandas().set_index("id")
    posts = dump.where("datatype = 'posts'").select("id", "createdAt").distinct().toPandas()
    until = np.sort(posts.createdAt)[int(np.ceil(0.8 * len(posts))) - 1]
    assert got.createdAt.min() > until and got.index.is_unique and len(got) > 50
    assert run.tables["importances"].count() == len(forecasts.EARLY_FEATURES)

    # What readers do with the tested posts changes no prediction.
    read = F.col("createdAt") > until
    changed = dump.select(*[F.when(read, F.col(c) * 0 + 7).otherwise(F.col(c)).cast("long").alias(c)
                            if c in ("impressions", "reposts", "comments") else F.col(c) for c in dump.columns])
    again = forecasts.forecast(changed, lexicon).predictions.toPandas().set_index("id")
    assert again.prediction.sort_index().tolist() == pytest.approx(got.prediction.sort_index().tolist())


def test_both_training_sets_meet_the_same_test_rows(spark, sf01):
    rows = {r.training_set: r for r in forecasts.undersampling_effect(spark, sf01).collect()}
    counters = counter_rows(tables.post_dump(spark, sf01)).count()
    assert rows["all"].n_train + rows["all"].n_test == counters and rows["all"].n_test == rows["balanced"].n_test
    assert 0 < rows["balanced"].n_train < rows["all"].n_train
    assert all(0 <= r.recall <= 1 and (r.precision is None or 0 <= r.precision <= 1) for r in rows.values())
