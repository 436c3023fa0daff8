import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from buzzline.llm import language_model
from tests.llm.rows import by_id, documents, lowered, odd_texts, words


def test_counts_and_base_agree_with_brute_force(spark):
    texts = odd_texts()
    held = {i for i in range(len(texts)) if i % 4 == 1}
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in [*words(lowered(t)), None])
    total, distinct = sum(counts.values()), len(counts)
    found = by_id(language_model.score_texts(documents(spark, texts).repartition(3), F.col("doc_id") % 4 == 1))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, row = [*words(lowered(text)), None], found[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held, len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        assert row.score <= 0


def test_learns_which_words_follow_each_other(spark):
    rng = np.random.default_rng(5)
    # Two kinds of words take turns, so classes predict far better than single words.
    texts = [" ".join(f"{'ab'[k % 2]}{rng.integers(30)}" for k in range(60)) for _ in range(600)]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") % 5 == 0).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.2


def test_rare_words_are_classed_by_their_own_contexts(spark):
    rng = np.random.default_rng(5)
    # Most words are none of the frequent ones, and all have the same ending.
    texts = [" ".join(f"{'ab'[k % 2]}{rng.integers(1500)}xyz" for k in range(60)) for _ in range(1000)]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") % 5 == 0).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    print("gain", gain)
    assert gain > 0.2


def test_clustering_separates_items_that_take_turns():
    bigrams = np.zeros((9, 9))
    bigrams[:4, 4:8] = bigrams[4:8, :4] = 10
    of = language_model.exchange_clustering(bigrams, classes=3)
    assert len(set(of[:4])) == 1 and len(set(of[4:8])) == 1 and of[0] != of[4] and of[8] == 2


def test_chances_add_up_to_one():
    rng = np.random.default_rng(6)
    steps = language_model.transition_scores(rng.integers(0, 9, (language_model.ITEMS,) * 2).astype(float),
                                             rng.integers(0, language_model.CLASSES, language_model.ITEMS))
    assert np.allclose((10 ** steps).sum(axis=1), 1)


def test_empty_table(spark):
    assert language_model.score_texts(documents(spark, []), F.lit(False)).collect() == []


def test_words_have_their_places_whatever_the_size():
    rng = np.random.default_rng(8)
    for size in (1, 2, 1000):
        known = np.unique(rng.integers(0, 2**64, size, np.uint64))
        at = rng.integers(0, len(known), 3000)
        assert (language_model.Places(known).of(known[at]) == at).all()


def test_each_word_has_one_list_of_all_its_contexts(spark):
    texts = [f"w{i % 7} rare{i} w{i % 5}" for i in range(300)]
    of = np.arange(language_model.ITEMS) % (language_model.CLASSES - 1)
    of[-1] = language_model.CLASSES - 1
    items = language_model.Items(np.zeros(0, np.uint64))
    rows = language_model.word_contexts(documents(spark, texts).repartition(5), items, of, 3).collect()
    assert len({r.stem for r in rows}) == len(rows) == 307
    # Each word stands after one class and before another.
    assert sum(c // language_model.CONTEXTS for r in rows for c in r.contexts) == 2 * 900
