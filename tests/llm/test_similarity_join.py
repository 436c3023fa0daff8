import random

import pyarrow as pa
import pytest

from buzzline.llm import similarity_join
from buzzline.llm.components import connected_components
from buzzline.llm.words import PIECE_TEXTS, pieces, split_words
from tests.llm.rows import by_id, documents, lowered, odd_texts, prose, words


def gram_set(text, size):
    own = words(lowered(text))
    return {tuple(own[a:a + size]) for a in range(max(1, len(own) - size + 1))} if own else set()


def brute_force(texts, size, threshold):
    sets, group = [gram_set(text, size) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def near_copies(n, edits, size=80):
    """One text and copies of it with a few words changed."""
    rng = random.Random(n)
    base, out = prose(rng, size).split(), []
    for i in range(n):
        copy = list(base)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(size)] = f"new{rng.randrange(1000)}"
        out.append(" ".join(copy))
    return out


def answers(df):
    return {i: (r.n_shingles, r.component_id) for i, r in by_id(df).items()}


@pytest.mark.parametrize(("size", "threshold"), [(3, 90), (5, 80)])
def test_agrees_with_brute_force(spark, size, threshold):
    texts = odd_texts() + near_copies(40, 4)
    found = similarity_join.near_duplicates(documents(spark, texts), size, threshold)
    assert answers(found) == brute_force(texts, size, threshold)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 16)
    texts = near_copies(150, 5)
    want = brute_force(texts, 3, 90)
    assert len({group for _, group in want.values()}) > 5
    assert answers(similarity_join.near_duplicates(documents(spark, texts), 3, 90)) == want


def test_keeps_the_smallest_id_of_each_group(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, "", "x"])
    kept = similarity_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_empty_table(spark):
    assert similarity_join.near_duplicates(documents(spark, [])).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3), (300, 299)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 300: 299}


def test_sets_of_a_full_piece_of_short_texts():
    texts = pa.array([f"a{i} b c d" for i in range(PIECE_TEXTS - 1)] + [""])
    grams, first = similarity_join._gram_sets(split_words(texts), 3)
    assert [row for row, _ in pieces(texts)] == [0]
    assert (first[1:-1] - first[:-2] == 2).all() and first[-1] == first[-2] == len(grams)


def test_short_texts_with_an_empty_one_last(spark):
    rows = spark.createDataFrame([(i, f"a{i} b c d" if i < PIECE_TEXTS - 1 else "") for i in range(PIECE_TEXTS)],
                                 "doc_id long, text string").coalesce(1)
    found = by_id(similarity_join.gram_sketches(rows, 3, 90))
    assert [found[i].n_shingles for i in range(PIECE_TEXTS)] == [2] * (PIECE_TEXTS - 1) + [0]
