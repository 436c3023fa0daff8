import numpy as np
import pytest

from buzzline.llm import repeated_spans
from tests.llm.rows import by_id, documents, odd_texts, words


def brute_force(texts, window):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        own = words(text)
        windows = [tuple(own[a:a + window]) for a in range(len(own) - window + 1)]
        gone = {a + k for a, w in enumerate(windows) if w in seen for k in range(window)}
        seen.update(windows)
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@pytest.mark.parametrize("window", [50, 12])
def test_agrees_with_brute_force(spark, window):
    texts = odd_texts()
    found = by_id(repeated_spans.drop_repeated_spans(documents(spark, texts).repartition(5), window))
    want = brute_force(texts, window)
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in found.items()} == want


def test_repeated_rows_lose_the_same_words_and_null_ids_none(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, passage), (None, passage)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_removed) for r in repeated_spans.drop_repeated_spans(docs).collect())
    assert found == [("1", 0), ("2", 60), ("2", 60), ("None", 0)]


def test_repeated_id_with_another_text_keeps_its_own_words(spark):
    passage, own = (" ".join(f"{c}{i}" for i in range(60)) for c in "po")
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, own), (3, own)], "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in repeated_spans.drop_repeated_spans(docs).collect())
    assert found == [(1, passage), (2, ""), (2, own), (3, "")]


def test_equal_hashes_of_other_words_delete_nothing():
    words = [b"a", b"b", b"c", b"d"]
    right, wrong = repeated_spans.words_digest(words[1:3]), repeated_spans.words_digest([b"b", b"x"])
    starts, stops = np.array([1]), np.array([3])
    assert repeated_spans.kept_words(words, starts, stops, [right]) == [b"a", b"d"]
    assert repeated_spans.kept_words(words, starts, stops, [wrong]) == words


def test_empty_table(spark):
    assert repeated_spans.drop_repeated_spans(documents(spark, [])).collect() == []
