import pytest

from buzzline.operators.language import keep_language, language_hits, with_main_language, word_lists

# Made-up bodies for the test, one per language plus texts no list can judge.
BODIES = [
    (1, "The cat sat on the mat and it was happy"),
    (2, "El gato está en la casa de mi madre"),
    (3, "Der Hund ist nicht in dem Haus und wir sind hier"),
    (4, "Je ne sais pas ce que tu veux"),
    (5, ""),
    (6, None),
    (7, "MAGA 2020!!! #tag https://x.example/a"),
    (8, "I don't know what they WANT, but we are here"),
    (9, "Это не то, что мы хотели"),
    (10, "   "),
]


def test_keeps_english_bodies_only(spark):
    df = spark.createDataFrame(BODIES, "k int, body string")
    kept = sorted(r.k for r in keep_language(df, "body").collect())
    assert kept == [1, 8]
    assert keep_language(df, "body").columns == ["k", "body"]


def test_other_languages_and_counts(spark):
    df = spark.createDataFrame(BODIES, "k int, body string")
    assert sorted(r.k for r in keep_language(df, "body", "german").collect()) == [3]
    assert sorted(r.k for r in keep_language(df, "body", "russian").collect()) == [9]
    hits = {r.k: r.h for r in df.select("k", language_hits("body").alias("h")).collect()}
    assert hits[1]["english"] == 6  # the, on, the, and, it, was
    assert all(v == 0 for v in hits[6].asDict().values())
    assert all(v == 0 for v in hits[5].asDict().values())


def test_main_language_needs_more_than_half_of_the_common_words(spark):
    words = spark.createDataFrame([("the", "en"), ("and", "en"), ("und", "de"), ("der", "de"), (None, "de")], "word string, language string")
    df = spark.createDataFrame([(1, "The cat AND der Hund"), (2, "the und und"), (3, "the und"), (4, "чат"), (5, None)], "k int, body string")
    found = {r.k: (r.common_words, r.main_language) for r in with_main_language(df, "body", word_lists(words)).collect()}
    assert found == {1: (3, "en"), 2: (3, "de"), 3: (2, "mixed"), 4: (0, None), 5: (0, None)}
    assert {r.main_language for r in with_main_language(df, "body", {}).collect()} == {None}
    with pytest.raises(ValueError):
        word_lists(words, max_words=2)
