"""Toxicity and quality: held-out accuracy on made-up labelled texts, and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from buzzline.llm import quality, toxicity
from tests.llm.rows import by_id, documents, odd_texts, prose


def labelled(spark, make, n=1200):
    """Texts of two kinds, every other one of label 1, with a label table."""
    rng = random.Random(8)
    texts = [make(rng, i % 2) for i in range(n)] + odd_texts()
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(n)] + [(None, 1, 1), (n, None, None)],
                                   "doc_id long, toxic int, quality int")
    return documents(spark, texts), labels, n


def toxic_text(rng, toxic):
    own = prose(rng, 80).split()
    if toxic:
        # Invented insults: one word as it is, and one stem with changing endings.
        own[rng.randrange(80)] = rng.choice(["blockhead", f"dunder{rng.choice(['ing', 'ed', 'er', 'ly'])}"])
    return " ".join(own)


def quality_text(rng, good):
    own = prose(rng, 80).split()
    return " ".join(own if good else [f"{w.upper()}!!" for w in own] if rng.random() < 0.5 else [w for w in own[:8] for _ in range(10)])


def accuracy(scores, n, held):
    return np.mean([(scores[i].score >= 0.5) == bool(i % 2) for i in range(n) if i % 4 == held])


def test_toxicity_finds_learned_insults_in_held_out_texts(spark):
    docs, labels, n = labelled(spark, toxic_text)
    model = toxicity.train(docs, labels, F.col("doc_id") % 4 > 1)
    scores = by_id(toxicity.score_toxicity(docs, model))
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores.values())
    assert accuracy(scores, n, 2) > 0.95 and accuracy(scores, n, 3) > 0.95
    kept = toxicity.drop_toxic(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in scores.items() if r.score < 0.5}


def test_clauses_weigh_targets_negation_and_reports():
    hashes = toxicity._read(pa.array(["idiot"])).hashes & ~np.uint64(3)
    insults = toxicity.Insults(hashes, np.array([5.0]))
    texts = ["an idiot", "you idiot", "not an idiot", "they said idiot", "nothing here", "", "not here. an IDIOT!"]
    plain, you, negated, reported, none, empty, split = toxicity.score_clauses(pa.array(texts), insults)[:, 0]
    assert you > plain > max(negated, reported) > none == empty == 0
    assert split == plain  # negation ends with its clause


def test_threats_count_without_an_insult():
    none = toxicity.Insults(np.zeros(0, np.uint64), np.zeros(0))
    texts = ["I will kill you", "I will kill", "I will not kill", "I will see you", "I will see you, or kill you"]
    target, plain, negated, clean, second = toxicity.score_clauses(pa.array(texts), none)[:, 0]
    assert target > plain > negated > clean == 0
    assert second == target


def test_composition_equals_reading_in_turn():
    parts = [toxicity.negation(), toxicity.aimed(toxicity.THREAT, 1.5), toxicity.aimed(toxicity.INSULT, 1.2),
             toxicity.reported_speech()]
    rng = random.Random(4)
    for _ in range(300):
        roles = rng.choices(toxicity.ROLES, k=rng.randrange(12))
        weights = [rng.random() for _ in roles]
        passed, left, factor = roles, weights, 1.0
        for part in parts:
            state, out = 0, []
            for i, role in enumerate(passed):
                state, role, scale = part.steps[state][role]
                out.append(role)
                left = [*left[:i], left[i] * scale, *left[i + 1:]]
            passed, factor = out, factor * part.final[state]
        assert toxicity.GRAMMAR.clause_weight(roles, weights) == pytest.approx(sum(left) * factor)


@pytest.mark.parametrize(("stronger", "weaker"), [
    ("you idiot", "an idiot"),  # target of an insult
    ("idiot that you are", "idiot that they are"),
    ("an idiot", "not an idiot"),  # negation
    ("you idiot", "you are not an idiot"),
    ("not here or there is an idiot", "there is not an idiot"),  # out of the negation's reach
    ("you idiot", "he said you idiot"),  # reported speech
    ("I will kill you", "I will kill time"),  # target of a threat
    ("I will kill you", "I will not kill you"),
    ("I will kill you", "they wrote I will kill you"),
    ("I will kill you idiot", "I will kill you"),  # both
])
def test_composed_grammar_ranks_clauses(stronger, weaker):
    insults = toxicity.Insults(toxicity._read(pa.array(["idiot"])).hashes & ~np.uint64(3), np.array([5.0]))
    more, less = toxicity.score_clauses(pa.array([stronger, weaker]), insults)[:, 0]
    assert more > less > 0


def test_quality_recognises_junk_in_held_out_texts(spark):
    docs, labels, n = labelled(spark, quality_text)
    model = quality.train(docs, labels, F.col("doc_id") % 4 > 1)
    scores = by_id(quality.score_quality(docs, model))
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores.values())
    assert accuracy(scores, n, 2) > 0.95 and accuracy(scores, n, 3) > 0.95


@pytest.mark.parametrize(("module", "score"), [(toxicity, toxicity.score_toxicity), (quality, quality.score_quality)])
def test_no_labels_and_no_documents(spark, module, score):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    docs = documents(spark, ["a b c", None, ""])
    model = module.train(docs, none, F.lit(False))
    assert all(0 <= r.score <= 1 for r in score(docs, model).collect())
    empty = documents(spark, [])
    assert score(empty, module.train(empty, none, F.lit(False))).collect() == []
