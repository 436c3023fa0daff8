import random
import re
from collections import Counter

import pytest

from buzzline.llm import spelling
from tests.llm.rows import documents, lowered, odd_texts


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(counts, ratio=5):
    letters, forms, rows = sorted(set("".join(counts))), {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= ratio * n:
            forms[word] = best
        rows[word] = (n, len(near), counts[best] if word in forms else None)
    out = set()
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        out.add((word, forms.get(word), root, n, n_near, form_n))
    return out


def invented_words(rng):
    """Random words with variants of variants, permuted letters and long repeats."""
    words = {"".join(rng.choices("abcdeéz", k=rng.randrange(6, 10))) for _ in range(400)}
    words |= {"".join(rng.sample("abcdef", 6)) for _ in range(300)} | {"e" * n for n in range(6, 24)} | {"ß" * 7, "ß" * 8}
    for _ in range(3):
        words |= {rng.choice(sorted(edits(w, "abexyü"))) for w in sorted(words)[::3]}
    return {w: 5 ** rng.randrange(1, 8) + rng.randrange(3) for w in words}


@pytest.mark.parametrize("part, few", [(10_000, 100), (40, 0)])
def test_forms_agree_with_brute_force(spark, monkeypatch, part, few):
    monkeypatch.setattr(spelling, "PART_WORDS", part)
    monkeypatch.setattr(spelling, "_FEW_PAIRS", few)
    counts = invented_words(random.Random(8))
    table = spark.createDataFrame([(1, n, w, "x", 2) for w, n in counts.items()] + [(1, 9, None, "y", 3)],
                                  "root int, n long, word string, part string, near int")
    found = {tuple(r) for r in spelling.group_variants(table).collect()}
    assert found == brute_force(counts) and sum(form is not None for _, form, *_ in found) > 100


def test_words_are_counted_in_whole_texts(spark):
    texts = odd_texts() + ["Straße ÉCOLE école naïveté×2 ÷", "changed Changed CHANGED chang3d", "Abcdefg " * 7]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lowered(t)))
    expected = {(w, n) for w, n in counts.items() if len(w) >= 4 and n >= 2}
    assert {tuple(r) for r in spelling.count_words(documents(spark, texts), 4, 2).collect()} == expected and expected


def test_no_words(spark):
    assert spelling.group_variants(spelling.count_words(documents(spark, []))).collect() == []
    assert spelling.group_variants(spelling.count_words(documents(spark, [None, "", "a b"]))).collect() == []
