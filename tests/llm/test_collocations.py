import random
import re
from collections import Counter

import pytest

from buzzline.llm import collocations
from tests.llm.rows import lowered, odd_texts


def brute_force(rows, min_count, reported, longest=4):
    counts, total = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = set()
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * found[p[i:i + k]]}
        scored = []
        for p, a in phrases.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:reported], 1):
            result.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return result


def table(spark, rows):
    """Texts with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(lang, text, 1, "x", 2) for lang, text in rows], "lang string, text string, n int, phrase string, a int")


@pytest.mark.parametrize("part_bytes, often", [(12 << 20, 100), (5000, 50)])
def test_agrees_with_brute_force(spark, monkeypatch, part_bytes, often):
    monkeypatch.setattr(collocations, "PART_BYTES", part_bytes)
    monkeypatch.setattr(collocations, "SEEN_OFTEN", often)
    rng = random.Random(11)
    common = ["of the", "New  York\tcity", "a a a", "é ü", "in spite of it"]
    signs = [" ", " ", " ", " ", "\t", ", ", ".", "\n", " ; ", "  ", "   "]

    def text(n):
        return "".join((rng.choice(common) if rng.random() < 0.3 else f"W{rng.randrange(12)}") + rng.choice(signs) for _ in range(n))

    rows = [(rng.choice(["en", "en", "de", None]), text(rng.randrange(60))) for _ in range(300)]
    rows += [("en", t) for t in odd_texts()] + [("fr", None), ("es", ""), ("en", text(4000)), ("it", "one two " * 40)]
    rows += rows[:20]
    for min_count, reported in ((5, 40), (30, 2000)):
        found = {tuple(r) for r in collocations.collocations(table(spark, rows).repartition(5), 4, min_count, reported).collect()}
        expected = brute_force(rows, min_count, reported)
        assert found == expected and len(found) > 20


def test_no_phrases(spark):
    assert collocations.collocations(table(spark, [])).collect() == []
    assert collocations.collocations(table(spark, [("en", None), (None, "a b c")])).collect() == []
