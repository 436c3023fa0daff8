import os
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from buzzline.llm import packing
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    # Made-up texts with signs that tokenizers treat specially.
    texts = ["ΟΔΟΣ Σ á x  it's don't'll", "<|endoftext|>a \x01b \x01 c", "", "  x y\x85z\x1cq", "İI ſK 123 ½²  ﬁ", "é \n\t q"]
    encoder = packing.WordEncoder(tokenizer)
    for _ in range(2):
        ids, first = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[first[i]:first[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_piece_has_a_place_of_its_own_without_gaps(spark, tokenizer):
    texts, plain = odd_texts(), Tokenizer.from_file(tokenizer)
    rows = packing.pack(documents(spark, texts).repartition(4), tokenizer, 256).toPandas()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        cuts = list(range(0, len(ids), 256))
        assert own.start.tolist() == cuts and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 256]) for a in cuts]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256


def test_fullest_finds_the_best_sum():
    rng = random.Random(1)
    for _ in range(60):
        lengths = [rng.randrange(3, 40) for _ in range(9)]
        counts = {x: lengths.count(x) for x in lengths}
        best = max(sum(c) for n in range(10) for c in combinations(lengths, n) if sum(c) <= 64)
        chosen = packing.fullest(counts, sorted(counts, reverse=True), 64)
        assert sum(k * n for k, n in chosen.items()) == best and all(n <= counts[k] for k, n in chosen.items())


def test_plan_uses_few_sequences():
    rng = random.Random(2)
    counts = {}
    for _ in range(3000):
        size = min(1000, int(rng.lognormvariate(4, 1)) + 1)
        counts[size] = counts.get(size, 0) + 1
    total = sum(k * n for k, n in counts.items())
    plan = packing.plan_sequences(dict(counts), 1000)
    assert plan[:, 3].max() + 1 <= -(-total // 1000) * 1.01 + 1


def test_empty_table(spark, tokenizer):
    assert packing.pack(documents(spark, []), tokenizer).collect() == []
