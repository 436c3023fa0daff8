import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from buzzline.llm import token_counts
from tests.llm.rows import by_id, documents, odd_texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Made-up texts with signs that the model treats specially.
SPECIAL = ["<s> </s><unk> <0x0A>", "\n", "\n\na\n b \n", " ", "   ", "a ", "  a   b  ", "▁a▁ ▁▁b", "\x00\x01 a\x00",
           "\r\n x\r\r\n", "\t\ta\tb", "ﬁ ½ é 　​ x", "漢字かな 🙂🙂🏽", "İstanbul ΟΔΟΣ", "http://a.b/c?d=e%20f", "aaaa" * 500]


def test_counts_equal_the_tokenizer_on_whole_texts(spark, model):
    rng = random.Random(5)
    signs = " \n\t▁aeinrst.,;é漢0\r"
    texts = odd_texts() + SPECIAL + ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(500)]
    plain = SentencePieceProcessor(model_file=model)
    rows = by_id(token_counts.count_tokens(documents(spark, texts).repartition(3), model, 100))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(plain.encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 100), text


def test_forgetting_chunks_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_CHUNKS", 20)
    counter, plain = token_counts.ChunkCounter(model), SentencePieceProcessor(model_file=model)
    rng = random.Random(6)
    for _ in range(20):
        texts = [" ".join(f"zq{rng.randrange(100)}xv" for _ in range(9)) for _ in range(3)]
        assert counter.count(texts) == [len(plain.encode(text)) for text in texts]
    assert len(counter.known) <= len(counter.whole) + 50


def test_most_word_pieces_are_proven_whole(model):
    counter = token_counts.ChunkCounter(model)
    assert len(counter.whole) > 25_000 and counter.sizes(random.Random(7).sample(sorted(counter.whole), 200)) == [1] * 200


def test_empty_table(spark, model):
    assert token_counts.count_tokens(documents(spark, []), model).collect() == []
