import numpy as np
import pytest

from buzzline.llm import mixing
from tests.llm.rows import documents, odd_texts


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(9)
    cells = {name: np.repeat(np.array(["a", "b", "c"])[i // 3 ** k % 3], 1) for k, name in enumerate(mixing.DIMENSIONS)
             for i in [np.arange(27)]}
    tokens = rng.integers(50, 100, 27).astype(float)
    targets = {name: {"a": 0.4, "b": 0.3, "c": 0.3} for name in mixing.DIMENSIONS}
    kept = tokens * mixing.rake(tokens, cells, targets, 0.5)
    for name, values in cells.items():
        assert [kept[values == v].sum() / kept.sum() for v in "abc"] == pytest.approx([0.4, 0.3, 0.3], abs=1e-6)
    assert kept.sum() == pytest.approx(0.5 * tokens.sum())


def test_sample_follows_targets_for_many_documents(spark):
    docs = documents(spark, ["some words here"] * 6000)
    rows = mixing.mix_sources(docs, {"source": {"s0": 0.6, "s1": 0.3, "s2": 0.1}}, kept=0.5).toPandas()
    assert len(rows) == 6000
    shares = rows[rows.kept].groupby("source").tokens.sum() / rows[rows.kept].tokens.sum()
    assert shares.tolist() == pytest.approx([0.6, 0.3, 0.1], abs=0.03)


def test_each_of_many_sources_meets_its_own_target(spark):
    docs = spark.range(4800).selectExpr("id as doc_id", "'some words here' as text", "concat('s', id % 600) as source", "'en' as lang")
    wanted = {f"s{i}": 1.0 + i % 2 for i in range(600)}
    rows = mixing.mix_sources(docs, {"source": wanted}, kept=0.5).toPandas()
    assert len(rows) == 4800 and set(rows.source) == set(wanted)
    chances = rows.groupby("source").probability.agg(["min", "max"])
    for source, target in wanted.items():
        assert chances.loc[source].tolist() == pytest.approx([target / 3] * 2)


@pytest.mark.parametrize("targets", [None, {"source": {"s0": 0.5, "s1": 0.3}}])
def test_raking_as_a_table_gives_the_same_chances(spark, monkeypatch, targets):
    monkeypatch.setattr(mixing, "ROUNDS", 4)
    docs = documents(spark, [f"{'a | b ' * (i % 7 == 0)}word {'more ' * (i % 11)}" for i in range(300)])
    in_memory = mixing.mix_sources(docs, targets, kept=0.5).toPandas().set_index("doc_id").sort_index()
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    as_table = mixing.mix_sources(docs, targets, kept=0.5).toPandas().set_index("doc_id").sort_index()
    assert as_table.probability.tolist() == pytest.approx(in_memory.probability.tolist())
    assert as_table.source.tolist() == in_memory.source.tolist()


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark, odd_texts())
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.keep_mixed(docs).columns == docs.columns
    assert mixing.mix_sources(documents(spark, [])).collect() == []


def test_topics(spark):
    docs = documents(spark, ["Licensed under X", "mail a@b.example", "a | b", "plain", None])
    assert [r.topic for r in docs.select("doc_id", mixing.topic_of(docs.text).alias("topic")).orderBy("doc_id").collect()] == [
        "legal", "contact", "tables", "general", "general"]
