"""Mixing a corpus towards target shares of its sources, languages and topics.

Iterative proportional fitting rakes the chance of keeping a token in every combination
of source, language and topic until each of the three marginals meets its target.
Documents are then sampled with the chance of their combination.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.session import save_rows
from buzzline.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
#: Share of all tokens to keep.
KEPT_TOKENS = 0.75
#: Default targets are the present shares to this power, which lifts small groups.
EVENNESS = 0.9
#: Up to so many combinations of source, language and topic are raked in memory, more as a table.
CELLS_IN_MEMORY = 200_000
ROUNDS = 500

#: Topics by the phrases that mark them; the first topic that a text shows counts.
TOPICS = {
    "legal": ["icensed under", "ll rights reserved", "General Public License"],
    "contact": ["@", "+1 ("],
    "tables": [" | "],
}
OTHER_TOPIC = "general"


def topic_of(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    found = F.lit(OTHER_TOPIC)
    for name, phrases in reversed(topics.items()):
        shown = reduce(Column.__or__, [text.contains(phrase) for phrase in phrases])
        found = F.when(F.coalesce(shown, F.lit(False)), name).otherwise(found)
    return found


def _described(docs: DataFrame, *carried: str) -> DataFrame:
    """doc_id, the carried columns, tokens (words) and the three dimensions; nulls are a value of their own."""
    named = {name: F.coalesce(F.col(name).cast("string"), F.lit("(none)")) for name in ("source", "lang")}
    return docs.select("doc_id", *carried, F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
                       named["source"].alias("source"), named["lang"].alias("lang"), topic_of(F.col("text")).alias("topic"))


def default_targets(tokens: np.ndarray, values: np.ndarray) -> dict[str, float]:
    names, at = np.unique(values, return_inverse=True)
    shares = np.bincount(at, tokens) ** EVENNESS
    return dict(zip(names.tolist(), (shares / max(shares.sum(), 1e-300)).tolist()))


def rake(tokens: np.ndarray, cells: dict[str, np.ndarray], targets: dict[str, dict[str, float]],
         kept: float = KEPT_TOKENS) -> np.ndarray:
    """The chance of keeping a token in each cell, at most 1.

    One dimension after the other is scaled to its targets until nothing changes.  A value
    without a target keeps nothing.  Targets that would need more tokens than there are get
    all there are."""
    chance = np.full(len(tokens), kept)
    members = {name: np.unique(values, return_inverse=True) for name, values in cells.items()}
    for _ in range(ROUNDS):
        before = chance
        for name, (values, at) in members.items():
            goal = np.array([targets[name].get(v, 0.0) for v in values.tolist()])
            goal = goal / max(goal.sum(), 1e-300) * kept * tokens.sum()
            have = np.bincount(at, tokens * chance)
            chance = np.minimum(1.0, chance * np.where(have > 0, goal / np.maximum(have, 1e-300), 1.0)[at])
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance


def _goals(cells: DataFrame, name: str, target: dict[str, float] | None, kept: float) -> DataFrame:
    """Tokens to keep of each value of a dimension: the value and goal."""
    values, share = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")), F.pow("tokens", F.lit(EVENNESS))
    if target:
        wanted = cells.sparkSession.createDataFrame([(v, float(x)) for v, x in target.items()], f"{name} string, share double")
        values, share = values.join(wanted, name, "left"), F.coalesce("share", F.lit(0.0))
    values = values.select(name, "tokens", share.alias("share"))
    total = values.agg(F.sum("tokens").alias("tokens"), F.sum("share").alias("share")).first()
    return values.select(name, (F.col("share") / max(total["share"], 1e-300) * kept * total["tokens"]).alias("goal"))


def rake_table(cells: DataFrame, targets: dict[str, dict[str, float]], kept: float = KEPT_TOKENS) -> DataFrame:
    """What ``rake`` does, for more cells than one machine should hold: the dimensions and
    probability.

    Each round is saved before the next one reads it, so a lost executor costs no finished round."""
    goals = {name: save_rows(_goals(cells, name, targets.get(name), kept)) for name in DIMENSIONS}
    cells = cells.withColumn("probability", F.lit(float(kept)))
    for _ in range(ROUNDS):
        cells = cells.withColumn("before", F.col("probability"))
        for name, goal in goals.items():
            have = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("probability")).alias("have"))
            factors = have.join(goal, name).select(name, F.expr("if(have > 0, goal / have, 1D)").alias("factor"))
            cells = cells.join(factors, name).select(
                *DIMENSIONS, "tokens", F.least(F.lit(1.0), F.col("probability") * F.col("factor")).alias("probability"), "before")
        cells = save_rows(cells)
        if cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] < 1e-9:
            break
    return cells.select(*DIMENSIONS, "probability")


def fit_mix(described: DataFrame, targets: dict[str, dict[str, float]] | None = None, kept: float = KEPT_TOKENS) -> DataFrame:
    """The chance of keeping a token in each cell of a described corpus: the dimensions and
    probability.  Dimensions without targets get default ones."""
    cells = save_rows(described.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    if cells.count() > CELLS_IN_MEMORY:
        return rake_table(cells, targets or {}, kept)
    rows = cells.orderBy(*DIMENSIONS).collect()
    tokens = np.array([r["tokens"] for r in rows], float)
    values = {name: np.array([r[name] for r in rows], object).astype(str) for name in DIMENSIONS}
    wanted = {name: (targets or {}).get(name) or default_targets(tokens, values[name]) for name in DIMENSIONS}
    chance = rake(tokens, values, wanted, kept)
    return F.broadcast(described.sparkSession.createDataFrame(
        [(*(r[name] for name in DIMENSIONS), float(c)) for r, c in zip(rows, chance)],
        ", ".join(f"{name} string" for name in DIMENSIONS) + ", probability double"))


def mix_sources(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                kept: float = KEPT_TOKENS, seed: int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
    """Sample documents so that the kept tokens meet the targets.

    Returns doc_id, source, lang, topic, tokens, probability, kept and the carried columns.  The draw hashes the
    doc_id, so a rerun and all rows of one id agree.  Null sources and languages are a
    value of their own; texts without words are drawn like others of their cell; an empty
    table gives no rows; other columns are ignored.
    """
    described = _described(docs, *carried)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return described.join(fit_mix(described, targets, kept), list(DIMENSIONS)).select(
        "doc_id", *DIMENSIONS, "tokens", "probability", (draw < F.col("probability")).alias("kept"), *carried)


def keep_mixed(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, kept: float = KEPT_TOKENS) -> DataFrame:
    """The sampled rows of ``docs``, columns unchanged."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("_row"))
    return mix_sources(rows, targets, kept, carried=("_row",)).where("kept").select("_row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` the default mix keeps, and with what chance."""
    return mix_sources(read_table(spark, folder, "documents"))
