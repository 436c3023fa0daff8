"""Toxicity by a weighted finite-state grammar of clauses.

Each part of the grammar is a small transducer of its own.  The first turns words into
roles (insult, threat, target, negation, report) and weights; it accepts words and word
beginnings learned from labelled documents, so it follows every language of the corpus and
its inflections.  The others read those roles: negation takes the force out of the next
words, threats and insults look for someone they are aimed at, and reported speech puts
distance between the writer and the clause.  All are composed into one machine that reads a
clause once, so that "you are no idiot" or "they said 'idiot'" counts for less than an
insult thrown at someone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm.labelled import labelled_sample, remainder
from buzzline.llm.words import LETTERS, Words, hashes_between, mix, pieces, split_words
from buzzline.session import save_rows
from buzzline.sources.tables import read_table

#: Word beginnings of so many bytes are accepted as stems.
STEM_BYTES = (4, 5, 6, 7, 8)
#: A word or stem needs so many toxic documents, and this weight at least.
LEAST_DOCUMENTS = 4
LEAST_WEIGHT = 2.0
MAX_INSULTS = 20_000
#: Standard errors taken off a weight, so that chance finds weigh little.
CAUTION = 1.64
THRESHOLD = 0.3

#: Words that steer the grammar, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat burn töten umbringen schlagen tuer frapper détruire matar golpear destruir".split()
TARGETS = "you your yourself du dich dir ihr euch tu toi vous usted ustedes vosotros".split()
NEGATIONS = "not no never isn aren nicht kein keine niemals pas jamais nunca jamás".split()
REPORTS = "said says wrote called quoted reported sagte schrieb zitierte dit écrit cité dijo escribió citó".split()

#: Weight of a threatening word.
THREAT_WEIGHT = 2.0
#: What becomes of a clause's weight if it is aimed at someone, or reports what others said.
AIMED_INSULT, AIMED_THREAT, REPORTED = 1.2, 1.5, 0.7
#: What becomes of a word's weight so many words after a negation.
NEGATED, NEGATION_REACH = 0.6, 2
_CLAUSE_ENDS = np.zeros(256, np.int64)
_CLAUSE_ENDS[list(b".,;:!?\n")] = 1
ROLES = OTHER, THREAT, TARGET, NEGATION, REPORT, INSULT = range(6)


@dataclass(frozen=True)
class Transducer:
    """A machine that reads the roles of a clause's words, from state 0 on.

    steps[state][role] gives the next state, the role it passes on, and a factor on the word's
    weight; final[state] is a factor on the clause that ends there."""

    steps: list[list[tuple[int, int, float]]]
    final: list[float]

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one passes on.

        Its states are the pairs of states that a clause can reach."""
        pairs, numbers, steps = [(0, 0)], {(0, 0): 0}, []
        for mine, its in pairs:  # grows while it is read
            row = []
            for role in ROLES:
                after, passed, factor = self.steps[mine][role]
                its_after, result, its_factor = other.steps[its][passed]
                if (after, its_after) not in numbers:
                    numbers[after, its_after] = len(pairs)
                    pairs.append((after, its_after))
                row.append((numbers[after, its_after], result, factor * its_factor))
            steps.append(row)
        return Transducer(steps, [self.final[mine] * other.final[its] for mine, its in pairs])

    def clause_weight(self, roles: list[int], weights: list[float]) -> float:
        """Weight of one clause from the roles and weights of its words."""
        state, total = 0, 0.0
        for role, weight in zip(roles, weights):
            state, _, factor = self.steps[state][role]
            total += weight * factor
        return total * self.final[state]


def _watch(moves: list[dict[int, int]], final: list[float]) -> Transducer:
    """A transducer that passes all words on unchanged and only changes its state, by ``moves``."""
    return Transducer([[(move.get(role, state), role, 1.0) for role in ROLES] for state, move in enumerate(moves)], final)


def negation() -> Transducer:
    """State n: the next n words are negated.  A negated insult or threat weighs less, and is
    passed on as an ordinary word, so that it can't be aimed at anyone."""
    steps = [[(max(state - 1, 0), OTHER if state and role in (THREAT, INSULT) else role, NEGATED if state else 1.0)
              for role in ROLES] for state in range(NEGATION_REACH + 1)]
    for row in steps:
        row[NEGATION] = (NEGATION_REACH, NEGATION, row[NEGATION][2])
    return Transducer(steps, [1.0] * len(steps))


def aimed(attack: int, factor: float) -> Transducer:
    """Nothing yet, an attack, a target, or both in either order."""
    return _watch([{attack: 1, TARGET: 2}, {TARGET: 3}, {attack: 3}, {}], [1.0, 1.0, 1.0, factor])


def reported_speech() -> Transducer:
    """Whether the clause says that someone said it."""
    return _watch([{REPORT: 1}, {}], [1.0, REPORTED])


GRAMMAR = negation().then(aimed(THREAT, AIMED_THREAT)).then(aimed(INSULT, AIMED_INSULT)).then(reported_speech())


def _read(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), kinds=LETTERS)


def _stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For whole words and each stem length: the words that have one, and the hashes."""
    yield np.arange(len(words.hashes)), words.hashes
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        start = words.starts[longer]
        yield longer, mix(hashes_between(words.sums, start, start + size) + np.uint64(size))


def _steering_words() -> tuple[np.ndarray, np.ndarray]:
    lists = [THREATS, TARGETS, NEGATIONS, REPORTS]
    hashes = _read(pa.array([word for words in lists for word in words])).hashes
    order = np.argsort(hashes)
    return hashes[order], np.repeat(np.arange(1, 5), [len(x) for x in lists])[order]


def stem_counts(sample: DataFrame) -> DataFrame:
    """In how many documents each word or stem stands: stem, half, label, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                words = _read(texts)
                document = np.repeat(np.arange(len(texts)), np.diff(words.first)).astype(np.uint64)
                stems = np.concatenate([hashes for _, hashes in _stems(words)])
                owner = np.concatenate([document[which] for which, _ in _stems(words)])
                # The lowest bits of a stem's hash make room for the document's half and label.
                part = (np.array(batch.column("half").slice(row, len(texts)), np.uint64) * np.uint64(2)
                        + np.array(batch.column("label").slice(row, len(texts)), np.uint64).clip(0, 1))
                pairs = np.unique(np.rec.fromarrays([stems, owner]))
                keys, n = np.unique((pairs.f0 & ~np.uint64(3)) | part[pairs.f1.astype(np.int64)], return_counts=True)
                parts = (keys & np.uint64(3)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys & ~np.uint64(3)).view(np.int64)), pa.array(parts // 2), pa.array(parts % 2), pa.array(n)],
                    ["stem", "half", "label", "n"])

    counted = sample.select("text", "label", "half").mapInArrow(count, "stem long, half int, label int, n long")
    return counted.groupBy("stem", "half", "label").agg(F.sum("n").alias("n"))


@dataclass
class Insults:
    """The insult transducer: hashes of words and stems, and their weights."""

    stems: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.stems >> np.uint64(44)] = True

    def weigh(self, words: Words) -> np.ndarray:
        """Each word's weight: that of its heaviest accepted form, or 0."""
        weight = np.zeros(len(words.hashes))
        for which, hashes in _stems(words):
            hit = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            stem = hashes[hit] & ~np.uint64(3)
            at = np.minimum(np.searchsorted(self.stems, stem), max(len(self.stems) - 1, 0))
            found = self.stems[at] == stem if len(self.stems) else np.zeros(len(stem), bool)
            which = which[hit[found]]
            weight[which] = np.maximum(weight[which], self.weights[at[found]])
        return weight


def learn_insults(counts: DataFrame, documents: dict[tuple[int, int], int], halves: tuple[int, ...]) -> Insults:
    """Words and stems far more frequent in toxic documents than in others.

    The weight is the log odds ratio less CAUTION standard errors."""
    toxic, clean = (sum(documents.get((half, label), 0) for half in halves) for label in (1, 0))
    by_stem = counts.where(F.col("half").isin(*halves)).groupBy("stem").agg(
        F.sum(F.expr("if(label = 1, n, 0)")).alias("a"), F.sum(F.expr("if(label = 0, n, 0)")).alias("b"))
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    weight = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - CAUTION * F.sqrt(1 / a + 1 / b)
    rows = (by_stem.where(F.col("a") >= LEAST_DOCUMENTS).select("stem", weight.alias("weight"))
            .where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "stem").limit(MAX_INSULTS).collect())
    stems = np.array([r["stem"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(stems)
    return Insults(stems[order], np.array([r["weight"] for r in rows])[order])


def score_clauses(texts: pa.Array, insults: Insults) -> np.ndarray:
    """Two figures per text: weight of its heaviest clause, and log(1 + weight of all)."""
    words = _read(texts)
    steering, steering_roles = _steering_words()
    at = np.minimum(np.searchsorted(steering, words.hashes), len(steering) - 1)
    roles = np.where(steering[at] == words.hashes, steering_roles[at], OTHER)
    weights = insults.weigh(words)
    roles[(roles == OTHER) & (weights > 0)] = INSULT
    weights[roles == THREAT] = np.maximum(weights[roles == THREAT], THREAT_WEIGHT)
    document = np.repeat(np.arange(len(texts)), np.diff(words.first))
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(_CLAUSE_ENDS[words.data])])
    clause = ends[words.starts] + document  # two texts never share a clause
    figures = np.zeros((len(texts), 2))
    for number in np.unique(clause[weights > 0]):
        low, high = np.searchsorted(clause, [number, number + 1])
        weight = GRAMMAR.clause_weight(roles[low:high].tolist(), weights[low:high].tolist())
        row = figures[document[low]]
        row[0] = max(row[0], weight)
        row[1] += weight
    figures[:, 1] = np.log1p(figures[:, 1])
    return figures


def _figures(docs: DataFrame, insults: Insults, columns: list[str]) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*columns).schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column("text")):
                figures = score_clauses(texts, insults)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(row, len(texts)) for name in columns), *map(pa.array, figures.T)],
                    [*columns, "heaviest", "all_clauses"])

    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(score, f"{schema}, heaviest double, all_clauses double")


def fit_logistic(figures: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Intercept and weights of a logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(figures)), figures])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (labels - chance) - penalty * beta
        beta = beta + np.linalg.solve((x * (chance * (1 - chance) + 1e-9)[:, None]).T @ x + penalty * np.eye(len(beta)), slope)
    return beta


@dataclass
class ToxicityModel:
    """can_tell: whether there were both toxic and clean texts to learn from."""

    insults: Insults
    beta: np.ndarray
    can_tell: bool

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-(self.beta[0] + score_clauses(texts, self.insults) @ self.beta[1:])))


def train(docs: DataFrame, labels: DataFrame, held_out: Column) -> ToxicityModel:
    """Learn insults and the probability of the clause weights from labelled documents.

    Each half of the sample is weighed with insults learned from the other half, so that
    the probabilities hold for new texts."""
    sample = labelled_sample(docs, labels, "toxic", held_out)
    documents = {(r["half"], r["label"]): r["n"] for r in sample.groupBy("half", "label").agg(F.count("*").alias("n")).collect()}
    counts = save_rows(stem_counts(sample))
    weighed = [_figures(sample.where(F.col("half") == half), learn_insults(counts, documents, (1 - half,)), ["label"])
               for half in (0, 1)]
    rows = weighed[0].union(weighed[1]).toPandas()  # at most MAX_LABELLED rows of three numbers
    beta = fit_logistic(rows[["heaviest", "all_clauses"]].to_numpy(), rows["label"].to_numpy())
    return ToxicityModel(learn_insults(counts, documents, (0, 1)), beta, len({label for _, label in documents}) > 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that a text is toxic.

    Null, empty and clean texts get the score of a text without insults and threats; repeated rows
    repeat their score; an empty table gives no rows; other columns are ignored; texts of any
    length are read whole.  All scores are 0 if the model had nothing to tell toxic texts by."""
    if not model.can_tell:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    intercept, heaviest, every = map(float, model.beta)
    return _figures(docs, model.insults, ["doc_id"]).select(
        "doc_id", (1 / (1 + F.exp(-(intercept + heaviest * F.col("heaviest") + every * F.col("all_clauses"))))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, columns unchanged; all rows if
    the model had nothing to tell toxic texts by.

    Null and empty texts stay, and repeated rows stay or go together."""
    if not model.can_tell:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column(at)):
                yield batch.slice(row, len(texts)).filter(pa.array(model.scores(texts) < threshold))

    # Numbered columns, as Spark hands no names with dots to Python.
    at, numbered = docs.columns.index("text"), docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(keep, numbered.schema).toDF(*docs.columns)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels outside the held-out quarter."""
    docs, held_out = read_table(spark, folder, "documents"), remainder("doc_id", 4) == 2
    model = train(docs, read_table(spark, folder, "labels"), held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
