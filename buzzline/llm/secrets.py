"""Secrets in texts: known patterns, and random-looking strings that none of them names.

Two character Markov models, one of random strings and one of ordinary identifiers, say
how much likelier each pair of neighbouring characters is in a secret.  The sum over a
string is its log-likelihood ratio.  Everything runs as Spark SQL expressions within the
row, so texts are never shuffled.
"""

from __future__ import annotations

import itertools
from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_VALUE_SIZE = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_-]{12,}"
KINDS = ["assign", "access", "hex", "random"]

#: Characters from '+' to 'z' cover all candidates.
FIRST_CODE, CODES = 43, 80
#: Distinct strings per label that the models learn from.
SAMPLES_PER_LABEL = 20_000
#: A string is reported if it is e**RATIO times likelier as a random string.
RATIO = 20
#: Share of the random model that takes every character as equally likely, whatever came before:
#: samples are often of one alphabet, such as hexadecimal digits, and others must count as random too.
ANY_CHARACTER = 0.3
#: Weight of what is known of a pair's kinds and letters, in occurrences of the pair's first character.
LEAN = 20
#: Scores are kept as whole hundredths.
SCALE = 100


def _long_values(text: Column) -> Column:
    return F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= ASSIGN_VALUE_SIZE)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Strings of the texts that known patterns call secret, and other long strings that
    they don't: sample, random.  At most SAMPLES_PER_LABEL distinct ones of each."""
    text = F.coalesce("text", F.lit(""))
    known = F.concat(_long_values(text), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)),
                     F.regexp_extract_all(text, F.lit(HEX), F.lit(0)))
    found = docs.select(known.alias("known"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("long"))
    secret = found.select(F.explode("known").alias("sample"), F.lit(True).alias("random"))
    plain = found.select(F.explode(F.array_except("long", "known")).alias("sample"), F.lit(False).alias("random"))
    return (secret.distinct().orderBy(F.xxhash64("sample"), "sample").limit(SAMPLES_PER_LABEL)
            .union(plain.distinct().orderBy(F.xxhash64("sample"), "sample").limit(SAMPLES_PER_LABEL)))


def train_ratios(samples: DataFrame) -> list[int]:
    """Log-likelihood ratio (in hundredths) of every pair of neighbouring characters.

    samples has sample and random; nulls and characters outside candidates are skipped.
    Without samples of both labels all ratios are 0, and nothing is reported."""
    codes = F.transform(F.sequence(F.lit(1), F.length("sample") - 1),
                        lambda i: F.struct(F.ascii(F.substring("sample", i, F.lit(1))).alias("a"),
                                           F.ascii(F.substring("sample", i + 1, F.lit(1))).alias("b")))
    last = FIRST_CODE + CODES - 1
    pairs = (samples.where((F.length("sample") > 1) & F.col("random").isNotNull())
             .select("random", F.explode(codes).alias("pair")).select("random", "pair.a", "pair.b")
             .where(F.col("a").between(FIRST_CODE, last) & F.col("b").between(FIRST_CODE, last))
             .groupBy("random", "a", "b").count())
    counts = {True: {}, False: {}}
    for row in pairs.collect():  # at most CODES ** 2 pairs per label
        counts[row["random"]][row["a"] - FIRST_CODE, row["b"] - FIRST_CODE] = row["count"]
    if not (counts[True] and counts[False]):
        return [0] * CODES ** 2
    random, plain = _chances(counts[True], spelled=False), _chances(counts[False], spelled=True)
    return [round(SCALE * log(((1 - ANY_CHARACTER) * random[pair] + ANY_CHARACTER / CODES) / plain[pair]))
            for pair in itertools.product(range(CODES), repeat=2)]


def _chances(counts: dict[tuple[int, int], int], spelled: bool) -> dict[tuple[int, int], float]:
    """Chance of each character after another.

    Rare pairs lean on how often a letter, digit or sign is followed by each kind of character, be the
    letters small or capital.  In spelled strings they also lean on the same letters in either case,
    so that a CONSTANT_NAME reads like the words it is made of."""
    characters = [chr(FIRST_CODE + i) for i in range(CODES)]

    def kind(c: str) -> str:
        return "letter" if c.isalpha() else "digit" if c.isdigit() else "sign"

    def step(a: str, b: str) -> str:
        return "case" if a.isalpha() and b.isalpha() and a.islower() != b.islower() else kind(b)

    after, steps, letters = Counter(), Counter(), Counter()
    for (a, b), n in counts.items():
        after[a] += n
        steps[kind(characters[a]), step(characters[a], characters[b])] += n
        if spelled:
            letters[characters[a].lower(), characters[b].lower()] += n
    chances = {}
    for i, a in enumerate(characters):
        next_steps = [step(a, b) for b in characters]
        by_step = {name: steps[kind(a), name] + 1 for name in set(next_steps)}
        by_letter = [letters[a.lower(), b.lower()] + 0.5 for b in characters]
        in_step = Counter()
        for name, n in zip(next_steps, by_letter):
            in_step[name] += n
        for j, name in enumerate(next_steps):
            likely = by_step[name] / sum(by_step.values()) * by_letter[j] / in_step[name]
            chances[i, j] = (counts.get((i, j), 0) + LEAN * likely) / (after[i] + LEAN)
    return chances


def _ratio(string: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a candidate, in hundredths."""

    def add(total: Column, i: Column) -> Column:
        a, b = (F.ascii(F.substring(string, i + k, F.lit(1))) - FIRST_CODE for k in (0, 1))
        return total + F.get(ratios, a * CODES + b)

    return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0), add)


def _spans(text: Column, pattern: str, matches: Column, kind: str) -> Column:
    """Start and end of each match: what lies between the matches gives the distances."""
    gaps = F.split(text, pattern, -1)

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(
            F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))).alias("spans"))

    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    return F.when(F.size(matches) > 0, F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])).otherwise(none)


def _where(spans: Column, flags: Column) -> Column:
    """The spans whose flag is set."""
    return F.filter(spans, lambda span, i: F.get(flags, i))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, ratios: list[int]) -> DataFrame:
    """Secrets of every text, as spans of code points with exclusive ends.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base (spans of the patterns) and
    spans (all; a random string that overlaps one of a pattern isn't listed again), both as
    kind:start:end in order.  Null and empty texts have none; repeated rows repeat their
    result; an empty table gives no rows; other columns are ignored.
    """
    text, table = F.col("text"), F.array(*map(F.lit, ratios))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)).alias("assign"),
        F.when(text.contains("AKIA"), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0))).otherwise(
            F.expr("cast(array() as array<string>)")).alias("access"),
        F.regexp_extract_all(text, F.lit(HEX), F.lit(0)).alias("hex"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("long"))
    judged = found.withColumn("likely", F.transform("long", lambda s: _ratio(s, table) >= RATIO * SCALE))
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= ASSIGN_VALUE_SIZE)
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")
    placed = judged.select(
        "doc_id",
        F.when(F.size("assign") > 0, _where(_spans(text, ASSIGN, F.col("assign"), "assign"), long_enough)).otherwise(none).alias("assign"),
        _spans(text, ACCESS, F.col("access"), "access").alias("access"),
        _spans(text, HEX, F.col("hex"), "hex").alias("hex"),
        F.when(F.exists("likely", lambda x: x), _where(_spans(text, CANDIDATE, F.col("long"), "random"), F.col("likely")))
        .otherwise(none).alias("random"))
    based = placed.withColumn("base", F.concat("assign", "access", "hex"))
    added = based.withColumn("random", F.filter("random", lambda r: ~F.exists(
        "base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))))
    return added.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        _listed(F.col("base")).alias("base"), _listed(F.concat("base", "random")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all of ``documents``, with models trained on strings of the same texts."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, train_ratios(labelled_strings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_random")
