"""Spelling variants of words, found in a trie of letter counts.

A word is described by how often each group of letters occurs in it.  One inserted, deleted or
replaced letter changes these counts by at most one surplus and one deficit.  The descriptions
of all words form a trie, one level per group; two tries are searched against each other depth
first, spending a budget of one surplus and one deficit, and the words at the leaves reached are
compared letter by letter.

The top of the trie is cut into parts that hold a bounded number of words each.  Every word
goes to the parts that its budget can reach, and each part is searched on its own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.session import save_rows

MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as frequent a word's form must be.
FORM_RATIO = 5
#: Words that a part of the trie holds at least before it is cut, and the most cuts per level.
PART_WORDS = 4_000
MAX_CUTS = 10_000

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters of each level of the trie; all others form the last level.
_GROUPS = ["e", "a", "i", "n", "t", "o", "r", "s", "h", "l", "d", "u", "c", "m", "gp", "fbw", "yvk"]
_LEVELS = len(_GROUPS) + 1
#: Changes of a count that may follow: none spent yet, a surplus spent, both spent.  Pairs whose
#: first change is a deficit are found from the other word.
_MOVES = [((0, 0), (1, 1)), ((0, 1), (-1, 2)), ((0, 2),)]
#: More pairs than this at one leaf are first narrowed to words with an equal half.
_FEW_PAIRS = 100


class _GroupOf(dict):
    def __missing__(self, letter: int) -> str:
        return chr(65 + _LEVELS - 1)


_GROUP_OF = _GroupOf({ord(letter): chr(65 + i) for i, group in enumerate(_GROUPS) for letter in group})


def letter_counts(word: str) -> str:
    """One digit per level: how often its letters occur in the word, 9 for more."""
    grouped = word.translate(_GROUP_OF)
    return "".join([str(min(9, grouped.count(chr(65 + i)))) for i in range(_LEVELS)])


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n: runs of Latin letters in all texts, with A-Z in lower case, and their uses.

    Null and empty texts have none; a text of any length is read whole; repeated rows count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(_RUN.findall((text or "").encode().lower().decode()))
            words = [word for word in found if len(word) >= min_length]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                              "n": pa.array([found[word] for word in words], pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _trie(words: dict[str, str]) -> dict:
    """Nested dictionaries by letter count; the last level holds lists of words."""
    root: dict = {}
    for word, counts in words.items():
        node = root
        for count in counts[:-1]:
            node = node.setdefault(int(count), {})
        node.setdefault(int(counts[-1]), []).append(word)
    return root


def one_edit_apart(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing exactly one code point turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def _halves(word: str) -> Iterator[tuple[int, int, str]]:
    """Keys of which two words one edit apart share at least one."""
    for size in (len(word), len(word) - 1):
        yield size, 0, word[:size // 2]
        yield size, 1, word[len(word) - (size - size // 2):]


def _leaf_pairs(left: list[str], right: list[str]) -> Iterator[tuple[str, str]]:
    if len(left) * len(right) <= _FEW_PAIRS:
        yield from ((a, b) for a in left for b in right)
        return
    by_half = defaultdict(list)
    for b in right:
        for key in set(_halves(b)):
            by_half[key].append(b)
    for a in left:
        yield from ((a, b) for b in {b for key in _halves(a) for b in by_half.get(key, ())})


def near_pairs(searching: dict[str, str], held: dict[str, str]) -> Iterator[tuple[str, str]]:
    """Words one edit apart, one of ``searching`` and one of ``held`` (both map words to
    their letter counts); of two words with equal counts the smaller one comes first."""
    stack = [(_trie(searching), _trie(held), 0)]
    while stack:
        left, right, spent = stack.pop()
        if isinstance(left, list):
            yield from ((a, b) for a, b in _leaf_pairs(left, right) if (spent or a < b) and one_edit_apart(a, b))
            continue
        for count, below in left.items():
            for change, after in _MOVES[spent]:
                other = right.get(count + change)
                if other is not None:
                    stack.append((below, other, after))


def _reachable(counts: str, cut: set[str]) -> Iterator[str]:
    """The parts of the trie that may hold words near one with these letter counts."""
    stack = [("", 0)]
    while stack:
        prefix, spent = stack.pop()
        if prefix not in cut or len(prefix) == _LEVELS:
            yield prefix
            continue
        for change, after in _MOVES[spent]:
            count = int(counts[len(prefix)]) + change
            if 0 <= count <= 9:
                stack.append((f"{prefix}{count}", after))


def _nodes_to_cut(words: DataFrame) -> set[str]:
    """Beginnings of letter counts shared by so many words that their part must be cut.

    At most MAX_CUTS for each level, however many words there are."""
    most = max(PART_WORDS, words.count() // MAX_CUTS)
    beginnings = words.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS - 1)),
                                                    lambda size: F.substring("counts", F.lit(1), size))).alias("node"))
    return {row["node"] for row in beginnings.groupBy("node").count().where(F.col("count") > most).collect()}


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for every two words one edit apart, in both directions.

    ``words`` has distinct words and their uses n."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [letter_counts(word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.string())], ["word", "n", "counts"])

    described = save_rows(words.select("word", "n").mapInArrow(describe, "word string, n long, counts string"))
    cut = _nodes_to_cut(described)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts, held = [], [], []
            for row, counts in enumerate(batch.column("counts").to_pylist()):
                for part in _reachable(counts, cut):
                    rows.append(row)
                    parts.append(part)
                    held.append(counts.startswith(part))
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(parts, pa.string()), pa.array(held, pa.bool_())],
                                             ["word", "n", "counts", "part", "held"])

    def search(part: pa.Table) -> pa.Table:
        words, counts = part.column("word").to_pylist(), part.column("counts").to_pylist()
        uses = dict(zip(words, part.column("n").to_pylist()))
        held = {word: c for word, c, h in zip(words, counts, part.column("held").to_pylist()) if h}
        pairs = list(near_pairs(dict(zip(words, counts)), held)) if held else []
        both = pairs + [(b, a) for a, b in pairs]
        return pa.table({"word": pa.array([a for a, _ in both], pa.string()), "near": pa.array([b for _, b in both], pa.string()),
                         "near_n": pa.array([uses[b] for _, b in both], pa.int64())})

    sent = described.mapInArrow(send, "word string, n long, counts string, part string, held boolean")
    return sent.groupBy("part").applyInArrow(search, "word string, near string, near_n long")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The usual form of every word, and the root that its forms lead to.

    ``words`` has distinct words and their uses n, as ``count_words`` gives them.  A word's form
    is its most frequent near word (ties: the smallest), if used ``ratio`` (2 or more) times as
    often; else it has none and is its own root.  Returns word, form, root, n, n_near (words one
    edit apart) and form_n.  Rows without a word are skipped; an empty table gives no rows; other
    columns are ignored.
    """
    words = save_rows(words.select("word", "n").where("word is not null"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= F.col("n") * ratio
    formed = save_rows(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n")))
    # Each step multiplies the uses, so 63 steps outlast any 64-bit count; a round doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(6):
        roots = save_rows(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
