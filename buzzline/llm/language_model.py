"""Log probability of texts under a class-based bigram model.

Words belong to classes; the class of the word before predicts the next class, and the
class emits the word.  Exchange clustering finds the classes in two steps.  The first moves
one item after the other to the class that makes the corpus likeliest; the items are the
most frequent words, and for all others their endings.  The second counts between which of
these classes each word of the corpus stands, and moves every word to the class that suits
its own counts best; only a table of the classes goes to all tasks.

A word's exact count is needed wherever the word stands, and the counts outgrow any one
machine.  So each run of documents asks once for each of its distinct words, and the
answers meet the run's texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzline.llm.corpus_tables import corpus_table
from buzzline.llm.labelled import remainder
from buzzline.llm.words import Words, hashes_between, packed_texts, pieces, split_words, unpack
from buzzline.session import save_rows
from buzzline.sources.tables import read_table

FREQUENT_WORDS = 511
ENDINGS = 512
ENDING_BYTES = 3
#: One item more stands for the end of a text.
ITEMS = FREQUENT_WORDS + ENDINGS + 1
CLASSES = 64
SWEEPS = 12
#: Weight of a class's overall share in its chance after another class.
SHARE_WEIGHT = 5.0
#: Classes before and after a word; they take the place of the lowest bits of its hash.
CONTEXTS = 2 * CLASSES
#: Distinct words of a run that a task gathers before it merges or reports them.
WORDS_IN_MEMORY = 700_000
#: Contexts of words that a task gathers before it reports them, and that one range of hashes
#: holds on average.
CONTEXTS_IN_MEMORY = 4_000_000
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and end, and where each text's tokens begin."""
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


@dataclass
class Items:
    """Which item a word belongs to: hashes of the frequent words in order."""

    frequent: np.ndarray

    def of(self, words: Words) -> np.ndarray:
        """Items of the tokens of some texts."""
        start = np.maximum(words.starts, words.ends - ENDING_BYTES)
        ending = FREQUENT_WORDS + (hashes_between(words.sums, start, words.ends) % np.uint64(ENDINGS)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.frequent, words.hashes), max(len(self.frequent) - 1, 0))
        found = self.frequent[at] == words.hashes if len(self.frequent) else np.zeros(len(ending), bool)
        return np.insert(np.where(found, at, ending), words.first[1:], ITEMS - 1)


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return pa.array(list(unpack(batch)), pa.binary()).cast(pa.string())


def frequent_words(asked: DataFrame) -> Items:
    """The most frequent words of the training texts, from the words of all runs."""
    rows = (asked.where(F.col("n") > 0).where(F.col("item") != ITEMS - 1).groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
    return Items(np.sort(np.array([r["word"] for r in rows], np.int64).view(np.uint64)))


def item_bigrams(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each item follows each other one in the training texts; a text's first
    word follows an end."""

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, texts in pieces(batch.column("text")):
            item = items.of(split_words(texts, lower=True))
            before = np.concatenate([[ITEMS - 1], item[:-1]])
            table += np.bincount(before * ITEMS + item, minlength=ITEMS * ITEMS)

    return corpus_table(docs.select("text"), ITEMS * ITEMS, count).reshape(ITEMS, ITEMS)


def _entropy_terms(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange_clustering(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each item.  The last item keeps a class of its own.

    Starting with classes of similar frequency, each sweep moves every item, most frequent
    first, to the class that raises the likelihood of the bigrams most, until none moves."""
    count = (bigrams.sum(axis=0) + bigrams.sum(axis=1)) / 2
    order = [i for i in np.argsort(-count, kind="stable") if i != len(count) - 1]
    of = np.zeros(len(count), np.int64)
    of[order] = np.arange(len(order)) % (classes - 1)
    of[-1] = classes - 1
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member  # item x class
    pair, total = member.T @ after, member.T @ count
    for _ in range(sweeps):
        moved = 0
        for i in order:
            if not count[i]:
                continue
            old, own = of[i], bigrams[i, i]
            right, left = after[i].copy(), before[i].copy()
            right[old] -= own
            left[old] -= own
            pair[old] -= right
            pair[:, old] -= left
            pair[old, old] -= own
            total[old] -= count[i]
            rows = _entropy_terms(pair + right) - _entropy_terms(pair)
            columns = _entropy_terms(pair.T + left) - _entropy_terms(pair.T)
            both = np.diag(pair)
            gain = (rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=1) - np.diag(columns)
                    + _entropy_terms(both + right + left + own) - _entropy_terms(both)
                    - 2 * (_entropy_terms(total + count[i]) - _entropy_terms(total)))
            gain[-1] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            pair[new] += right
            pair[:, new] += left
            pair[new, new] += own
            total[new] += count[i]
            if new != old:
                moved += 1
                of[i] = new
                after[:, old] -= bigrams[:, i]
                after[:, new] += bigrams[:, i]
                before[:, old] -= bigrams[i]
                before[:, new] += bigrams[i]
        if not moved:
            break
    return of


def transition_scores(bigrams: np.ndarray, of: np.ndarray) -> np.ndarray:
    """log10 of each class's chance after each other class, smoothed with its overall share."""
    member = np.eye(CLASSES)[of]
    pair = member.T @ bigrams @ member
    share = (pair.sum(axis=0) + 1) / (pair.sum() + CLASSES)
    return np.log10((pair + SHARE_WEIGHT * share) / (pair.sum(axis=1, keepdims=True) + SHARE_WEIGHT))


def word_contexts(docs: DataFrame, items: Items, of: np.ndarray, parts: int) -> DataFrame:
    """Between which classes each word of the training texts stands: stem (the word's hash
    without its lowest bits) and contexts (each a count, times CONTEXTS, plus a context).

    A context is the class of the word before, or CLASSES plus the class of the next.  Tasks
    count on their own and deal their sorted counts out by ranges of hashes, a packet for each
    of ``parts`` ranges; the packets of a range are then added up together."""
    bounds = np.array([(2**64 * i // parts) & -CONTEXTS for i in range(1, parts)], np.uint64)

    def merged(known: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        key, n = (np.concatenate(values) for values in zip(*known))
        order = np.argsort(key, kind="stable")
        key, n = key[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return key[first], np.add.reduceat(n, first)

    def report(known: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        key, n = merged(known)
        cut = np.concatenate([[0], np.searchsorted(key, bounds), [len(key)]])
        own = np.flatnonzero(np.diff(cut))
        return pa.RecordBatch.from_arrays(
            [pa.array(own.astype(np.int32)), *[pa.array([values[cut[i]:cut[i + 1]].tobytes() for i in own], pa.binary())
                                               for values in (key, n.astype(np.uint32))]], ["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = [], 0
        for batch in batches:
            for _, texts in pieces(batch.column("text")):
                words = split_words(texts, lower=True)
                token, kind = _tokens(words)[0], of[items.of(words)].astype(np.uint64)
                own, end = np.flatnonzero(token != END), np.full(1, CLASSES - 1, np.uint64)
                if not len(own):
                    continue
                stem = token[own] & ~np.uint64(CONTEXTS - 1)
                keys = np.concatenate([stem | np.concatenate([end, kind])[own],
                                       stem | (np.concatenate([kind, end])[own + 1] + np.uint64(CLASSES))])
                known.append(np.unique(keys, return_counts=True))
                size += len(known[-1][0])
                if size > CONTEXTS_IN_MEMORY:
                    yield report(known)
                    known, size = [], 0
        if known:
            yield report(known)

    def add(packets: pa.Table) -> pa.Table:
        key, n = merged([(np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
                         for keys, counts in zip(packets.column("keys"), packets.column("counts"))])
        stem, low = key & ~np.uint64(CONTEXTS - 1), (key & np.uint64(CONTEXTS - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], stem[1:] != stem[:-1]]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(key)).astype(np.int32)), pa.array(n * CONTEXTS + low))
        return pa.table({"stem": stem[first].view(np.int64), "contexts": lists})

    packets = docs.select("text").mapInArrow(count, "part int, keys binary, counts binary")
    return packets.groupBy("part").applyInArrow(add, "stem long, contexts array<long>")


def likeliest_classes(contexts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class that suits each word's contexts best, and the contexts as a table.

    ``table`` has how often the words of each class stand in each context."""
    values, length = contexts.flatten().to_numpy(), pa.compute.list_value_length(contexts).to_numpy()
    at = np.repeat(np.arange(len(length)), length) * CONTEXTS + values % CONTEXTS
    found = np.bincount(at, values // CONTEXTS, len(length) * CONTEXTS).reshape(-1, CONTEXTS)
    share = (table.sum(axis=0) + 1) / (table.sum() / 2 + CLASSES)
    chance = (table + SHARE_WEIGHT * share) / (table.sum(axis=1, keepdims=True) / 2 + SHARE_WEIGHT)
    return np.argmax(found @ np.log(chance[:-1]).T, axis=1), found


def word_classes(contexts: DataFrame, table: np.ndarray) -> DataFrame:
    """The class of every word of the training texts: stem, class.

    Each sweep moves all words to the class that suits their contexts best, until the
    classes' contexts stay the same.  Words with the same contexts, as most rare ones have,
    move together."""
    alike = save_rows(contexts.groupBy("contexts").agg(F.count("stem").alias("words")))

    for _ in range(SWEEPS):
        def count(total: np.ndarray, batch: pa.RecordBatch, table: np.ndarray = table) -> None:
            of, found = likeliest_classes(batch.column("contexts"), table)
            member = np.eye(CLASSES)[of] * batch.column("words").to_numpy()[:, None]
            total += (member.T @ found).ravel()

        before, table = table, corpus_table(alike, CLASSES * CONTEXTS, count).reshape(CLASSES, CONTEXTS)
        if np.array_equal(before, table):
            break

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = likeliest_classes(batch.column("contexts"), table)[0]
            yield pa.RecordBatch.from_arrays([batch.column("stem"), pa.array(of.astype(np.int32))], ["stem", "class"])

    return contexts.mapInArrow(choose, "stem long, class int")


def word_requests(texts: DataFrame) -> DataFrame:
    """The distinct tokens of each run: run, word (hash), item (of its ending), n (uses in
    training texts)."""
    endings = Items(np.zeros(0, np.uint64))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, known, size, limit = None, [], 0, WORDS_IN_MEMORY

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word, at = np.unique(np.concatenate([w for w, _, _ in known]), return_inverse=True)
            n, kind = np.zeros(len(word), np.int64), np.zeros(len(word), np.int32)
            np.add.at(n, at, np.concatenate([n for _, _, n in known]))
            kind[at] = np.concatenate([c for _, c, _ in known])
            return word, kind, n

        def report() -> pa.RecordBatch:
            word, kind, n = merged()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(word), run, np.int32)), pa.array(word.view(np.int64)), pa.array(kind), pa.array(n)],
                ["run", "word", "item", "n"])

        for batch in batches:
            for own in np.unique(batch.column("run")):
                rows = batch.filter(pa.compute.equal(batch.column("run"), pa.scalar(int(own), pa.int32())))
                if known and (own != run or limit > 2 * WORDS_IN_MEMORY):
                    yield report()
                    known, size, limit = [], 0, WORDS_IN_MEMORY
                run, learn = own, rows.column("learn").to_numpy(zero_copy_only=False)
                for row, some in pieces(_texts(rows)):
                    words = split_words(some, lower=True)
                    token, first = _tokens(words)
                    word, at, which = np.unique(token, return_index=True, return_inverse=True)
                    used = np.repeat(learn[row:row + len(some)], np.diff(first))
                    known.append((word, endings.of(words)[at], np.bincount(which, used, len(word)).astype(np.int64)))
                    size += len(word)
                    if size > limit:
                        known = [merged()]
                        size = len(known[0][0])
                        # Words merged before are merged again only after as many new ones.
                        limit = max(WORDS_IN_MEMORY, 2 * size)
        if known:
            yield report()

    return texts.select("run", "learn", "size", "packed").mapInArrow(ask, "run int, word long, item int, n long")


def _steps(classes: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """The class before each token of a text, and the token's own."""
    own = np.frombuffer(classes.as_buffer(), np.uint8).astype(np.int64)
    return np.concatenate([[CLASSES - 1], own[:-1]]), own


@dataclass
class Places:
    """Places of hashes in a sorted array that has them all.

    Hashes are spread evenly, so their highest bits tell where to look, whatever the size."""

    known: np.ndarray

    def __post_init__(self) -> None:
        bits = max(1, len(self.known).bit_length())
        self.shift = np.uint64(64 - bits)
        self.start = np.searchsorted(self.known, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        place = self.start[hashes >> self.shift]
        left = np.flatnonzero(self.known[place] != hashes)
        while len(left):
            place[left] += 1
            left = left[self.known[place[left]] != hashes[left]]
        return place


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every text, learned from the rows that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that training
    texts have), train_tokens, base_score (single words with one added to every count) and
    score (the class model).  Null and empty texts have only the end; repeated rows repeat
    their scores; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = rows.where("not held_out").select(F.coalesce("text", F.lit("")).alias("text"))
    texts = save_rows(packed_texts(rows).withColumn("learn", ~held_out).withColumn("run", F.spark_partition_id()))
    asked = save_rows(word_requests(texts))
    items = frequent_words(asked)
    bigrams = item_bigrams(training, items)
    of = exchange_clustering(bigrams)
    member = np.eye(CLASSES)[of]
    pair = member.T @ bigrams @ member
    # A word has a few contexts in each run that asks for it.
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * asked.count() // CONTEXTS_IN_MEMORY)
    classes = word_classes(save_rows(word_contexts(training, items, of, parts)), np.hstack([pair.T, pair]))

    # Words that no training text has go by their ending.
    endings = docs.sparkSession.createDataFrame(list(enumerate(of.tolist())), "item int, ending_class int")
    # A word has one row per run at most, or a few for runs read in pieces.
    word = Window.partitionBy("stem", "word")
    answers = save_rows(
        asked.withColumn("stem", F.expr(f"word & {-CONTEXTS}L")).join(classes, "stem", "left").join(F.broadcast(endings), "item")
        .select("run", "word", F.expr(f"if(item = {ITEMS - 1}, ending_class, coalesce(class, ending_class))").alias("class"),
                "n", F.sum("n").over(word).alias("total"), F.row_number().over(word.orderBy("run")).alias("nth")))
    counted = answers.groupBy("class").agg(
        F.sum("n").alias("tokens"), F.sum(F.expr("if(nth = 1 and total > 0, 1, 0)")).alias("words")).collect()
    tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for r in counted:
        tokens[r["class"]], words[r["class"]] = r["tokens"], r["words"]
    emission_base, base = np.log10(tokens + words + 1), np.log10(tokens.sum() + words.sum() + 1)
    train_tokens = int(tokens.sum())
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def emit(text: pa.Table, dictionary: pa.Table) -> pa.Table:
        known, at = np.unique(dictionary.column("word").to_numpy().view(np.uint64), return_index=True)
        count, of_word = dictionary.column("total").to_numpy()[at], dictionary.column("class").to_numpy()[at]
        weight, out, kinds, places = np.log10(count + 1), [], [], Places(known)
        for batch in text.to_batches(max_chunksize=1000):
            for _, some in pieces(_texts(batch)):
                token, first = _tokens(split_words(some, lower=True))
                entry = places.of(token)
                kind, begin = of_word[entry], first[:-1]
                out.append((np.diff(first), np.add.reduceat((count[entry] > 0).astype(np.int64), begin),
                            np.add.reduceat(weight[entry] - base, begin),
                            np.add.reduceat(weight[entry] - emission_base[kind], begin)))
                raw = kind.astype(np.uint8).tobytes()
                kinds += [raw[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        n, seen, plain, emitted = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0)] * 4
        return pa.table({"doc_id": text.column("doc_id"), "learn": text.column("learn"), "n_tokens": n.astype(np.int64),
                         "n_known": seen.astype(np.int64), "base_score": plain, "emitted": emitted,
                         "classes": pa.array(kinds, pa.binary())})

    figures = "n_tokens long, n_known long, base_score double"
    emitted = save_rows(texts.groupBy("run").cogroup(answers.select("run", "word", "class", "total").groupBy("run")).applyInArrow(
        emit, f"doc_id {doc_type}, learn boolean, {figures}, emitted double, classes binary"))

    def count_steps(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for raw in batch.column("classes"):
            before, kind = _steps(raw)
            table += np.bincount(before * CLASSES + kind, minlength=CLASSES * CLASSES)

    pair = corpus_table(emitted.where("learn").select("classes"), CLASSES * CLASSES, count_steps).reshape(CLASSES, CLASSES)
    steps = transition_scores(pair, np.arange(CLASSES))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = batch.column("emitted").to_numpy() + np.array([steps[_steps(raw)].sum() for raw in batch.column("classes")])
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(model)], [*batch.schema.names[:5], "score"])

    scored = emitted.mapInArrow(score, f"doc_id {doc_type}, learn boolean, {figures}, score double")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` by a model of those outside the held-out seventh."""
    return score_texts(read_table(spark, folder, "documents"), remainder("doc_id", 7) == 2)
