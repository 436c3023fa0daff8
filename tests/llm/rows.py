"""Small documents that the tests make up, odd ones included."""

import random
import re

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "run int, node long, score double, label int, rank int, total long")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_texts():
    """Texts with copies, near copies, shared passages, blanks, nulls and one very long one."""
    rng = random.Random(7)
    base, passage = prose(rng, 120), prose(rng, 60)
    near = base.split()
    near[50] = "changed"
    return [base, base, base.upper(), base.replace(" ", " \t\n"), " ".join(near), None, "", " \n\t ", "one", "one two", "One  two",
            f"{prose(rng, 30)} {passage} {prose(rng, 30)}", f"{passage}", f"{prose(rng, 10)}\n{passage}", passage + " é𝒳 ü",
            prose(rng, 30_000), "same " * 200, "same " * 120, "x" * 50_000, passage, prose(rng, 49), prose(rng, 50)]


def documents(spark, texts, first=0):
    """A documents table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i + first, text, None if i % 5 == 0 else "en", f"s{i % 3}", None, i, i, 0.5, 1, 2, 3) for i, text in enumerate(texts)], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
