"""Small document tables for the tests; every text is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _key int"


def frame(spark, texts, ids=None):
    """A documents table with extra columns whose names clash with internal ones."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, "s", None, "x", 1) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Made-up words in lines of varying length."""
    out = []
    for _ in range(words):
        n = rng.randrange(vocabulary)
        out.append(f"w{n:x}é" if n % 17 == 0 else f"W{n:x}o")
        out.append(rng.choice([" "] * 9 + ["\n"]))
    return "".join(out)


ODD = [None, "", "\n", " \t ", "\n\n\n", "É ü x", "a", "A b\tC", "\x00\x01", "🙂" * 30, "x" * 5000]
