import random

from epitrend.llm.line_dedup import drop_shared_lines
from tests.llm.rows import ODD, frame, prose

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, min_documents=3, min_chars=20):
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    held = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(-1 if i is None else i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        stay = [
            x for x in lines
            if len(key(x)) < min_chars or len(held[key(x)]) < min_documents or max(held[key(x)]) == (-1 if i is None else i)
        ]
        out.append((-1 if i is None else i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out)


def check(spark, docs, **params):
    got = drop_shared_lines(frame(spark, [t for _, t in docs], [i for i, _ in docs]), **params)
    assert got.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "_id", "_key"]
    rows = [(-1 if r.doc_id is None else r.doc_id, r._n_lines, r._n_dropped, r.text) for r in got.collect()]
    assert sorted(rows) == expected(docs, **params)


def test_shared_lines_stay_in_the_largest_id_only(spark):
    rng = random.Random(5)
    pool = [prose(rng, 8).replace("\n", " ") for _ in range(12)] + ["É" * 20, "é" * 20, "short line", "x" * 19, "y" * 20]
    docs = []
    for i in range(60):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(["", "\r", "  "]) for _ in range(rng.randrange(9))]
        docs.append((i, "\n".join(lines)))
    check(spark, docs)
    check(spark, docs, min_documents=9, min_chars=5)


def test_odd_texts_repeated_and_null_ids(spark):
    shared = "this line is in many documents"
    docs = [(100 + i, t) for i, t in enumerate(ODD)]
    docs += [(None, shared), (None, shared), (1, f"{shared}\n{shared}\nrest"), (1, shared), (1, shared), (2, f"a\n{shared}")]
    check(spark, docs)
    check(spark, docs[:-1])


def test_empty_table(spark):
    assert drop_shared_lines(frame(spark, [])).count() == 0


def test_columns_with_the_names_of_the_counts_stay(spark):
    shared = "this line is in many documents"
    docs = frame(spark, [f"{shared}\n{i}" for i in range(3)]).selectExpr("*", "'mine' as _N_lines", "doc_id as __n_lines", "7 as _drop")
    got = drop_shared_lines(docs)
    assert got.columns == [*docs.columns, "___n_lines", "_n_dropped"]
    rows = sorted((r.doc_id, r.text, r._N_lines, r["__n_lines"], r._drop, r["___n_lines"], r._n_dropped) for r in got.collect())
    assert rows == [(0, "0", "mine", 0, 7, 2, 1), (1, "1", "mine", 1, 7, 2, 1), (2, f"{shared}\n2", "mine", 2, 7, 2, 0)]
