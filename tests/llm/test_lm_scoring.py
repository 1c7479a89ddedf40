import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from epitrend.llm import lm_scoring
from epitrend.llm.lm_scoring import score_texts, train_ngrams
from tests.llm.rows import ODD, frame, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)) + [None]


class PlainModel:
    """Interpolated modified Kneser-Ney from its definition, with counts in dictionaries."""

    def __init__(self, texts, order):
        self.order, self.known = order, {w for t in texts for w in tokens(t)}
        self.count = {order: Counter()}
        for text in texts:
            own = ["<"] * (order - 1) + tokens(text)
            self.count[order].update(tuple(own[i : i + order]) for i in range(len(own) - order + 1))
        for n in range(order - 1, 0, -1):
            self.count[n] = Counter(gram[1:] for gram in self.count[n + 1])
        self.after = {n: defaultdict(list) for n in self.count}
        self.less = {}
        for n, counts in self.count.items():
            for gram, c in counts.items():
                self.after[n][gram[:-1]].append(c)
            seen = [max(sum(c == i for c in counts.values()), 1e-9) for i in range(1, 5)]
            y = seen[0] / (seen[0] + 2 * seen[1])
            self.less[n] = [0] + [min(max(i - (i + 1) * y * seen[i] / seen[i - 1], 0), i) for i in (1, 2, 3)]

    def p(self, gram):
        n = len(gram)
        if n == 0:
            return 1 / (len(self.known) + 1)
        after, less = self.after[n].get(gram[:-1]), self.less[n]
        if not after:
            return self.p(gram[1:])
        c = self.count[n][gram]
        return (max(c - less[min(c, 3)], 0) + sum(less[min(x, 3)] for x in after) * self.p(gram[1:])) / sum(after)

    def score(self, text):
        own = ["<"] * (self.order - 1) + tokens(text)
        return sum(math.log10(self.p(tuple(own[i : i + self.order]))) for i in range(len(own) - self.order + 1))


@pytest.mark.parametrize("order, at_once, size", [(2, 1_000_000, 16 << 20), (3, 50, 400), (1, 70, 1000)])
def test_scores_equal_the_definition(spark, monkeypatch, order, at_once, size):
    monkeypatch.setattr(lm_scoring, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(lm_scoring, "WORDS_SCORED_AT_ONCE", at_once)
    monkeypatch.setattr(lm_scoring, "BYTES_PER_RANGE", size)
    rng = random.Random(order)
    known = [prose(rng, rng.randrange(80), 40) for _ in range(60)] + ODD
    texts = known[:30] + [prose(rng, 50, 60) for _ in range(20)] + ODD
    plain = PlainModel(known, order)
    assert math.isclose(sum(plain.p(("w1xo", w)[-order:]) for w in [*plain.known, "never seen"]), 1)
    model = train_ngrams(frame(spark, known), order=order)
    count = Counter(w for t in known for w in tokens(t))
    assert (model.tokens, model.words) == (sum(count.values()), len(count))
    for r in score_texts(frame(spark, texts), model).collect():
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in count for w in own))
        base = sum(math.log10((count[w] + 0.1) / (model.tokens + 0.1 * (model.words + 1))) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, plain.score(texts[r.doc_id]), rel_tol=1e-9)


def test_a_very_long_text_and_empty_tables(spark):
    long = "Some words again " * 700_000
    row = score_texts(frame(spark, [long]), train_ngrams(frame(spark, [long, None]))).first()
    assert row.n_tokens == row.n_known == 2_100_001 and row.score > row.base_score
    model = train_ngrams(frame(spark, []))
    assert score_texts(frame(spark, []), model).count() == 0
    assert np.isfinite(score_texts(frame(spark, ["a b"]), model).first().score)


def test_document_report_learns_from_nine_tenths(spark, out_dir):
    rng = random.Random(5)
    texts = [prose(rng, 60, 90) for _ in range(80)]
    frame(spark, texts).write.parquet(f"{out_dir}/documents.parquet")
    rows = lm_scoring.document_scores(spark, out_dir).collect()
    import zlib

    held = {i for i in range(80) if zlib.crc32(str(i).encode()) % 10 == 0}
    assert {r.doc_id for r in rows if r.held_out} == held and len(rows) == 80
    plain = PlainModel([t for i, t in enumerate(texts) if i not in held], 2)
    assert {r.train_tokens for r in rows} == {sum(len(tokens(t)) for i, t in enumerate(texts) if i not in held)}
    assert all(math.isclose(r.score, plain.score(texts[r.doc_id]), rel_tol=1e-9) for r in rows)
