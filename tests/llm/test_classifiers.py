import random

import pytest
from epitrend.llm.quality import keep_good, score_documents, text_statistics
from epitrend.llm.toxicity import ToxicityModel, fit_toxicity, noisy_or, score_toxicity, sentences
from pyspark.sql import functions as F
from tests.llm.rows import ODD, frame, prose

LABELS = "doc_id long, quality int, toxic int"


def corpus(seed=1, many=600):
    """Made-up documents: some are noise, and some hold one of two made-up insults."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(many):
        text, bad, rude = prose(rng, rng.randrange(20, 200)).replace("\n", ". "), i % 5 == 0, i % 7 == 0
        if bad:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:9] * 40])
        if rude:
            at = text.find(" ", rng.randrange(len(text) // 2))
            text = f"{text[:at]} {rng.choice(['zounder', 'grobling'])}{rng.choice(['', 's', 'ish'])}{text[at:]}"
        texts.append(text)
        labels.append((i, int(not bad), int(rude)))
    return texts, labels


def test_quality_of_held_out_documents(spark):
    texts, labels = corpus()
    rows = score_documents(frame(spark, texts + ODD), spark.createDataFrame(labels + [(3, None, None), (9999, 1, 0)], LABELS)).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < len(labels)]
    assert len(held) > 80
    assert sum((r.score >= 0.3) == labels[r.doc_id][1] for r in held) > 0.95 * len(held)


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(0, 1, 0), (1, 1, 0)], 0.5, 1.0), ([(0, 0, 0)], 0.0, 0.5)])
def test_quality_with_missing_classes(spark, labels, low, high):
    docs = frame(spark, ["one text", "another text", None])
    assert all(low <= r.score <= high for r in score_documents(docs, spark.createDataFrame(labels, LABELS), folds=1, fold=1).collect())


def test_good_documents_stay_with_their_columns(spark):
    texts, labels = corpus(2)
    kept = keep_good(frame(spark, texts), spark.createDataFrame(labels, LABELS))
    assert kept.columns == frame(spark, []).columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert sum((i in ids) == good for i, good, _ in labels) > 0.97 * len(labels)
    assert keep_good(frame(spark, []), spark.createDataFrame([], LABELS)).count() == 0
    assert len(text_statistics(None)) == len(text_statistics("x" * 100_000))


def test_toxic_sentences_are_found_from_document_labels(spark):
    texts, labels = corpus(3)
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(5, None, None)], LABELS)
    docs = frame(spark, texts + ODD)
    scored = score_toxicity(docs, fit_toxicity(docs, known)).collect()
    assert len(scored) == len(texts) + len(ODD) and all(0 <= r._toxicity.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id % 4 == 0 and r.doc_id < len(labels)]
    assert sum((r._toxicity.score >= 0.3) == labels[r.doc_id][2] for r in held) > 0.97 * len(held)
    for r in held:
        rude = [i for i, s in enumerate(sentences(r.text)) if b"zounder" in s or b"grobling" in s]
        assert [s.position for s in r._toxicity.sentences] == rude or r._toxicity.score < 0.5


def test_noisy_or_and_models_without_toxic_examples(spark):
    assert noisy_or([]) == 0 and noisy_or([0.5, 0.5]) == pytest.approx(0.75) and noisy_or([1.0]) == pytest.approx(1)
    docs = frame(spark, ["a b. c", None])
    model = fit_toxicity(docs, spark.createDataFrame([(0, 1, 0)], LABELS))
    assert model == ToxicityModel({}, model.bias)
    assert score_toxicity(docs, model).agg(F.max("_toxicity.score")).first()[0] < 0.01


def test_a_column_with_the_name_of_the_toxicity_stays(spark):
    docs = frame(spark, ["a b. c"]).withColumn("_toxicity", F.lit("mine"))
    row = score_toxicity(docs, ToxicityModel({}, -12.0)).first()
    assert row._toxicity == "mine" and row["__toxicity"].score < 0.01
