"""Quality and toxicity on held-out documents, and the online learner on known weights."""

import os

import numpy as np
import pytest

from lakestrata.llm.linear import OnlineWeights, held_out, sigmoid
from lakestrata.llm.quality import WordHashes, ngram_buckets, quality_scores
from lakestrata.llm.severity import toxicity, train_severity


@pytest.fixture()
def tables(spark, data_root):
    return [spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels")]


def test_online_weights_find_the_signal_and_leave_the_rest_at_zero():
    random, learned = np.random.default_rng(1), OnlineWeights(20, l1=1.0)
    true = np.r_[3.0, -3.0, np.zeros(18)]
    for _ in range(4000):
        index = random.choice(20, 5, replace=False)
        label = random.random() < sigmoid(true[index].sum())
        current = learned.at(index)
        learned.update(index, current, np.full(5, sigmoid(current.sum()) - label))
    weights = learned.at(slice(None))
    assert weights[0] > 1.5 and weights[1] < -1.5 and np.abs(weights[2:]).max() < 0.5


def test_severity_is_ordered_and_shares_weights():
    random = np.random.default_rng(2)
    examples = []
    for _ in range(3000):
        counts = random.poisson([0.7, 1.0, 1.0])
        index = np.flatnonzero(counts).astype(np.int32)
        examples.append((index, counts[index], min(2, int(counts[0]))))
    model = train_severity(examples, 3, l1=0.1)
    expected = [model.beyond(model.score({0: n} if n else {})).sum() for n in range(4)]
    assert expected == sorted(expected) and expected[0] < 0.5 and expected[3] > 1.5
    assert (np.diff(model.thresholds) >= 0).all()


def test_quality_on_held_out_documents(tables):
    docs, labels = tables
    scored = quality_scores(docs, labels).where(held_out()).join(labels, "doc_id")
    rows = scored.selectExpr("quality", "int(quality_score >= 0.7) AS accepted").groupBy("quality").avg("accepted").collect()
    accepted = {r[0]: r[1] for r in rows}
    assert accepted[1] > 0.98 and accepted[0] < 0.1


def test_toxicity_on_held_out_documents(tables):
    docs, labels = tables
    rows = toxicity(docs, labels).where(held_out()).selectExpr("doc_id", "toxic AS found").join(labels, "doc_id")
    found = {r[0]: r[1] for r in rows.groupBy("toxic").avg("found").collect()}
    # About one in fifteen documents labelled toxic holds no word that marks it.
    assert found[1] > 0.9 and found[0] < 0.01


@pytest.mark.parametrize("score", [quality_scores, toxicity])
def test_odd_documents(spark, score):
    texts = ["good plain text here"] * 3 + ["BAD!! BAD!! BAD!!"] * 3 + ["", None, "word " * 100_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, texts[3], 1)],
                                 "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, int(i < 3), int(i >= 3)) for i in range(7)] + [(None, None, None)],
                                   "doc_id long, quality int, toxic int")
    scored = score(docs, labels)
    assert scored.columns[:3] == docs.columns
    assert scored.count() == 11 and scored.where(f"{scored.columns[3]} IS NULL").count() == 0
    assert score(docs.where("false"), labels).count() == 0
    assert score(docs, labels.where("false")).count() == 11


def test_repetition_counts_alike_for_all_words():
    first, second = (set(ngram_buckets(f"{w} {w}", WordHashes()).tolist()) for w in ("abc", "xyz"))
    assert first & second and len(ngram_buckets(None, WordHashes())) == 0
