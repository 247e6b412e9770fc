"""Toxicity as an ordered severity: cumulative-link regression on sparse word features."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakestrata.llm.linear import OnlineWeights, held_out, labelled_sample, sigmoid
from lakestrata.sources.folder import read_table

BUCKETS = 1 << 22
TRAIN_ROWS = 8000
EPOCHS = 8
EDGES = ".,;:!?\"'()[]"


def buckets_of(word: str) -> tuple[int, ...]:
    """Hash buckets of a lower-case word without punctuation and of its first 4 and 6 letters.

    The beginnings stand for all inflections and compounds of a stem.
    """
    word = word.strip(EDGES)
    return tuple(zlib.crc32(part.encode()) % BUCKETS for part in {word, word[:4] + "*", word[:6] + "*"})


def word_buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word beginnings of a text, and their counts."""
    merged = Counter()
    for word, count in Counter((text or "").lower().split()).items():
        for bucket in buckets_of(word):
            merged[bucket] += count
    return np.fromiter(merged.keys(), np.int32, len(merged)), np.fromiter(merged.values(), np.int32, len(merged))


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the words that matter, shared by all grades, and the ordered thresholds."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def score(self, counts: dict[int, int]) -> float:
        return sum(self.weights[bucket] * np.log1p(count) for bucket, count in counts.items())

    def beyond(self, score: float) -> np.ndarray:
        """Probability that the severity is above each grade but the last."""
        return sigmoid(score - self.thresholds)


def word_rarity(examples: list[tuple[np.ndarray, np.ndarray, int]], least_texts: int) -> np.ndarray:
    """Inverse document frequency of each bucket, 0 to 1; 0 for those in fewer than `least_texts`."""
    texts = np.bincount(np.concatenate([np.zeros(0, np.int32), *(index for index, _, _ in examples)]), minlength=BUCKETS)
    share = np.maximum(texts, 1) / max(2, len(examples))
    return np.where(texts >= least_texts, np.log(share) / np.log(1 / max(2, len(examples))), 0.0)


def train_severity(examples: list[tuple[np.ndarray, np.ndarray, int]], grades: int, epochs: int = EPOCHS,
                   l1: float = 5.0, least_texts: int = 5) -> SeverityModel:
    """Fit the likelihood of ordered grades 0 to `grades` - 1 given word buckets and counts."""
    weights, rarity = OnlineWeights(BUCKETS, rate=1.0, l1=l1), word_rarity(examples, least_texts)
    rows = [(index[known], np.log1p(counts[known]) * rarity[index[known]], grade)
            for index, counts, grade in examples for known in [rarity[index] > 0]]
    thresholds = np.linspace(1.0, 3.0, grades - 1)
    order = np.random.default_rng(1)
    for epoch in range(epochs):
        for i in order.permutation(len(rows)):
            index, values, grade = rows[i]
            current = weights.at(index)
            # Probability of a grade below this one, and of this one or below.
            cumulative = np.r_[0.0, sigmoid(thresholds - current @ values), 1.0]
            below, upto = cumulative[grade], cumulative[grade + 1]
            weights.update(index, current, (1 - below - upto) * values)
            step = 0.05 / (1 + epoch) / max(upto - below, 1e-6)
            if grade:
                thresholds[grade - 1] -= min(0.1, step * below * (1 - below))
            if grade < grades - 1:
                thresholds[grade] += min(0.1, step * upto * (1 - upto))
            thresholds = np.maximum.accumulate(thresholds)
    learned = weights.at(slice(None)) * rarity
    return SeverityModel({int(i): float(learned[i]) for i in np.flatnonzero(learned)}, thresholds)


def grade_examples(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Turn labels that only say toxic or not (1 or 0) into the grades 0, 1 and 2.

    Words that occur in at least 5 toxic texts and almost only there are markers. Toxic texts
    with more marker words than the median toxic text get grade 2.
    """
    toxic, everywhere = Counter(), Counter()
    for index, _, label in examples:
        everywhere.update(index.tolist())
        if label:
            toxic.update(index.tolist())
    markers = {bucket for bucket, n in toxic.items() if n >= 5 and n >= 0.9 * everywhere[bucket]}
    marked = [sum(c for b, c in zip(index.tolist(), counts.tolist()) if b in markers) for index, counts, _ in examples]
    middle = np.median([m for m, example in zip(marked, examples) if example[2]] or [0])
    return [(index, counts, int(label and 1 + (m > middle))) for m, (index, counts, label) in zip(marked, examples)]


def labelled_examples(sample: DataFrame) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Word buckets, counts and label of a bounded sample, gathered on the driver."""

    @F.pandas_udf("struct<buckets: binary, counts: binary>")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [word_buckets(text) for text in texts]
        return pd.DataFrame({"buckets": [b.tobytes() for b, _ in found], "counts": [c.tobytes() for _, c in found]})

    rows = sample.select("doc_id", F.col("label").cast("int").alias("label"), features("text").alias("f")).select(
        "doc_id", "label", "f.*").toPandas().sort_values(["doc_id", "label"])
    return [(np.frombuffer(b, np.int32), np.frombuffer(c, np.int32), int(label))
            for b, c, label in zip(rows["buckets"], rows["counts"], rows["label"])]


class KnownBuckets(dict):
    """Those buckets of a word for which the model has a weight; for most words none."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        known = tuple(bucket for bucket in buckets_of(word) if bucket in self.weights)
        if len(self) >= 300_000:
            self.clear()
        if len(word) <= 64:
            self[word] = known
        return known


def toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """`docs` with the expected severity of each whole text, its most likely grade and toxic.

    `labels` has doc_id and toxic (0 or 1); about `train_rows` of them are learned from. The
    grades are 0 (not toxic), 1 and 2; severity is the expected grade, and toxic is 1 if a
    grade above 0 is likelier than not. A NULL text counts as empty. Repeated rows and rows
    without an id are scored like any other.
    """
    model = train_severity(grade_examples(labelled_examples(labelled_sample(docs, labels, "toxic", train_rows))), 3)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<severity: double, grade: int, toxic: int>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        learned = shared.value
        buckets = KnownBuckets(learned.weights)
        rows = []
        for text in texts:
            counts = Counter(chain.from_iterable(filter(None, map(buckets.__getitem__, (text or "").lower().split()))))
            beyond = learned.beyond(learned.score(counts))
            likely = -np.diff(np.r_[1.0, beyond, 0.0])
            rows.append((beyond.sum(), likely.argmax(), int(beyond[0] > 0.5)))
        return pd.DataFrame(rows, columns=["severity", "grade", "toxic"])

    return docs.withColumn("__scored", scored("text")).withColumns(
        {name: F.col(f"__scored.{name}") for name in ("severity", "grade", "toxic")}).drop("__scored")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "severity", "grade", "toxic")
