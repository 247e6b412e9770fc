"""Document quality: logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm.linear import OnlineWeights, held_out, labelled_sample, sigmoid
from lakestrata.sources.folder import read_table

BUCKETS = 1 << 18
TRAIN_ROWS = 4000
EPOCHS = 6
ACCEPTED = 0.7
CACHED_WORDS = 300_000
REPEATED = np.uint64(0x5EED)
# Odd multipliers that spread the hashes of an n-gram's words over 64 bits.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


class WordHashes(dict):
    """Hash of a word and of its shape (THE!! has A!), packed into one 64-bit integer."""

    def __missing__(self, word: str) -> int:
        shape = re.sub(r"(.)\1+", r"\1", re.sub(r"\d", "9", re.sub(r"[^\W\d_]", _letter, word)))
        packed = zlib.crc32(word.encode()) << 32 | zlib.crc32(shape[:16].encode())
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed


def _letter(match: re.Match) -> str:
    return "A" if match[0].isupper() else "a"


def ngram_buckets(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Buckets of all word 1-grams and 2-grams of a text, and of the same n-grams of word shapes.

    A word that repeats the one before it counts as a repetition, whatever the word, so that
    repetition is learned for words never seen in training.
    """
    words = (text or "").split()
    packed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    word, shape = packed >> np.uint64(32), packed & np.uint64(0xFFFFFFFF)
    follows = np.where(word[1:] == word[:-1], REPEATED, word[1:])
    before = np.where(word[1:] == word[:-1], REPEATED, word[:-1])
    grams = np.concatenate([word * MIX[0], before * MIX[1] + follows * MIX[2], shape * MIX[3],
                            shape[:-1] * MIX[2] + shape[1:] * MIX[3]])
    return (grams >> np.uint64(46)).astype(np.int64)


def train_quality(sample: DataFrame, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the n-gram buckets, with the bias last, learned from rows with text and label.

    The sample must be bounded: its hashed n-grams are gathered on the driver, where
    follow-the-regularised-leader updates pass over them `epochs` times.
    """

    @F.pandas_udf("binary")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield texts.map(lambda text: ngram_buckets(text, hashes).astype(np.int32).tobytes())

    rows = sample.select("doc_id", F.col("label").cast("double").alias("label"), grams("text").alias("grams"))
    rows = rows.toPandas().sort_values(["doc_id", "label"])
    examples = []
    for label, packed in zip(rows["label"], rows["grams"]):
        found, counts = np.unique(np.frombuffer(packed, np.int32), return_counts=True)
        examples.append((np.r_[found, BUCKETS], np.r_[counts / max(1, counts.sum()) * 20, 1.0], label))
    weights = OnlineWeights(BUCKETS + 1, rate=1.0)
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            index, values, label = examples[i]
            current = weights.at(index)
            weights.update(index, current, (sigmoid(current @ values) - label) * values)
    return weights.at(slice(None)).astype(np.float32)


def quality_score(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """Probability of good quality, 0 to 1. An empty or NULL text gets the model's prior."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The remembered words go with the task; the worker may serve other stages after it.
        learned, hashes = shared.value, WordHashes()

        def one(text: str | None) -> float:
            grams = ngram_buckets(text, hashes)
            return float(sigmoid(learned[BUCKETS] + (20 * learned[grams].mean() if len(grams) else 0)))

        for texts in batches:
            yield texts.map(one).astype("float64")

    return score(text)


def quality_scores(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """`docs` with quality_score, learned from about `train_rows` of the labelled documents.

    `labels` has doc_id and quality (1 good, 0 poor). Only the text is an input of the score.
    Repeated rows and rows without an id are scored like any other.
    """
    weights = train_quality(labelled_sample(docs, labels, "quality", train_rows))
    return docs.withColumn("quality_score", quality_score(F.col("text"), weights, docs.sparkSession))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the accepted ones marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_scores(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
