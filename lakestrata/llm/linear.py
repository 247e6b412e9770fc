"""Shared parts of the text classifiers: labelled samples and sparse weights learned online."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by checksum of the id, on which models are tested only."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About `rows` labelled documents outside the held-out quarter: doc_id, text and label.

    The choice depends only on the ids. Rows with a NULL id, label or text are left out.
    """
    known = labels.where(~held_out() & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id")  # bounded by `rows`


class OnlineWeights:
    """Sparse weights of a linear score, updated by follow-the-regularised-leader (proximal).

    Each coordinate has its own learning rate, and coordinates with little evidence stay at
    exactly 0 (`l1`).
    """

    def __init__(self, size: int, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.0, l2: float = 0.0):
        self.lead, self.squares = np.zeros(size), np.zeros(size)
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2

    def at(self, index: np.ndarray | slice) -> np.ndarray:
        lead = self.lead[index]
        step = (self.smoothing + np.sqrt(self.squares[index])) / self.rate + self.l2
        return -np.sign(lead) * np.maximum(np.abs(lead) - self.l1, 0) / step

    def update(self, index: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """One step for distinct coordinates whose current weights are `weights`."""
        before = self.squares[index]
        after = before + gradient * gradient
        self.lead[index] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[index] = after


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
