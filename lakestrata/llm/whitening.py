"""Whitening of embeddings: uncorrelated components of variance 1, from an exact covariance.

Vectors are read as fixed-point integers, so all sums are exact and don't depend on how rows are
spread over tasks. The covariance comes from squares alone: the variance of the sum of two
dimensions exceeds the sum of their variances by twice their covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakestrata.sources.folder import read_table

STEPS = 1024
LARGEST = 2.0 ** 35
COMPONENTS = 8
LONG = 2 ** 63
ROWS_AT_ONCE = 2048


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))


def fixed_point(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as whole numbers of 1/STEPS, rounded down; short ones are filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), lengths.max(initial=0) if width is None else width))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * out).astype(np.int64)


def totals(vectors: DataFrame, terms: Callable[[pa.ListArray], np.ndarray], kind: str = "decimal(38,0)") -> dict[int, int | float]:
    """Sums over all vectors of what `terms` gives for a batch of them, by position.

    Each task adds up its own batches, so only one row per task and position is shuffled.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, object)
        for batch in small_batches(batches):
            new = terms(batch.column("vector")).astype(object)
            own, new = (own, new) if len(own) >= len(new) else (new, own)
            own[:len(new)] += new
        values = [Decimal(x) for x in own] if kind != "double" else list(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(own)), pa.int64()), pa.array(values, pa.float64() if kind == "double" else pa.decimal128(38, 0))],
            names=["position", "total"])

    summed = vectors.select("vector").mapInArrow(add_up, f"position long, total {kind}").groupBy("position").agg(F.sum("total"))
    return {position: float(total) if kind == "double" else int(total) for position, total in summed.collect()}


def squares_of_pairs(centred: np.ndarray) -> np.ndarray:
    """For every dimension, the sums of its squares and of those of its sum with each later one."""
    largest = int(np.abs(centred).max(initial=0))
    exact = centred if 4 * largest ** 2 * len(centred) < LONG else centred.astype(object)
    parts = [np.zeros(0, np.int64)]
    for i in range(centred.shape[1]):
        sums = exact[:, i:] + exact[:, i:i + 1]
        sums[:, 0] = exact[:, i]
        parts.append((sums * sums).sum(axis=0))
    return np.concatenate(parts)


@dataclass(frozen=True)
class Whitening:
    """How to whiten a vector: centre it, then project it on the scaled components."""

    count: int
    centre: np.ndarray  # the mean, rounded to whole numbers
    rest: list[int]  # what the sum of all vectors exceeds count times the centre by
    projection: np.ndarray  # a column for each component; NaN for one without variance
    explained: np.ndarray

    def centred(self, lists: pa.ListArray) -> np.ndarray:
        return fixed_point(lists, len(self.centre)) - self.centre

    def whitened(self, lists: pa.ListArray) -> np.ndarray:
        return (self.centred(lists) - np.array(self.rest, float) / self.count) @ self.projection

    def deviations(self, lists: pa.ListArray) -> list[int | None]:
        """Squared distance of `count` times each vector from the sum of all; None beyond 64 bits."""
        centred = self.centred(lists)
        largest = self.count * (int(np.abs(centred).max(initial=0)) + 1)
        kind = np.int64 if largest ** 2 * len(self.centre) < LONG else object
        scaled = self.count * centred.astype(kind) - np.array(self.rest, kind)
        return [x if x < LONG else None for x in (scaled * scaled).sum(axis=1).tolist()]


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the whitening from all rows of the column `vector`; None if there are no numbers."""
    sums = totals(vectors, lambda lists: np.r_[len(lists), fixed_point(lists).sum(axis=0)])
    count, width = sums.get(0, 0), len(sums) - 1
    if width < 1:
        return None
    centre = np.array([(2 * sums[i + 1] + count) // (2 * count) for i in range(width)], np.int64)
    rest = [sums[i + 1] - count * int(centre[i]) for i in range(width)]
    found = totals(vectors, lambda lists: squares_of_pairs(fixed_point(lists, width) - centre))
    pairs = dict(zip(((i, j) for i in range(width) for j in range(i, width)), (found[at] for at in range(len(found)))))
    # Variances times count squared, exact; of a dimension, then of the sum of two.
    alone = [count * pairs[i, i] - rest[i] ** 2 for i in range(width)]
    covariance = np.diag([x / count ** 2 for x in alone])
    for i, j in pairs:
        if i < j:
            together = count * pairs[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (together - alone[i] - alone[j]) / (2 * count ** 2)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    real = values > width * np.finfo(float).eps * max(values[0], 0)
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), np.nan)
    return Whitening(count, centre, rest, directions * scale,
                     np.where(real, values, 0) / (np.trace(covariance) or 1))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, over all rows."""
    real = np.flatnonzero(~np.isnan(fit.projection[0]))

    def products(lists: pa.ListArray) -> np.ndarray:
        white = fit.whitened(lists)[:, real]
        return np.r_[white.sum(axis=0), (white.T @ white).ravel()]

    found = totals(vectors, products, "double")
    means, squares = np.split(np.array([found[i] for i in range(len(found))]) / fit.count, [len(real)])
    return float(np.abs(squares.reshape(len(real), len(real)) - np.outer(means, means) - np.eye(len(real))).max(initial=0))


def whiten(rows: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whiten all vectors, and return one row per vector and component, from the strongest on.

    Components are numbered from 1. Returns the id column, component, n (the vectors learnt
    from, which are all), deviation (squared distance of n times the vector from the sum of all,
    in fixed-point units), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of all whitened vectors is from the identity).

    Vectors that are NULL or hold a NULL, NaN, infinite or huge number (2**35 or more) take no
    part. Shorter vectors are filled up with zeros. Repeated rows count as often as they occur,
    and rows without an id are kept. A component without variance, as when all vectors are
    equal, has NULL for whitened and 0 for explained; a deviation beyond 64 bits is NULL. Other
    columns are ignored, whatever their names.
    """
    usable = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    vectors = rows.where(F.col(vector_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    schema = (f"`{id_column}` long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fit = fit_whitening(vectors, components)
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema)
    error, used = identity_error(vectors, fit), len(fit.explained)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lists, size = batch.column("vector"), batch.num_rows * used
            each = np.repeat(np.arange(batch.num_rows), used)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(size, fit.count)), pa.array(fit.deviations(lists), pa.int64()).take(pa.array(each)),
                 pa.array(fit.whitened(lists).ravel(), from_pandas=True), pa.array(np.tile(fit.explained, batch.num_rows)),
                 pa.array(np.full(size, error))],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight strongest components."""
    return whiten(read_table(spark, folder, "embeddings"))
