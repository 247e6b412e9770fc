"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakestrata.llm.graph import materialize
from lakestrata.sources.folder import read_table

SAMPLE_ROWS = 2048
PIVOTS = 16
BLOCK_VECTORS = 1024
PACK_QUERIES = 256
# Blocks of one pivot that a task searches, on average: a crowded pivot is dealt into slices.
BLOCKS_PER_SLICE = 4


def is_vector(column: Column) -> Column:
    """Whether a vector is there, not empty, and all of its components are finite numbers."""
    return F.coalesce((F.size(column) > 0) & F.forall(
        column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


class PivotSpace:
    """Turns largest inner products into smallest distances, and bounds those by pivots.

    One more coordinate gives every vector the length of the longest one. The squared distance
    of a query q to a vector is then |q|^2 + longest^2 - 2 score, so a score is at least s only
    within a radius of q. By the triangle inequality, such vectors lie in an annulus around
    each pivot: their distance from it differs from that of q by no more than the radius.
    """

    def __init__(self, sample: np.ndarray, longest: float, pivots: int):
        self.longest = longest
        points = self.points(sample)
        chosen = [0]
        nearest = np.full(len(points), np.inf)
        while len(chosen) < min(pivots, len(points)):
            nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
            chosen.append(int(nearest.argmax()))
        self.pivots = points[chosen]

    def points(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(axis=1)))
        return np.c_[vectors, rest]

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(0, squares))

    def radius(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance within which all vectors of at least these scores lie; widened for rounding."""
        squares = (queries ** 2).sum(axis=1) + self.longest ** 2 - 2 * scores
        return np.sqrt(np.maximum(0, squares)) + self.slack

    @property
    def slack(self) -> float:
        return 1e-6 * (1 + self.longest)


def _matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _index_blocks(vectors: DataFrame, space: PivotSpace, width: int, slices: int) -> DataFrame:
    """Vectors keyed by nearest pivot and sorted by distance from it, packed into blocks."""

    def keyed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _matrix(batch["vector"], width)
            distances = space.distances(space.points(matrix))
            yield pd.DataFrame({"pivot": distances.argmin(axis=1).astype(np.int32), "distance": distances.min(axis=1),
                                "vec_id": batch["vec_id"], "vector": [row.tobytes() for row in matrix]})

    def blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for batch in batches:
            for pivot, rows in batch.groupby("pivot"):
                cuts = range(0, len(rows), BLOCK_VECTORS)
                parts = [rows.iloc[at:at + BLOCK_VECTORS] for at in cuts]
                yield pd.DataFrame({
                    "pivot": pivot, "slice": [(number + i) % slices for i in range(len(parts))],
                    "low": [p["distance"].iloc[0] for p in parts], "high": [p["distance"].iloc[-1] for p in parts],
                    "ids": [p["vec_id"].to_numpy(np.int64).tobytes() for p in parts],
                    "vectors": [b"".join(p["vector"]) for p in parts]})
                number += len(parts)

    order = ["pivot", "distance", "vec_id"]
    rows = vectors.mapInPandas(keyed, "pivot int, distance double, vec_id long, vector binary")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        blocks, "pivot int, slice int, low double, high double, ids binary, vectors binary")


def _search(queries: DataFrame, blocks: DataFrame, space: PivotSpace, width: int, slices: int, k: int,
            annuli: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Best k of the vectors in the blocks that the queries' annuli meet.

    `annuli` gives, for query vectors, their known scores and their distances from all pivots,
    how far from each pivot's sphere through the query to look; below 0 is not at all. Queries
    travel in packs, so that one product scores a pack against a block.
    """

    def packs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PACK_QUERIES):
                part = batch.iloc[at:at + PACK_QUERIES]
                matrix = _matrix(part["vector"], width)
                distances = space.distances(np.c_[matrix, np.zeros(len(matrix))])
                reach = annuli(matrix, part["known"].to_numpy(float), distances)
                rows = []
                for pivot in range(len(space.pivots)):
                    to = np.flatnonzero(reach[:, pivot] >= 0)
                    if len(to):
                        near, far = distances[to, pivot] - reach[to, pivot], distances[to, pivot] + reach[to, pivot]
                        rows += [(pivot, piece, near.min(), far.max(), near.tobytes(), far.tobytes(),
                                  part["vec_id"].to_numpy(np.int64)[to].tobytes(), matrix[to].tobytes())
                                 for piece in range(slices)]
                yield pd.DataFrame(rows, columns=["pivot", "slice", "near", "far", "nears", "fars", "queries", "matrix"])

    def best(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                meets = (np.frombuffer(row.nears) <= row.high) & (np.frombuffer(row.fars) >= row.low)
                asked = np.frombuffer(row.queries, np.int64)[meets]
                ids = np.frombuffer(row.ids, np.int64)
                scores = np.frombuffer(row.matrix).reshape(-1, width)[meets] @ np.frombuffer(row.vectors).reshape(-1, width).T
                order = np.argsort(ids, kind="stable")
                firsts = np.flatnonzero(np.r_[True, np.diff(ids[order]) != 0])
                if len(firsts) < len(ids):  # of an id's different vectors the best one counts
                    ids, scores = ids[order][firsts], np.maximum.reduceat(scores[:, order], firsts, axis=1)
                scores[asked[:, None] == ids] = -np.inf
                # Keep all that tie with the k-th best; the smaller ids win below.
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
                at, found = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                yield top(pd.DataFrame({"query_id": asked[at], "vec_id": ids[found], "score": scores[at, found]}), k)

    probes = queries.mapInPandas(packs, "pivot int, slice int, near double, far double, nears binary, fars binary, "
                                        "queries binary, matrix binary")
    met = probes.join(blocks, ["pivot", "slice"]).where("near <= high AND far >= low")
    found = met.mapInPandas(best, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def top(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(
        ["query_id", "vec_id"])
    return ordered.groupby("query_id").head(k)


def top_k(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The k rows with the largest inner product for every query row, exactly.

    `vectors` has vec_id and vector, an array of whole numbers; the queries are those of its
    rows for which `is_query` holds. Returns query_id, rank (from 1), vec_id and score (long).
    Equal scores go to the smaller vec_id, and a query never finds its own id. Rows without an
    id or with a NULL vector take no part; a shorter vector is filled up with zeros. Repeated
    rows count once. An id with several vectors is one partner and one query, with its best
    score. Scores are exact up to 2^53.

    The pivots come from a sample of SAMPLE_ROWS rows; all rows are indexed. Of equal vectors
    only the k + 1 smallest ids can be among the best, so only they are. The first search
    looks only at each query's own distance from its nearest pivot. Its k-th score bounds the
    annuli of the second, which finds everything at least as good.
    """
    valid = materialize(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct(), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest, count = valid.agg(F.max(F.size("vector")), F.sqrt(F.max(square)), F.count(F.lit(1))).first()
    width, longest = width or 1, longest or 0.0
    slices = -(-count // (pivots * BLOCK_VECTORS * BLOCKS_PER_SLICE)) or 1
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    space = PivotSpace(_matrix(sample if len(sample) else [[0]], width), longest, pivots)
    blocks = materialize(_index_blocks(candidates.select("vec_id", "vector"), space, width, slices), "blocks")
    queries = valid.where("is_query").select("vec_id", "vector")

    def own_sphere(matrix: np.ndarray, known: np.ndarray, distances: np.ndarray) -> np.ndarray:
        points = space.distances(space.points(matrix))
        shift = np.abs(points - distances) + space.slack
        return np.where(points == points.min(axis=1, keepdims=True), shift, -1.0)

    def within_radius(matrix: np.ndarray, known: np.ndarray, distances: np.ndarray) -> np.ndarray:
        radius = np.where(np.isnan(known), np.inf, space.radius(matrix, np.nan_to_num(known)))
        return np.broadcast_to(radius[:, None], distances.shape)

    first = _search(queries.withColumn("known", F.lit(None).cast("double")), blocks, space, width, slices, k, own_sphere)
    known = materialize(first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"),
                                                               F.col("score").alias("known")), "known")
    found = _search(queries.join(known, "vec_id", "left"), blocks, space, width, slices, k, within_radius)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners of every 50th embedding among all, by whole-number inner product."""
    embeddings = read_table(spark, folder, "embeddings").where(is_vector(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return top_k(embeddings.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, k=5)
