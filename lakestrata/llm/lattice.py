"""Near-duplicate embeddings, found by hashing random projections to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakestrata.llm.graph import connected_components, materialize, spanning_links, whole_groups
from lakestrata.llm.search import is_vector
from lakestrata.sources.folder import read_table

LEAST_COSINE = 0.93
TABLES = 4
PROBES = 5
# Lattice cells per unit of distance between unit vectors, and lattice points that make a key.
SCALE = 1.4
POINTS = 2
ROWS_AT_ONCE = 512
# Vectors of a cell that are compared in one group; the pairs of larger cells are split.
GROUP_ROWS = 4096


def shortest_vectors() -> np.ndarray:
    """The 240 vectors from a point of the E8 lattice to its nearest neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + halves)


NEIGHBOURS = shortest_vectors()


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum (the D8 lattice)."""
    rounded = np.rint(points)
    error = points - rounded
    worst = np.abs(error).argmax(axis=1)
    rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    flip = worst[rows]
    rounded[rows, flip] += np.where(error[rows, flip] >= 0, 1, -1)
    return rounded


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Nearest points of E8, which is D8 together with D8 moved by one half in every direction."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


class LatticeTables:
    """Hash tables keyed by lattice cells of random projections of unit vectors."""

    def __init__(self, width: int, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE, seed: int = 5):
        random = np.random.default_rng(seed)
        # Projections to 8 dimensions that keep distances on average.
        self.projections = random.normal(size=(tables, POINTS, width, 8)) / np.sqrt(8) * scale
        self.mix = random.integers(1, 1 << 62, size=(tables, POINTS, 8), dtype=np.int64) * 2 + 1
        self.probes = probes

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Keys of the cell of each vector and of its nearest neighbouring cells, for all tables."""
        out = []
        for table, projections in enumerate(self.projections):
            key = np.full(len(units), table, np.int64)
            gains, moves = [], []
            for projection, mix in zip(projections, self.mix[table]):
                points = units @ projection
                cells = nearest_lattice_points(points)
                key = key + (2 * cells).astype(np.int64) @ mix
                # A neighbouring cell is the nearer, the more its direction agrees with the offset.
                gains.append((points - cells) @ NEIGHBOURS.T)
                moves.append((2 * NEIGHBOURS).astype(np.int64) @ mix)
            gain, move = np.concatenate(gains, axis=1), np.concatenate(moves)
            best = np.argpartition(-gain, self.probes, axis=1)[:, :self.probes]
            out += [key[:, None], key[:, None] + move[best]]
        return np.concatenate(out, axis=1)


def unit_vectors(vectors: Iterable) -> np.ndarray:
    matrix = np.array([np.asarray(v, float) for v in vectors])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _keyed(classes: DataFrame) -> DataFrame:
    """Classes with their unit vector and sorted keys; a key also depends on label and width."""

    def keyed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["embedding"].map(len)):
                units = unit_vectors(rows["embedding"])
                # Wrapping multiplication keeps different labels and widths apart.
                apart = (rows["label"].to_numpy(np.int64) * 1_000_003 + width) * np.int64(0x9E3779B97F4A7C1)
                keys = np.sort(LatticeTables(width).keys(units) + apart[:, None], axis=1)
                yield pd.DataFrame({"node": rows["node"], "weight": rows["weight"], "label": rows["label"],
                                    "unit": [u.tobytes() for u in units], "keys": list(keys)})

    return classes.select("node", "weight", F.xxhash64("label").alias("label"), "embedding").mapInPandas(
        keyed, "node long, weight long, label long, unit binary, keys array<long>")


def _links(keyed: DataFrame, least_cosine: float, group_rows: int) -> DataFrame:
    """Per node: numbers of linked vectors (links), and links (a, b) that connect the same nodes.

    Two classes may meet under several keys; their link counts under the smallest one only.
    """

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["key", "first", "second"]):
            groups = batch[["key", "first", "second"]].to_numpy()
            edges = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1), True])
            nodes, weights = batch["node"].to_numpy(), batch["weight"].to_numpy()
            parts, labels = batch["part"].to_numpy(), batch["label"].to_numpy()
            units, keys = batch["unit"].to_numpy(), batch["keys"].to_numpy()
            counts, left, right = np.zeros(len(batch), np.int64), [], []
            for start, end in zip(edges[:-1], edges[1:]):
                if end - start < 2:
                    continue
                matrix = np.frombuffer(b"".join(units[start:end])).reshape(end - start, -1)
                near = [np.nonzero(matrix[at:at + ROWS_AT_ONCE] @ matrix.T >= least_cosine) for at in range(0, len(matrix), ROWS_AT_ONCE)]
                a = np.concatenate([pair[0] + i * ROWS_AT_ONCE for i, pair in enumerate(near)])
                b = np.concatenate([pair[1] for pair in near])
                a, b = a[a < b] + start, b[a < b] + start
                across = (labels[a] == labels[b]) & ((groups[start, 1] == groups[start, 2]) | (parts[a] != parts[b]))
                a, b = a[across], b[across]
                if not len(a):
                    continue
                own = np.stack(keys[start:end])
                for at in range(0, len(a), 10_000):
                    i, j = a[at:at + 10_000], b[at:at + 10_000]
                    shared = (own[i - start][:, :, None] == own[j - start][:, None, :]).any(axis=2)
                    here = own[i - start, shared.argmax(axis=1)] == groups[start, 0]
                    np.add.at(counts, i[here], weights[j[here]])
                    np.add.at(counts, j[here], weights[i[here]])
                near = spanning_links(end - start, a - start, b - start)
                left.append(near[0] + start)
                right.append(near[1] + start)
            linked = np.flatnonzero(counts)
            a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (left, right))
            yield pd.DataFrame({"a": np.r_[nodes[linked], nodes[a]], "b": np.r_[nodes[linked], nodes[b]],
                                "links": np.r_[counts[linked], np.zeros(len(a), np.int64)]})

    rows = keyed.withColumn("key", F.explode(F.array_distinct("keys")))
    crowded = materialize(rows.groupBy("key").count().where(F.col("count") > group_rows).select(
        "key", F.ceil(F.col("count") * 2 / group_rows).cast("int").alias("parts")), "crowded")
    # Each part of a crowded cell meets every other part in a group of its own.
    dealt = rows.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("key", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                     "part", "node", "weight", "label", "unit", "keys")
    return (met.repartition("key", "first", "second").sortWithinPartitions("key", "first", "second")
            .mapInPandas(compare, "a long, b long, links long"))


def near_duplicate_embeddings(embeddings: DataFrame, least_cosine: float = LEAST_COSINE,
                              group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links and components of embeddings of the same label with at least this cosine.

    `embeddings` has vec_id, label and embedding. Returns a row for each of its rows: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id reachable, itself
    included) and kept (the vector stands for its component).

    Equal vectors are linked without a search and enter it once. Rows without a label, and
    vectors that are NULL, empty, zero or not finite, link with nothing; rows without an id
    neither, and have no component. Pairs are found if they share a lattice cell in one of the
    tables; what is found is checked exactly. Repeated ids count as separate vectors.
    """
    searched = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_vector(F.col("embedding"))
                & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = embeddings.select("vec_id", "label", "embedding")
    # Numbered once written, as an id may stand for several vectors.
    classes = materialize(rows.where(searched).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("weight")).withColumn(
        "node", F.monotonically_increasing_id()), "classes")
    found = materialize(_links(materialize(_keyed(classes), "keys"), least_cosine, group_rows), "found")
    counts = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("links = 0").select("a", "b"))
    described = materialize(classes.join(counts, "node", "left").join(components, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "least_id",
        F.coalesce("component", "node").alias("component")), "described")
    named = described.groupBy("component").agg(F.min("least_id").alias("component_id"))
    described = described.join(named, "component")
    linked = rows.where(searched).join(described, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~searched).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_embeddings(read_table(spark, folder, "embeddings"))
