"""Vector search and near-duplicate embeddings against brute force."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestrata.llm.lattice import NEIGHBOURS, near_duplicate_embeddings, nearest_lattice_points
from lakestrata.llm.search import is_vector, top_k

SCHEMA = "vec_id long, label int, embedding array<float>, kept int"


def clustered(count, seed, spread=0.05, labels=2, width=16):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(max(1, count // 12), width))
    vectors = centres[random.integers(0, len(centres), count)] + random.normal(size=(count, width)) * spread
    return [(i, int(random.integers(labels)), [float(x) for x in np.float32(v)], 0) for i, v in enumerate(vectors)]


def odd(start):
    return [(start, 0, None, 0), (start + 1, 0, [], 0), (start + 2, 0, [0.0] * 16, 0), (start + 3, 0, [float("nan")] * 16, 0),
            (start + 4, 0, [None] * 16, 0), (start + 5, None, [1.0] * 16, 0), (start + 6, None, [1.0] * 16, 0),
            (start + 7, 0, [float("inf")] * 16, 0)]


def brute_links(rows, least):
    units = np.array([r[2] for r in rows], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[1] for r in rows])
    linked = (units @ units.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.array([r[0] for r in rows])
    while True:
        lower = np.minimum(component, np.where(linked, component, 1 << 40).min(axis=1))
        if (lower == component).all():
            return linked.sum(axis=1), component
        component = lower


def test_lattice_points_are_nearest_and_in_the_lattice():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 2
    cells = nearest_lattice_points(points)
    assert ((2 * cells) % 1 == 0).all() and (cells.sum(axis=1) % 2 == 0).all()
    assert len({*map(tuple, NEIGHBOURS)}) == 240 and np.allclose((NEIGHBOURS ** 2).sum(axis=1), 2)
    to_cell = ((points - cells) ** 2).sum(axis=1)
    assert (to_cell[:, None] <= ((points[:, None] - cells[:, None] - NEIGHBOURS) ** 2).sum(axis=2) + 1e-9).all()


@pytest.mark.parametrize("group_rows", [8, 512])
def test_near_duplicates_equal_brute_force(spark, group_rows):
    rows = clustered(400, seed=2)
    rows += [(1000 + i, 1, rows[5][2], 0) for i in range(30)]
    frame = spark.createDataFrame(rows + odd(2000) + [(None, 1, rows[5][2], 0)], SCHEMA)
    found = {r.vec_id: r for r in near_duplicate_embeddings(frame, 0.93, group_rows).collect()}
    links, component = brute_links(rows, 0.93)
    assert [found[r[0]].n_links for r in rows] == links.tolist()
    assert [found[r[0]].component_id for r in rows] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(2000, 2008))
    assert found[None].component_id is None and len(found) == len(rows) + 9
    assert near_duplicate_embeddings(frame.where("false")).count() == 0


def test_repeated_ids_keep_their_own_links(spark):
    rows = [(1, 0, [1.0, 0.0], 0), (1, 0, [0.0, 1.0], 0), (2, 0, [2.0, 0.0], 0), (3, 0, [3.0, 0.1], 0), (9, 1, [1.0, 0.0], 0)]
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 0, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (9, 0, 9)]


def test_repeated_rows_and_ids_are_one_partner(spark):
    rows = [(0, [1]), (0, [1]), *[(i, [9 - i]) for i in range(1, 7)] * 2, (6, [5]), *[(1, [8])] * 9, (30, [8])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5)
    assert [tuple(r)[1:] for r in found.orderBy("rank").collect()] == [(1, 1, 8), (2, 30, 8), (3, 2, 7), (4, 3, 6), (5, 4, 5)]


def test_recall_on_the_threshold(spark):
    """Pairs with a cosine just above the threshold, the hardest to find."""
    random = np.random.default_rng(3)
    first = random.normal(size=(1500, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    aside = random.normal(size=first.shape)
    aside -= (aside * first).sum(axis=1)[:, None] * first
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    second = 0.932 * first + np.sqrt(1 - 0.932 ** 2) * aside
    rows = [(i, 1, v.tolist(), 0) for i, v in enumerate(np.concatenate([first, second]))]
    found = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).agg(F.sum("n_links")).first()[0]
    assert found / 2 / len(first) >= 0.9


def brute_top(rows, k):
    matrix = np.array([r[1] for r in rows])
    ids = np.array([r[0] for r in rows])
    for i in np.flatnonzero(ids % 20 == 0):
        order = sorted((-int(matrix[i] @ matrix[j]), int(ids[j])) for j in range(len(ids)) if j != i)
        for rank, (score, j) in enumerate(order[:k], 1):
            yield int(ids[i]), rank, j, -score


@pytest.mark.parametrize("count", [3, 900])
def test_search_equals_brute_force(spark, count):
    rows = [(r[0], [int(256 * x) for x in r[2]]) for r in clustered(count, seed=4, spread=0.3)]
    rows += [(5000 + i, rows[1][1]) for i in range(40)] if count > 3 else []
    frame = spark.createDataFrame(rows + [(20_000, None), (None, rows[0][1])], "vec_id long, vector array<long>")
    found = top_k(frame, F.col("vec_id") % 20 == 0, 5).collect()
    assert sorted(map(tuple, found)) == sorted(brute_top(rows, 5))
    assert top_k(frame.where("false"), F.lit(True), 5).count() == 0


def test_valid_vectors(spark):
    frame = spark.createDataFrame(odd(0), SCHEMA)
    assert [r[0] for r in frame.where(is_vector(F.col("embedding"))).select("vec_id").orderBy("vec_id").collect()] == [2, 5, 6]
