"""Links between rows that share a bucket, and the connected components of such links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lakestrata.session import fresh_workspace


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and return it read back.

    Later steps and retries start from the files, so a lost executor costs only its own tasks.
    """
    path = fresh_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_groups(batches: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Re-cut batches of key-sorted rows so that no group of equal keys spans two of them."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[list(keys)].to_numpy()
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if not len(starts):
            rest = rows
            continue
        yield rows.iloc[:starts[-1]]
        rest = rows.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def pairs_in_groups(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of equal keys in key-sorted rows, as index arrays, one distance apart at a time."""
    if not len(keys):
        return
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    ends = np.repeat(np.r_[starts[1:], len(keys)], np.diff(np.r_[starts, len(keys)]))
    left, step = np.arange(len(keys)), 1
    while len(left := left[left + step < ends[left]]):
        yield left, left + step
        step += 1


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links among n rows to at most n - 1 that connect the same rows (each to its first)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        if np.array_equal(low, label[left]) and np.array_equal(low, label[right]):
            break
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    `links` has the long columns a and b. Returns node and component, one row per node that has
    a link to another node; links of a node to itself and links with a NULL end are ignored.

    Alternates the large-star and small-star steps until the links form stars around the
    smallest node of each component. Every step is an aggregation and a join over the links.
    The minima are written before the join, so that both of its inputs are plain shuffles
    and adaptive execution can split the rows of a node with very many neighbours.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = materialize(both.groupBy("a").agg(F.min("b").alias("low"))
                             .select("a", F.least("a", "low").alias("low")), "lowest")
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Each node now points only to smaller ones; the small star moves them to the smallest.
        parents = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(parents, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(parents.select("a", F.col("low").alias("b")).union(moved).distinct(), "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links; equal before and after a round at the end."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
