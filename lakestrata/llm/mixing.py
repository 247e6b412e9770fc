"""Mixing of sources to target weights: raked token weights and calibrated sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakestrata.sources.folder import read_table

Targets = Mapping[str, Mapping[str, float]]
REST = "(rest)"
MOST_CELLS = 1_000_000
# How far a value's share may rise above the nearest reachable one, as part of it, for a larger sample.
SLACK = 0.01
# Key terms of the topics, in order of precedence.
TOPICS = {"licensing": ("license", "licence", "copyright"), "accounts": ("password", "token =", "api key"),
          "contact": ("@", "phone")}
# What the corpus should consist of, as shares of its words: half English, no source above a
# twentieth by default, little boilerplate. Values not named form the rest, which keeps its
# present share where it has no target.
TARGETS: Targets = {
    "source": {"src0": 0.05, REST: 0.95},
    "lang": {"en": 0.50, "de": 0.20, "fr": 0.20, "es": 0.10},
    "topic": {"licensing": 0.01, "accounts": 0.005, "contact": 0.005, REST: 0.98},
}
# Part of the words that the corpus keeps, even if scarce values then stay below their targets.
LEAST_KEPT = 0.5


def rake(cells: np.ndarray, targets: list[np.ndarray], most: float = np.inf, rounds: int = 200,
         tolerance: float = 1e-9) -> np.ndarray:
    """Iterative proportional fitting: scale a table of totals until its marginals match.

    `cells` has one axis per dimension, `targets` the wanted total of each value of an axis.
    Each round scales every axis in turn. A value without rows gets nothing, and the targets of
    the others are scaled up to the same sum. No factor exceeds `most`: a value that would need
    more gets that much, and the others of its axis share what it lacks. Returns the factor of
    each cell.
    """
    start = _usable(cells, targets) / max(cells.sum(), 1e-300)
    ceiling = start * most if np.isfinite(most) else np.where(start > 0, np.inf, 0.0)
    total = min(1.0, ceiling.sum())
    wanted = [_fill(total * _shares(start, axis, target), _marginal(ceiling, axis))
              for axis, target in enumerate(targets)]
    fitted = start
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(wanted):
            now = _marginal(fitted, axis)
            worst = max(worst, np.abs(now - target).max())
            factor = np.divide(target, now, out=np.zeros_like(now), where=now > 0)
            fitted = np.minimum(fitted * np.expand_dims(factor, _others(cells, axis)), ceiling)
        if worst < tolerance:
            break
    return np.divide(fitted * cells.sum(), cells, out=np.zeros_like(fitted), where=cells > 0)


def _others(cells: np.ndarray, axis: int) -> tuple[int, ...]:
    return tuple(i for i in range(cells.ndim) if i != axis)


def _marginal(cells: np.ndarray, axis: int) -> np.ndarray:
    return cells.sum(axis=_others(cells, axis))


def _shares(cells: np.ndarray, axis: int, target: np.ndarray) -> np.ndarray:
    """The target shares of an axis among the values that have rows."""
    there = _marginal(cells, axis) > 0
    share = np.where(there, target, 0.0)
    return share / share.sum() if share.sum() > 0 else there / max(1, there.sum())


def _usable(cells: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """`cells` without those that a target of 0 excludes."""
    for axis, share in enumerate([_shares(cells, axis, target) for axis, target in enumerate(targets)]):
        cells = np.where(np.expand_dims(share, _others(cells, axis)) > 0, cells, 0.0)
    return cells


def _fill(wanted: np.ndarray, there: np.ndarray) -> np.ndarray:
    """`wanted` with no value above what is `there`; the others share the rest in proportion."""
    whole = np.zeros(len(wanted), bool)
    while True:
        open_share = wanted[~whole].sum()
        scale = (wanted.sum() - there[whole].sum()) / open_share if open_share > 0 else 0.0
        filled = np.where(whole, there, wanted * scale)
        if not (over := ~whole & (filled > there)).any():
            return filled
        whole |= over


def capped_rates(cells: np.ndarray, targets: list[np.ndarray], least: float) -> np.ndarray:
    """Sampling rate of each cell, at most 1, for a sample near the target shares.

    The sample that holds just the part `least` of the whole comes nearest to the targets. The
    largest one is taken in which no value's share is higher than there by more than SLACK. So
    a value with too little text is kept whole, and the others are cut down for it only as far
    as that changes the mix.
    """

    def sample(part: float) -> tuple[np.ndarray, np.ndarray]:
        rates = np.minimum(rake(cells, targets, 1 / part) * part, 1.0)
        kept = cells * rates
        return rates, np.concatenate([_marginal(kept, axis) for axis in range(cells.ndim)]) / max(kept.sum(), 1e-300)

    rates, nearest = sample(least)
    low, high, part = least, 1.0, 1.0
    while high - low > 1e-3:
        found, shares = sample(part)
        if (shares <= nearest * (1 + SLACK) + 1e-9).all():
            rates, low = found, part
        else:
            high = part
        part = (low + high) / 2
    return rates


def _bucket(dimension: str, values: Mapping[str, float]) -> Column:
    """The target value a row belongs to; NULL and values without a target are the rest."""
    column = F.col(dimension).cast("string")
    return F.when(column.isin(*[v for v in values if v != REST]), column).otherwise(F.lit(REST))


def _with_rest(values: Mapping[str, float], axis: list[str], there: np.ndarray) -> np.ndarray:
    """The targets in the order of `axis`. A rest without a target keeps its present share."""
    wanted = np.array([float(values.get(value, 0)) for value in axis])
    if REST not in values:
        rest = there[axis.index(REST)] / max(there.sum(), 1e-300)
        wanted *= (1 - rest) / max(wanted.sum(), 1e-300)
        wanted[axis.index(REST)] = rest
    return wanted


def sampling_rates(docs: DataFrame, targets: Targets, size: Column, least: float) -> DataFrame:
    """Sampling rate of each combination of target values that occurs in `docs`.

    The rates bring the summed `size` of the sample to the target shares of every dimension, as
    far as a sample of at least the part `least` allows. No rate exceeds 1, so no document is
    needed twice. Only the named target values and one rest per dimension make up the
    combinations, so the table is as small as `targets`.
    """
    names = list(targets)
    axes = [[*dict.fromkeys([*values, REST])] for values in targets.values()]
    if np.prod([len(axis) for axis in axes]) > MOST_CELLS:
        raise ValueError(f"the targets span more than {MOST_CELLS} combinations")
    totals = docs.groupBy(*[_bucket(n, targets[n]).alias(n) for n in names]).agg(F.sum(size).alias("size")).toPandas()
    cells = np.zeros([len(axis) for axis in axes])
    at = tuple(totals[n].map(axis.index).to_numpy(int) for n, axis in zip(names, axes))
    cells[at] = totals["size"].fillna(0).to_numpy(float)
    wanted = [_with_rest(targets[n], axis, _marginal(cells, i)) for i, (n, axis) in enumerate(zip(names, axes))]
    rates = capped_rates(cells, wanted, least)
    rows = [(*[str(totals[n][i]) for n in names], float(rate)) for i, rate in enumerate(rates[at])]
    return docs.sparkSession.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names) + ", rate double")


def mix(docs: DataFrame, targets: Targets, size: Column, id_column: str = "doc_id", seed: int = 11,
        least: float = 0.25) -> DataFrame:
    """`docs` with sampling_rate and sampled: whether a document belongs to the mixed corpus.

    The sample holds at least the part `least` of the documents' size that the targets admit.

    A document is sampled if a hash of its id falls below its rate, so repeated runs and
    restarted tasks choose alike, and repeated rows stay or go together. Rows without an id go
    by a hash of all their columns. A document whose target is 0 is never sampled. Columns of
    `docs` named sampling_rate or sampled are replaced.
    """
    names = list(targets)
    rates = sampling_rates(docs, targets, size, least)
    keys = {n: f"__{n}_target" for n in names}
    rates = rates.withColumnsRenamed(keys | {"rate": "__rate"})
    number = F.when(F.col(id_column).isNull(), F.xxhash64(F.lit(seed), *docs.columns)).otherwise(F.xxhash64(F.lit(seed), id_column))
    hashed = F.shiftrightunsigned(number, 11) / float(1 << 53)
    keyed = docs.withColumns({keys[n]: _bucket(n, targets[n]) for n in names})
    return keyed.join(F.broadcast(rates), list(keys.values())).withColumns({
        "sampling_rate": F.col("__rate"), "sampled": hashed < F.col("__rate")}).drop("__rate", *keys.values())


def reached_shares(mixed: DataFrame, targets: Targets, size: Column) -> DataFrame:
    """Target and reached share of every target value in the sample, for judging a mix.

    Returns dimension, value, target (NULL for a rest without one), before (its share of all
    documents) and reached.
    """
    parts = []
    for dimension, values in targets.items():
        rows = mixed.groupBy(_bucket(dimension, values).alias("value")).agg(
            F.sum(size).alias("all"), F.sum(F.when(F.col("sampled"), size).otherwise(0)).alias("kept"))
        target = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
        whole = Window.partitionBy()  # one row per target value
        parts.append(rows.select(
            F.lit(dimension).alias("dimension"), "value", F.try_element_at(target, "value").alias("target"),
            (F.col("all") / F.sum("all").over(whole)).alias("before"), (F.col("kept") / F.sum("kept").over(whole)).alias("reached")))
    return reduce(DataFrame.union, parts)


def topic(text: Column, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """The first topic of which a text contains a key term, in any case; else the rest."""
    lower = F.lower(text)
    found = F.lit(None).cast("string")
    for name, terms in reversed(topics.items()):
        found = F.when(reduce(or_, [lower.contains(term) for term in terms]), name).otherwise(found)
    return F.coalesce(found, F.lit(REST))


def words(text: Column) -> Column:
    """Number of words, taken as blanks and line ends plus one; 0 for a NULL or empty text."""
    gaps = F.length(text) - F.length(F.translate(text, " \n", "")) + 1
    return F.when(F.length(text) > 0, gaps).otherwise(F.lit(0))


def mix_documents(docs: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """`docs` with topic, sampling_rate and sampled, mixed by words to source, lang and topic shares."""
    return mix(docs.withColumn("topic", topic(F.col("text"))), targets, words(F.col("text")),
               least=LEAST_KEPT)


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate and choice for every document under the target mix."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "sampling_rate", "sampled")
