"""Runs of repeated words in documents, found through Lyndon words, and their removal.

A run is a stretch of words that repeats its first `period` words and can't be made longer on
either side. Every run holds a Lyndon word as long as its period: a word sequence smaller than
all of its own suffixes. For one of two opposite orders of the words, it is the longest Lyndon
word that starts at its position. So the longest Lyndon words of both orders name every run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ROWS_AT_ONCE = 500
LEAST_WORDS = 6
LEAST_REPEATS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(ranks: Sequence[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    `ranks` holds the words as numbers from 0, all of them in use. Positions are grouped by a
    prefix, at first one word, and groups are taken from the greatest prefix down. A taken
    group is final: its prefix is the Lyndon word. Each of its members is appended to the
    prefix of the nearest position before it that isn't final yet. Positions that so gained
    equally much become a group just above the one they leave.
    """
    groups = max(ranks, default=-1) + 1
    group_of, members = list(ranks), [[] for _ in range(groups)]
    for position, group in enumerate(group_of):
        members[group].append(position)
    length, below, above = [1] * groups, list(range(-1, groups - 1)), [*range(1, groups), -1]
    # The nearest position that isn't final, at or before each one; all numbers are one higher.
    nearest = list(range(len(group_of) + 1))
    out = np.zeros(len(group_of), np.int64)
    group = groups - 1
    while group >= 0:
        size = length[group]
        final = [position for position in members[group] if group_of[position] == group]
        out[final] = size
        for position in final:
            nearest[position + 1] = position
        gained: dict[int, int] = defaultdict(int)
        for at in final:
            while nearest[at] != at:
                nearest[at] = nearest[nearest[at]]
                at = nearest[at]
            gained[at] += 1
        gained.pop(0, None)
        moving = defaultdict(list)
        for at, times in gained.items():
            moving[times, group_of[at - 1]].append(at - 1)
        for times, old in sorted(moving, reverse=True):
            new, upper = len(length), above[old]
            length.append(length[old] + times * size)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            members.append(moving[times, old])
            for position in members[new]:
                group_of[position] = new
        group = below[group]
    return out


def common_length(words: np.ndarray, first: int, second: int) -> int:
    """For how many words the text from `first` equals that from the later position `second`."""
    same, step, most = 0, 32, len(words) - second
    while same < most:
        end = min(same + step, most)
        differs = words[first + same:first + end] != words[second + same:second + end]
        if differs.any():
            return same + int(differs.argmax())
        same, step = end, 2 * step
    return same


def word_runs(words: Sequence, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least so many words and periods, by start and period."""
    numbers: dict = {}
    ranks = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    n, found, backwards = len(ranks), set(), ranks[::-1]
    for order in (ranks, len(numbers) - 1 - ranks):
        lengths = lyndon_lengths(order.tolist())
        starts = np.arange(n)
        # The first such Lyndon word of a run is followed by all but one of its repeats.
        for _ in range(least_repeats - 2):
            starts = starts[starts + (least_repeats - 1) * lengths[starts] <= n]
            starts = starts[ranks[starts] == ranks[starts + lengths[starts]]]
        seen: dict[int, int] = {}
        for start, period in zip(starts.tolist(), lengths[starts].tolist()):
            if start + period <= seen.get(period, 0):  # within the last run of this period
                continue
            end = start + period + common_length(ranks, start, start + period)
            begin = start - common_length(backwards, n - start - period, n - start)
            seen[period] = end
            if end - begin >= max(least_words, least_repeats * period):
                found.add((begin, end - begin, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: Sequence, least_repeats: int = LEAST_REPEATS) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) that hold all runs; most texts have none, so little is searched.

    In a run of r periods, and of r + 2 words at least, any three words in a row come r - 1 times.
    """
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    if len(counts) == len(triples) and least_repeats > 2:
        return
    often = {triple for triple, times in counts.items() if times >= least_repeats - 1}
    start = end = None
    for at in [i for i, triple in enumerate(triples) if triple in often] if often else ():
        if at != end:
            if start is not None:
                yield start, end + 2
            start = at
        end = at + 1
    if start is not None:
        yield start, end + 2


def text_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """The runs of a text; see `word_runs`."""
    return [(start + begin, length, period) for start, end in repetitive_stretches(words)
            for begin, length, period in word_runs(words[start:end])]


def without_repeats(words: Sequence[bytes], runs: Iterable[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that any run holds after its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return b" ".join(compress(words, kept))


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the runs of repeated words in every text, and keep only their first period.

    Words are separated by ASCII white space. A run has at least 6 words and 4 periods. Returns
    the id column, runs (start, length and period in words, by start and period) and
    collapsed_text. A NULL text counts as empty and has no run. Repeated rows and rows without
    an id are kept; other columns are ignored, whatever their names.
    """

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                runs, texts = [], []
                for text in part.column("text").to_pylist():
                    words = (text or "").encode("utf-8").split()
                    runs.append(text_runs(words))
                    texts.append(without_repeats(words, runs[-1]).decode("utf-8"))
                each = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
                structs = pa.StructArray.from_arrays([pa.array(each[:, i]) for i in range(3)], ["start", "length", "period"])
                ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), structs), pa.array(texts, pa.string())],
                    names=["id", "runs", "collapsed_text"])

    typed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return typed.mapInArrow(collapse, f"id long, runs {RUNS}, collapsed_text string").withColumnRenamed("id", id_column)


def most_repeated(runs: Column) -> Column:
    """The run of most periods, compared exactly; of several the first, then that of the least period."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the most repeated one, and digests of the results.

    runs_sha256 covers one line `start,length,period` for each run, collapsed_sha256 the
    collapsed text. Without a run, start, length, period and exponent_milli are NULL.
    """
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    top = F.col("top")
    return collapse_runs(docs).withColumn("top", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.start.alias("start"), top.length.alias("length"),
        top.period.alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
