"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm.graph import connected_components, materialize, pairs_in_groups, spanning_links, whole_groups
from lakestrata.sources.folder import read_table

FULL = (1 << 64) - 1
# Fingerprints compared with each other in one group; larger groups are split by further bits.
GROUP_ROWS = 512
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: each bit is 1 if set in over half of its shingles' hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A shingle is that many
    consecutive words joined by blanks, hashed with XXH64. A shorter text is one shingle, and a
    text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), seed) for run in runs), dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """`fingerprint` of a text column, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def finer_masks(mask: int, blocks: int) -> list[int]:
    """Split the bits outside `mask` into blocks, and add each block to the mask in turn.

    Two fingerprints that differ in fewer than `blocks` bits, none of them in `mask`, agree on
    at least one of the returned masks.
    """
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(part) for part in (free[len(free) * i // blocks:len(free) * (i + 1) // blocks]
                                          for i in range(blocks))]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_fingerprints(nodes: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most `max_bits` bits.

    `nodes` has node and fingerprint, both long, every fingerprint once. Pigeonhole blocks: of
    max_bits + 1 blocks of bits, a close pair shares one, and of the other bits' blocks again
    one, so pairs meet in a group that agrees on both. Within a group, fingerprints are
    compared bit by bit and only spanning links are returned. A group of more than
    `group_rows` is split by blocks of its remaining bits until its parts are small: no group
    is ever too large for a task, and no close pair is lost.
    """
    masks = [finer for mask in finer_masks(0, max_bits + 1) for finer in finer_masks(mask, max_bits + 1)]
    rows = nodes.withColumn("mask", F.explode(F.array(*[F.lit(signed(m)).cast("long") for m in masks])))
    links = None
    while True:
        rows = rows.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        crowded = materialize(rows.groupBy("mask", "part").count().where(F.col("count") > group_rows)
                              .select("mask", "part"), "crowded")
        done = crowded.isEmpty()
        found = _compare(rows if done else rows.join(crowded, ["mask", "part"], "left_anti"), max_bits)
        links = found if links is None else links.union(found)
        if done:
            return links
        # The masks in use are few: each round splits one into max_bits + 1.
        finer = [(r.mask, [signed(f) for f in finer_masks(r.mask % (1 << 64), max_bits + 1)])
                 for r in crowded.select("mask").distinct().collect()]
        children = nodes.sparkSession.createDataFrame(finer, "mask long, finer array<long>")
        rows = materialize(rows.join(crowded, ["mask", "part"], "left_semi"), "crowded-rows")
        rows = rows.join(F.broadcast(children), "mask").select(
            "node", "fingerprint", F.explode("finer").alias("mask"))


def _compare(rows: DataFrame, max_bits: int) -> DataFrame:
    def links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["mask", "part"]):
            prints, ids = group["fingerprint"].to_numpy(), group["node"].to_numpy()
            left, right = [], []
            for a, b in pairs_in_groups(group[["mask", "part"]].to_numpy()):
                close = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= max_bits
                left.append(a[close])
                right.append(b[close])
            if left:
                a, b = spanning_links(len(ids), np.concatenate(left), np.concatenate(right))
                yield pd.DataFrame({"a": ids[a], "b": ids[b]})

    keyed = rows.select("mask", "part", "fingerprint", "node")
    return (keyed.repartition("mask", "part").sortWithinPartitions("mask", "part")
            .mapInPandas(links, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to.

    Returns the id column, fingerprint (16 hexadecimal digits) and component_id: the smallest
    id reachable over links between fingerprints that differ in at most `max_bits` bits.

    Repeated rows stay repeated. A NULL text counts as empty. A row without an id gets the
    component of its fingerprint, or NULL if no row with an id has that fingerprint. Other
    columns are ignored, whatever their names.
    """
    prints = materialize(docs.select(F.col(id_column).cast("long").alias("id"),
                                     fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint")),
                         "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "nodes")
    links = close_fingerprints(nodes.where("node IS NOT NULL"), max_bits)
    groups = materialize(
        nodes.join(connected_components(links), "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
