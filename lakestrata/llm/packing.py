"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from lakestrata.llm.graph import materialize
from lakestrata.sources.folder import read_table

SEQUENCE_TOKENS = 4096
ROWS_AT_ONCE = 500
END_OF_DOCUMENT = 1
# Pieces packed together in one task. Each group leaves at most its last sequences part-filled.
GROUP_PIECES = 4096
# Words whose ids each Python worker remembers, and the longest word worth remembering.
CACHED_WORDS = 200_000
CACHED_WORD_LENGTH = 64
# A word of Latin letters with trailing punctuation, in lower case.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,!?;:]*)")


class WordIds(dict):
    """Token ids of white-space-separated words, as little-endian 32-bit bytes.

    For a tokenizer that lower-cases, drops white space and never merges across it, a text's
    ids are those of its words in a row, so each different word is tokenized once.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts: dict[str, bytes] = {"": b""}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word.lower())
        if plain:
            ids = self._part(plain[1]) + self._part(plain[2])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        """Ids of a run of letters or of punctuation, which the BPE model merges on its own."""
        if part in self.parts:
            return self.parts[part]
        letters = part if part.isascii() else self.bytes_as_letters.pre_tokenize_str(part)[0][0]
        ids = _packed([token.id for token in self.tokenizer.model.tokenize(letters)])
        if len(part) <= CACHED_WORD_LENGTH:
            if len(self.parts) >= CACHED_WORDS:
                self.parts = {"": b""}
            self.parts[part] = ids
        return ids

    def document(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The tokenizer and its remembered words, kept by a Python worker between tasks."""
    return WordIds(definition)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most `sequence_tokens` ids.

    Returns the id column, piece (from 0), start (the document's ids before the piece), length
    and ids (little-endian unsigned 32-bit integers). A document ends with END_OF_DOCUMENT; a
    NULL or empty text is only that. Rows without an id and repeated rows are kept.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    width = 4 * sequence_tokens

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                cut = [(row, i, start // 4, ids[start:start + width])
                       for row, text in enumerate(part.column("text").to_pylist())
                       for ids in [words.document(text or "") + _packed([END_OF_DOCUMENT])]
                       for i, start in enumerate(range(0, len(ids), width))]
                rows, numbers, starts, ids = zip(*cut)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    typed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return typed.mapInArrow(pieces, "id long, piece int, start long, length long, ids binary").withColumnRenamed(
        "id", id_column)


def best_two_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack lengths (1 to `capacity`) into bins; returns the positions of each bin's items.

    A bin takes the largest item that fits until none does. If a gap is left, its smallest item
    is replaced by the two unpacked items whose sum fits the widened gap most tightly, if that
    leaves a smaller gap.
    """
    items = defaultdict(list)
    for position, length in enumerate(lengths):
        items[length].append(position)
    # Bit n of `sizes` is set if an item of length n is unpacked; `mirror` has it at capacity - n.
    sizes = sum(1 << n for n in items)
    mirror = sum(1 << capacity - n for n in items)
    bins = []
    while sizes:
        taken, gap = [], capacity

        def take(size: int) -> None:
            nonlocal sizes, mirror, gap
            taken.append((size, items[size].pop()))
            gap -= size
            if not items[size]:
                sizes ^= 1 << size
                mirror ^= 1 << capacity - size

        while fitting := sizes & (2 << gap) - 1:
            take(fitting.bit_length() - 1)
        smallest = taken[-1][0]
        for total in range(gap + smallest, smallest, -1) if gap else ():
            firsts = sizes & mirror >> capacity - total
            if total % 2 == 0 and len(items.get(total // 2, ())) == 1:
                firsts &= ~(1 << total // 2)
            if firsts:
                size, position = taken.pop()
                gap += size
                first = firsts.bit_length() - 1
                take(first)
                take(total - first)
                if not items[size]:
                    sizes ^= 1 << size
                    mirror ^= 1 << capacity - size
                items[size].append(position)
                break
        bins.append([position for _, position in taken])
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a place in a sequence of at most `capacity` tokens.

    `pieces` has a length from 1 to `capacity`, and should be a written table, as it is read
    twice. Adds sequence_id (any numbers) and offset (gapless from 0) to its rows. Pieces are
    dealt at random into groups of about `group_pieces`, each packed by `best_two_fit`, so the
    work spreads over the cluster whatever the ids and lengths.
    """
    groups = -(-pieces.count() // group_pieces) or 1

    def pack(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, members in enumerate(best_two_fit(lengths.tolist(), capacity)):
            sequence[members] = number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        base = group.column("packing_group")[0].as_py() << 32
        return (group.drop_columns("packing_group").append_column("sequence_id", pa.array(base + sequence))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("packing_group", F.floor(F.rand(seed=7) * groups).cast("long"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("packing_group").applyInArrow(pack, schema)


def packed_sequences(pieces: DataFrame, places: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The sequences themselves: sequence_id, ids (32-bit integers as bytes) and their documents.

    `pieces` has the ids of `tokenized_pieces`, `places` the sequence_id and offset of
    `pack_pieces` for the same (id, piece) keys.
    """
    placed = places.select(id_column, "piece", "sequence_id", "offset").join(
        pieces.select(id_column, "piece", "ids"), [id_column, "piece"])
    parts = F.sort_array(F.collect_list(F.struct("offset", id_column, "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts.ids, X'', (all, ids) -> all || ids)").alias("ids"),
        F.col(f"parts.{id_column}").alias("documents"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack documents; returns one row per piece with a checksum of its ids."""
    pieces = tokenized_pieces(docs, tokenizer_file or default_tokenizer())
    return pack_pieces(materialize(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
