"""Tokenized pieces against the tokenizer itself, and packing against its rules."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from lakestrata.llm.packing import (best_two_fit, default_tokenizer, pack_documents, pack_pieces, packed_sequences,
                                    tokenized_pieces, word_ids)

ODD_TEXTS = ["", " ", "Plain words, here.", "don't we'll I'd", "Ünïcode ß ÿ ÷ É. éte", "a b c\x1cd\x85e", "<|endoftext|> x<|endoftext|>y",
             "12.5% (of) 3,000!? ...", "日本語 текст Ελλάς", "x" * 5000, "tab\tand\r\nline", "İstanbul K Å", "[]{}##$$ snake_case"]


def test_words_tokenized_one_by_one_equal_the_whole_text():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    words = word_ids(open(default_tokenizer(), encoding="utf-8").read())
    for text in ODD_TEXTS + [" ".join(ODD_TEXTS), "\n".join(ODD_TEXTS)]:
        assert np.frombuffer(words.document(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bins_are_full_and_hold_every_item_once():
    chooser = random.Random(5)
    for capacity, count in ((10, 40), (4096, 3000), (4096, 1), (7, 0)):
        lengths = [chooser.randint(1, capacity) for _ in range(count)]
        bins = best_two_fit(lengths, capacity)
        assert sorted(i for members in bins for i in members) == list(range(count))
        assert all(sum(lengths[i] for i in members) <= capacity for members in bins)


def test_two_documents_replace_the_smallest_where_they_fit_more_tightly():
    # Greedy filling takes 6 and 3 and leaves a gap of 1; 2 and 2 in place of 3 leave none.
    assert sorted(map(sorted, best_two_fit([6, 3, 2, 2], 10))) == [[0, 2, 3], [1]]


def test_packed_documents_round_trip(spark):
    words = " ".join(f"word{i}" for i in range(40))
    texts = [words * (i % 5) for i in range(40)] + [None, "", ""]
    docs = spark.createDataFrame([(i if i < 42 else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int")
    pieces = tokenized_pieces(docs, default_tokenizer(), sequence_tokens=100)
    placed = pack_pieces(pieces, capacity=100, group_pieces=16)
    rows = placed.orderBy("sequence_id", "offset").collect()
    ends = {}
    for row in rows:
        assert row.offset == ends.get(row.sequence_id, 0) and len(row.ids) == 4 * row.length
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 100
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts[:42]):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [100 * p for p in range(len(own))]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    known = placed.where("doc_id IS NOT NULL")
    sequences = packed_sequences(known, known).collect()
    assert sum(len(s.ids) for s in sequences) == sum(4 * r.length for r in rows if r.doc_id is not None)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sequences_are_nearly_as_few_as_can_be(spark, data_root):
    packed = pack_documents(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")))
    tokens, sequences = packed.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert sequences <= -(-tokens // 4096) + 1
