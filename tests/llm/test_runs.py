"""Runs of repeated words against a search by definition, and their removal from texts."""

import hashlib
import random

import pytest

from lakestrata.llm.runs import collapse_runs, lyndon_lengths, run_summary, text_runs, word_runs


def slow_lyndon_length(ranks, start):
    words = [ranks[start:end] for end in range(start + 1, len(ranks) + 1)]
    return max(len(w) for w in words if all(w < w[i:] for i in range(1, len(w))))


def slow_runs(words, least_words, least_repeats):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            shorter = any(all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, period))
            if end - start >= max(least_words, least_repeats * period) and not shorter:
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths_equal_their_definition():
    chooser = random.Random(1)
    for _ in range(1500):
        ranks = [chooser.randrange(chooser.randint(1, 4)) for _ in range(chooser.randint(0, 20))]
        number = {value: i for i, value in enumerate(sorted(set(ranks)))}
        ranks = [number[value] for value in ranks]
        assert lyndon_lengths(ranks).tolist() == [slow_lyndon_length(ranks, i) for i in range(len(ranks))]


@pytest.mark.parametrize("least", [(2, 2), (6, 3), (6, 4)])
def test_runs_equal_their_definition(least):
    chooser = random.Random(2)
    for _ in range(1500):
        words = []
        for _ in range(chooser.randint(0, 5)):
            root = [chooser.randrange(3) for _ in range(chooser.randint(1, 5))]
            words += (root * chooser.randint(1, 6))[:chooser.randint(1, 30)]
        assert word_runs(words, *least) == slow_runs(words, *least)
        if least == (6, 4):
            assert text_runs(words) == slow_runs(words, *least)


def test_long_texts():
    chooser = random.Random(3)
    passage = [str(chooser.random()) for _ in range(20_000)]
    assert text_runs(["start", *passage * 4, "end"]) == [(1, 80_000, 20_000)]
    assert text_runs(["same"] * 100_000) == [(0, 100_000, 1)]


def test_documents_with_odd_rows(spark):
    texts = {1: "a b a b a b a b a c", 2: None, 3: "", 4: " \t\n", 5: "x x x x x", 6: "é é é\né é  é", 7: "A a A a A a A a"}
    rows = [(i, text, "r") for i, text in texts.items()] + [(None, texts[1], None), (1, texts[1], "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r.doc_id, *map(tuple, r.runs)): r.collapsed_text for r in collapse_runs(docs).collect()}
    assert found == {(1, (0, 9, 2)): "a b c", (None, (0, 9, 2)): "a b c", (2,): "", (3,): "", (4,): "", (5,): "x x x x x",
                     (6, (0, 6, 1)): "é", (7, (0, 8, 2)): "A a"}
    summary = run_summary(docs)
    assert summary.count() == len(rows)
    first = summary.where("doc_id = 1").first()
    assert first[1:6] == (1, 0, 9, 2, 4500)
    assert first.runs_sha256 == hashlib.sha256(b"0,9,2\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    empty = summary.where("doc_id = 2").first()
    assert empty[1:6] == (0, None, None, None, None) and empty.runs_sha256 == hashlib.sha256().hexdigest()
    assert run_summary(docs.where("false")).count() == 0


def test_the_most_repeated_run_comes_first_among_equals(spark):
    text = "a b c d " * 5 + "| " + "x y " * 5 + "| " + "z " * 6 + "| " + "w " * 6
    top = run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert top[1:6] == (4, 32, 6, 1, 6000)
