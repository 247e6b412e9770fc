"""Formatted reply trees against a walk over each tree, and texts read back from them."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakestrata.llm.chats import (conversation_digests, escape, format_branches, read_turns, text_under_mask, unescape)

TREE = "tree_id long, message_id long, parent_id long, role string, text string, score double, leaf string"
# Texts made up to hold control strings, whole, cut off and already escaped.
HARD = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<|im_end|>", "<\\|im_end|>\\", "<<SYS>> <</SYS>> <s>", "<<s>>", "<", "[", "\\", "\n",
        "a|im_end|>", "<|im_end|", "é<|x|>ü", "", "$0 \\1"]


def test_escaping_hides_control_strings_and_can_be_undone(spark):
    chooser = random.Random(1)
    pieces = ["<", "[", "\\", "/s>", "s>", "|im_end|>", "<SYS>>", "INST]", "/INST]", "x", "\n"]
    texts = HARD + ["".join(chooser.choices(pieces, k=chooser.randint(0, 9))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("escaped"))
    for text, escaped, back in rows.select("*", unescape(F.col("escaped"))).collect():
        assert back == text
        assert not any(control in escaped for control in ("<s>", "</s>", "<|im_end|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def slow_branches(rows):
    """Mean score and messages of each branch, by tree and leaf."""
    found = {}
    for tree in {r[0] for r in rows}:
        nodes = {r[1]: r for r in rows if r[0] == tree}
        for leaf in nodes.keys() - {r[2] for r in nodes.values()}:
            path, at = [], leaf
            while at in nodes:
                path.append(nodes[at])
                at = nodes[at][2]
            found[tree, leaf] = sum(r[5] for r in path) / len(path), path[::-1]
    return found


@pytest.mark.parametrize("branches", [1, 3])
def test_best_branches_of_random_trees(spark, branches):
    chooser, rows = random.Random(2), []
    for tree in range(12):
        for message in range(chooser.randint(1, 40)):
            parent = chooser.choice([message - 1, chooser.randrange(message)]) if message else None
            rows.append((tree, message, parent, chooser.choice(["user", "assistant", "system"]), chooser.choice(HARD),
                         float(chooser.randint(0, 64)), None))
    messages = spark.createDataFrame(rows, TREE).repartition(5)
    wanted = slow_branches(rows)
    found = format_branches(messages, branches).select("*", read_turns(F.col("formatted")).alias("turns"), text_under_mask(
        F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    for tree in range(12):
        order = sorted((k for k in wanted if k[0] == tree), key=lambda k: (-wanted[k][0], k[1]))[:branches]
        got = {r.branch_rank: r for r in found if r.tree_id == tree}
        assert [(tree, got[i + 1].leaf_id) for i in range(len(got))] == order
        for i, key in enumerate(order):
            score, path = wanted[key]
            assert got[i + 1].branch_score == pytest.approx(score)
            assert [tuple(t) for t in got[i + 1].turns] == [(r[3], r[4]) for r in path]
            assert got[i + 1].loss == "".join(r[4] for r in path if r[3] == "assistant")


def test_odd_trees(spark):
    rows = [(1, 1, None, "user", "first", None, "x"), (1, 2, 1, None, None, float("nan"), "x"), (1, 2, 1, "user", "copy", 9.0, "x"),
            (None, 1, None, "assistant", "no tree", 1.0, "x"), (2, 7, 99, "assistant", "parent missing", 1.0, None),
            # 3 and 4 answer each other, 5 answers 4 and 6 itself
            (3, 3, 4, "user", "loop", 1.0, None), (3, 4, 3, "user", "loop", 1.0, None), (3, 5, 4, "user", "below", 1.0, None),
            (3, 6, 6, "user", "self", 1.0, None), (3, 8, None, "user", "sound", 0.0, None), (4, None, None, "user", "no id", 1.0, None)]
    messages = spark.createDataFrame(rows, TREE)
    found = {r.tree_id: [tuple(t) for t in r.turns] for r in format_branches(messages, 9).select(
        "tree_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {1: [("user", "first"), ("", "")], None: [("assistant", "no tree")], 2: [("assistant", "parent missing")],
                     3: [("user", "sound")]}
    assert format_branches(messages.where("false")).count() == 0


def test_conversations_are_read_back_whole(spark):
    chooser = random.Random(3)
    talks = {i: [(chooser.choice(["user", "assistant"]), chooser.choice(HARD)) for _ in range(n)]
             for i, n in enumerate([1, 2, 3, 8, 9, 200])}
    rows = [(i, turn, role, text, 0) for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    chooser.shuffle(rows)
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, score int"))
    for r in found.collect():
        talk = talks.pop(r.conv_id)
        loss = "".join(text for role, text in talk if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(talk), len(loss)) and r.formatted_chars > sum(len(text) for _, text in talk)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in talk).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert not talks


def test_repeated_and_missing_turns_stay(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, 3, "assistant", "b")]
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in found.collect()} == {1: (3, 0), None: (1, 1)}
