"""Conversations for training, made from trees of replies.

Every path from the first message of a tree to one without replies is a branch. The best
branches are written as one text each, in which markers separate the turns. The loss mask says
which characters a model is to learn: the texts of one role.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, functions as F

from lakestrata.llm.graph import materialize

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What may follow "<" or "[" in the control strings of common chat templates.
AFTER_ANGLE = r"\|\w+\|>|/?s>|</?SYS>>"
AFTER_BRACKET = r"/?INST\]"


def _in_controls(place: str) -> str:
    """A pattern for `place` right after the first character of a control string, escaped or not."""
    return rf"(?<=<){place}(?=\\*(?:{AFTER_ANGLE}))|(?<=\[){place}(?=\\*(?:{AFTER_BRACKET}))"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, as in <\\/s>.

    Backslashes that stand there already are kept, so `unescape` restores any text exactly.
    """
    return F.regexp_replace(text, _in_controls(""), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _in_controls(r"\\"), "")


def branch_messages(messages: DataFrame) -> DataFrame:
    """The messages on the way from every leaf up to its root.

    `messages` is a written table with tree, message and parent. Returns tree, leaf, message and
    above (how many replies the leaf is below the message). A parent that isn't in the tree
    counts as none. Messages that reply to each other in a circle have no root, so they and all
    below them are on no branch.

    Each self-join doubles the distance of known ancestors, so that even a branch of a million
    messages takes some twenty joins. The distances, combined, then give every ancestor once.
    """
    nodes = messages.select("tree", "message")
    parents = messages.where("message <> parent").select("tree", F.col("parent").alias("message")).distinct()
    jumps = [materialize(messages.select("tree", "message", F.col("parent").alias("ancestor")).join(
        nodes.withColumnRenamed("message", "ancestor"), ["tree", "ancestor"]), "ancestors")]
    count, before = jumps[0].count(), None
    while count and count != before:
        nearer = jumps[-1]
        farther = nearer.select("tree", F.col("message").alias("ancestor"), F.col("ancestor").alias("farther"))
        jumps.append(materialize(nearer.join(farther, ["tree", "ancestor"]).select(
            "tree", "message", F.col("farther").alias("ancestor")), "ancestors"))
        before, count = count, jumps[-1].count()
    leaves = nodes.join(parents, ["tree", "message"], "left_anti")
    if count:
        leaves = leaves.join(jumps[-1], ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above"))
    for level in reversed(range(len(jumps) - 1)):
        paths = materialize(paths, "branches")
        higher = paths.join(jumps[level], ["tree", "message"]).select(
            "tree", "leaf", F.col("ancestor").alias("message"), F.col("above") + (1 << level))
        paths = paths.union(higher)
    return materialize(paths, "branches")


def best_branches(paths: DataFrame, messages: DataFrame, branches: int) -> DataFrame:
    """The `branches` leaves of every tree whose messages have the greatest mean score."""
    scored = paths.join(messages.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("branch_score"))
    best_first = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    return scored.withColumn("branch_rank", F.row_number().over(best_first)).where(F.col("branch_rank") <= branches)


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Write the best branches of every reply tree as one conversation each.

    `messages` has tree_id, message_id and parent_id (numbers), role, text and score. Returns
    tree_id, leaf_id, branch_rank (from 1), branch_score, formatted and loss_spans: the start
    and end (exclusive) of every text of `trained_role`, in characters of `formatted`.

    A NULL text or role counts as empty, a NULL or NaN score as 0. Rows without a tree id form
    one tree. Rows without a message id are left out; of several with the same id in a tree the
    one with the least role, text, parent and score counts. Equal scores go by the smaller
    leaf_id. Other columns are ignored, whatever their names.
    """
    text = {name: F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")}
    rows = messages.where("message_id IS NOT NULL").select(
        "tree_id", F.col("message_id").cast("long").alias("message"), F.col("parent_id").cast("long").alias("parent"),
        text["role"].alias("role"), text["text"].alias("text"),
        F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("score"))
    # By the tree_id as given, so that messages already gathered by tree aren't shuffled again.
    same_id = Window.partitionBy("tree_id", "message").orderBy("role", "text", "parent", "score")
    first = rows.withColumn("copy", F.row_number().over(same_id)).where("copy = 1")
    # A tree's number as text, so that NULL can be compared like any other.
    tree = F.coalesce(F.col("tree_id").cast("string"), F.lit("")).alias("tree")
    rows = materialize(first.select(tree, "message", "parent", "role", "text", "score"), "messages")
    paths = branch_messages(rows)
    chosen = paths.join(best_branches(paths, rows, branches), ["tree", "leaf"])

    opening = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    turns = chosen.join(rows.select("tree", "message", "role", "text"), ["tree", "message"]).select(
        "tree", "leaf", "branch_rank", "branch_score", "above", "role", opening.alias("opening"), escape(F.col("text")).alias("body"))
    branch = Window.partitionBy("tree", "leaf", "branch_rank", "branch_score").orderBy(F.desc("above"))
    size = F.length("opening") + F.length("body") + len(END)
    start = F.sum(size.cast("long")).over(branch) - F.length("body") - len(END)
    span = F.when(F.col("role") == trained_role, F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end")))
    turn = F.struct((-F.col("above")).alias("place"), F.concat("opening", "body", F.lit(END)).alias("turn"), span.alias("span"))
    written = turns.withColumn("start", start).groupBy("tree", "leaf", "branch_rank", "branch_score").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return written.select(
        F.nullif("tree", F.lit("")).cast("long").alias("tree_id"), F.col("leaf").alias("leaf_id"), "branch_rank", "branch_score",
        F.array_join("turns.turn", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation, as they were before escaping."""
    parts = F.filter(F.split(formatted, re.escape(END)), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substr(F.split_part(part, F.lit(SEPARATOR), F.lit(1)), F.lit(len(START) + 1))).alias("role"),
        unescape(F.split_part(part, F.lit(SEPARATOR), F.lit(2))).alias("text")))


def text_under_mask(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before escaping, with nothing between them."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substr(formatted, (span.start + 1).cast("int"), (span.end - span.start).cast("int")))), "")


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Conversations kept as numbered turns, as reply trees in which each turn answers the one before.

    Turns come in the order of turn, role and text, NULL first, so repeated turns stay.
    """
    rows = conversations.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
    place = F.row_number().over(Window.partitionBy("tree_id").orderBy("turn", "role", "text"))
    return rows.select("tree_id", place.alias("message_id"), "role", "text", F.lit(None).cast("double").alias("score")
                       ).withColumn("parent_id", F.nullif(F.col("message_id") - 1, F.lit(0)))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, and sum up what can be read back from the formatted texts.

    Returns for each conversation its number of turns, a digest of roles and texts, the length
    and digest of the text under the loss mask, and the length of the formatted text.
    """
    turns, loss = read_turns(F.col("formatted")), text_under_mask(F.col("formatted"), F.col("loss_spans"))
    read = format_branches(reply_chains(conversations)).select("tree_id", turns.alias("turns"), loss.alias("loss"), "formatted")
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
