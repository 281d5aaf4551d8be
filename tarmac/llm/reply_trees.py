"""Chat formatting: pick the best branch of each reply tree and write it as one conversation.

Every message knows its parent. Iterative self-joins let each message look twice
as far up its tree in every round, so a path of n messages needs log2(n) joins.
That gives each leaf the summed score and length of its branch; the chosen leaves
then collect their ancestors by the same jumps taken backwards.

The template marks a turn as ``<|turn|>role<|text|>text<|end|>``. Texts can hold
anything: each ``<|`` in them, also one that already looks escaped, gets one more
backslash between its two characters, and reading back takes one away again.

Built-in expressions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``; ``unescaped`` reverses it exactly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Messages of the ``per_tree`` best branches of every tree: (tree, leaf, depth, role, text).

    ``messages`` has tree, node, parent, role, text and score, with (tree, node)
    unique. A branch is ranked by its mean score, ties by its leaf. A message whose
    parent is null or missing starts a tree of its own; messages below a cycle have
    no root and are left out. Null scores count as 0. ``depth`` is 0 at the root.
    Messages with a null tree form one tree.
    """
    # A struct is never null itself, so the joins match null trees too.
    nodes = stored(messages.select(F.struct("tree").alias("tree"), "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), "tree-nodes")
    largest = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    present = nodes.select("tree", F.col("node").alias("parent"), F.col("node").alias("up"))
    jump = nodes.join(present, ["tree", "parent"], "left").select(
        "tree", "node", "up", F.col("score").cast("double").alias("total"), F.lit(1).cast("long").alias("length")
    )
    jumps = [stored(jump, "tree-jumps")]
    for _ in range(math.ceil(math.log2(largest)) + 1):
        last = jumps[-1]
        if last.where("up is not null").isEmpty():
            break
        above = last.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("t"), F.col("length").alias("l"))
        further = last.where("up is not null").join(above, ["tree", "up"], "left").select(
            "tree",
            "node",
            F.col("next").alias("up"),
            (F.col("total") + F.coalesce("t", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("l", F.lit(0))).alias("length"),
        )
        # Messages that have reached their root are done, so a few long trees don't keep all others in the joins.
        jumps.append(stored(further.unionByName(last.where("up is null")), "tree-jumps"))

    rooted = jumps[-1].where("up is null").select("tree", "node", "total", "length")
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node is not null")
    leaves = rooted.join(parents, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "node")
    chosen = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= per_tree)
    members = stored(chosen.select("tree", F.col("node").alias("leaf"), "node"), "tree-paths")
    for hop in reversed(jumps[:-1]):
        higher = members.join(hop.where("up is not null"), ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"))
        members = stored(members.unionByName(higher), "tree-paths")
    depth = rooted.select("tree", "node", (F.col("length") - 1).alias("depth"))
    return members.join(depth, ["tree", "node"]).join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree.tree", "leaf", "depth", "role", "text"
    )


def formatted(paths: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One conversation per branch: (tree, leaf, conversation, loss).

    ``loss`` lists the (start, end) code points of the texts that ``trained_role``
    wrote, the only ones a model is trained on. Null roles and texts are empty.
    A branch becomes one string, so it has to fit in memory.
    """
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)))
    bodies = F.transform("turns", lambda t: escaped(t["text"]))
    written = turns.select("tree", "leaf", "turns", heads.alias("heads"), bodies.alias("bodies"))
    pairs = F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END)))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["heads"])
        end = start + F.length(part["bodies"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(part["turns"]["role"] == trained_role, F.concat(state["loss"], span)).otherwise(state["loss"])
        return F.struct((end + len(END)).alias("at"), spans.alias("loss"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("loss"))
    loss = F.aggregate(F.arrays_zip("turns", "heads", "bodies"), start, step)["loss"]
    return written.select("tree", "leaf", F.array_join(pairs, "").alias("conversation"), loss.alias("loss"))


def read_back(conversation: Column) -> Column:
    """Turns of a formatted conversation: an array of (role, text), exactly as they went in."""
    pieces = F.filter(F.split(conversation, r"<\|end\|>", -1), lambda p: p != "")
    halves = F.transform(pieces, lambda p: F.split(F.substring(p, len(TURN) + 1, 2147483647), r"<\|text\|>", -1))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def trained_text(conversation: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped and joined."""
    parts = F.transform(loss, lambda s: unescaped(F.substring(conversation, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(parts, "")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: each row answers the one before it.

    Rows follow each other by turn; ties, among them repeated rows, by role and
    text, and all of them stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return rows.select(F.col("conv_id").alias("tree"), "node", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what the output reads back as.

    ``turns_sha256`` digests role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` measure the text a model is trained on.
    """
    done = stored(formatted(branches(threads(conversations))), "conversations")
    turns = done.withColumn("turns", read_back(F.col("conversation"))).withColumn("trained", trained_text(F.col("conversation"), F.col("loss")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )
