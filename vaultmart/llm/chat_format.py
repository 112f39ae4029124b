"""Chat training texts from trees of replies: choose the best branches and format each as one conversation.

Everything here is DataFrame expressions.  A turn is written as
``<|turn|>role<|text|>text<|end|>``.  Control strings begin with ``<|``; inside
roles and texts that becomes ``<!|`` (and ``<!|`` becomes ``<!!|``, and so on),
which can be undone exactly, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.session import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Turns are numbered in order of ``turn``, ties by role and text, so repeated
    or missing turn numbers do no harm.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), place.alias("message"), "role", "text").select(
        "tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, depth, message) of the messages on the ``branches`` best root-to-leaf paths of every tree.

    messages: (tree, message, parent, score); message is unique in its tree.  A
    branch is ranked by the sum of its scores (NULL counts 0), ties by the
    smaller leaf.  A message whose parent does not exist is a root; messages
    that answer each other in a circle have no root and are left out.

    Self-joins double the distance that each message sees towards its root, so
    a thread of n replies takes about log2(n) joins, and a message takes part
    only until its root is found.  Only chosen branches are then spelled out,
    by the same jumps backwards.
    """
    nodes = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    exists = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    jumps = [stored(
        nodes.join(exists, ["tree", "parent"], "left")
        .select("tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("depth")),
        "jumps",
    )]
    total = jumps[0].count()
    settled = jumps[0].where("up is null")  # messages whose path to the root is known in full
    while True:
        open_paths = jumps[-1].where("up is not null")
        if open_paths.isEmpty() or 2 ** (len(jumps) - 1) > total:
            break
        above = open_paths.unionByName(settled).select(
            "tree", F.col("message").alias("up"), F.col("up").alias("up2"), F.col("score").alias("score2"), F.col("depth").alias("depth2"))
        longer = open_paths.join(above, ["tree", "up"]).select(
            "tree", "message", F.col("up2").alias("up"), (F.col("score") + F.col("score2")).alias("score"), (F.col("depth") + F.col("depth2")).alias("depth"),
        )
        jumps.append(stored(longer, "jumps"))
        settled = settled.unionByName(jumps[-1].where("up is null"))
    parents = jumps[0].where("up is not null").select("tree", F.col("up").alias("message")).distinct()
    leaves = settled.join(parents, ["tree", "message"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "message"))
    paths = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).select("tree", F.col("message").alias("leaf"), "message", "depth")
    for k in range(len(jumps) - 2, -1, -1):
        # one join adds the message 2**k above each one found; reading ``paths`` once a step keeps the plan as long as the steps
        step = jumps[k].where("up is not null").select("tree", "message", "up")
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message"), (F.col("depth") - 2**k).alias("depth")))
        paths = paths.join(step, ["tree", "message"], "left").select(
            "tree", "leaf", F.inline(F.array_compact(F.array(F.struct("message", "depth"), above))))
    return paths


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row (tree, leaf, text, loss) per chosen branch of the reply trees.

    ``text`` is the formatted conversation and ``loss`` the spans (start, length),
    in characters from 0, that a model is trained on: the texts of the
    assistant's turns.  NULL roles and texts are empty; messages without a tree
    (NULL) belong to no conversation and are left out.  See ``best_branches``.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    turns = best_branches(messages, branches).join(messages.select("tree", "message", "role", "text"), ["tree", "message"]).select(
        "tree", "leaf", "depth", F.concat(head, text, F.lit(END)).alias("turn"), F.char_length(head).alias("head"),
        F.char_length(text).alias("body"), (F.coalesce("role", F.lit("")) == "assistant").alias("learned"),
    )
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0))
    placed = turns.select("tree", "leaf", "depth", "turn", F.when(F.col("learned"), F.struct((start + F.col("head")).alias("start"), F.col("body").cast("long").alias("length"))).alias("span"))
    rows = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "turn", "span"))).alias("turns"))
    return rows.select(
        "tree", "leaf", F.array_join(F.col("turns.turn"), "").alias("text"), F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss")
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before escaping."""
    parts = F.filter(F.split(text, r"<\|end\|>", -1), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(part, TEXT, -1)).alias("text"),
    ))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss spans of a formatted conversation, joined, as they were before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations (conv_id, turn, role, text) and report what can be read back from the result.

    conv_id, n_turns, turns_sha256 (over role, line break, text, line break of
    every turn), loss_chars and loss_sha256 (over all text under the loss
    spans) and formatted_chars.
    """
    made = format_branches(conversation_messages(turns))
    found = made.select(F.col("tree").alias("conv_id"), "text", read_turns(F.col("text")).alias("turns"), read_loss(F.col("text"), F.col("loss")).alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.char_length("text").cast("long").alias("formatted_chars"),
    )
