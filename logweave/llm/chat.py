"""Format reply trees as training conversations.

Messages form trees: each names the message it replies to. Iterative self-joins
list the messages on every path from a leaf to its root, doubling the distance in
each round, so a thread of n turns takes about log2(n) rounds. Branches of a
conversation are ranked by the mean score of their messages, and each chosen path
becomes one text with a mask over what the assistant says.

Turns are marked ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings inside
roles and texts are escaped: a backslash goes after their first character, one more
where there are some already, so removing one gives back the exact text.

Defined cases: null roles and texts are empty. Of rows that repeat a message id one
is kept. A reply to a message that doesn't exist starts a tree; replies that form a
circle belong to no tree and are left out. Ties in score go to the longer branch,
then to the smaller leaf id. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What follows the first character of a control string, with any backslashes between them:
# <|...|>, <s>, </s>, [INST] and [/INST].
AFTER_ANGLE = r"(?:\||/?s>)"
AFTER_BRACKET = r"/?INST\]"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(
        text, rf"(<(?=\\*{AFTER_ANGLE})|\[(?=\\*{AFTER_BRACKET}))", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(
        text, rf"(<(?=\\+{AFTER_ANGLE})|\[(?=\\+{AFTER_BRACKET}))\\", "$1")


def as_replies(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each replying to the last.

    Rows of one conversation with the same turn follow in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return (conversations.withColumn("message_id", number)
            .withColumn("reply_to", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
            .select("conv_id", "message_id", "reply_to", "role", "text",
                    F.lit(None).cast("double").alias("score")))


def _on(left: DataFrame, right: DataFrame, node: str, other: str, how: str = "inner") -> DataFrame:
    """Join on conversation (null is one too) and message."""
    same = left["conv_id"].eqNullSafe(right["_conv"]) & (left[node] == right[other])
    return left.join(right, same, how)


def branches(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, message_id, distance) for every message between each leaf and its root."""
    replies = messages.select("conv_id", "message_id", "reply_to")
    parents = replies.select(F.col("conv_id").alias("_conv"), F.col("reply_to").alias("_parent"))
    leaves = _on(replies, parents, "message_id", "_parent", "left_anti")
    paths = stored(leaves.select("conv_id", F.col("message_id").alias("leaf"), "message_id",
                                 F.lit(0).cast("long").alias("distance")), "paths")
    known = replies.select(F.col("conv_id").alias("_conv"), F.col("message_id").alias("_id"))
    up = stored(_on(replies, known, "reply_to", "_id", "left_semi")
                .select("conv_id", "message_id", F.col("reply_to").alias("above")), "above")
    linked = up.select("conv_id", "message_id")
    longest = replies.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < 2 * longest and not up.isEmpty():
        hop = up.select(F.col("conv_id").alias("_conv"), F.col("message_id").alias("_id"),
                        F.col("above").alias("_above"))
        further = _on(paths, hop, "message_id", "_id").select(
            "conv_id", "leaf", F.col("_above").alias("message_id"),
            (F.col("distance") + step).alias("distance"))
        paths = stored(paths.union(further), "paths")
        up = stored(_on(up, hop, "above", "_id").select(
            "conv_id", "message_id", F.col("_above").alias("above")), "above")
        step *= 2
    # Whole paths end at a message without one above it; those into a circle never do.
    tops = linked.select(F.col("conv_id").alias("_conv"), F.col("message_id").alias("_id"))
    whole = _on(paths, tops, "message_id", "_id", "left_anti").select(
        F.col("conv_id").alias("_conv"), F.col("leaf").alias("_leaf"))
    return _on(paths, whole, "leaf", "_leaf", "left_semi")


def format_branches(messages: DataFrame, per_conversation: int = 1) -> DataFrame:
    """The best branches of each conversation as texts.

    ``messages`` has conv_id, message_id, reply_to, role, text and score. Returns conv_id,
    branch (rank from 1), formatted, and loss_spans: start and end (exclusive) in
    ``formatted`` of the assistant's texts.
    """
    messages = (messages.groupBy("conv_id", "message_id")
                .agg(F.min(F.struct("reply_to", "role", "text", "score")).alias("m"))
                .select("conv_id", "message_id", "m.*"))
    content = messages.select(
        F.col("conv_id").alias("_conv"), F.col("message_id").alias("_id"), "role", "text", "score")
    turns = _on(branches(messages), content, "message_id", "_id")
    scores = turns.groupBy("conv_id", "leaf").agg(
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("mean"), F.count("*").alias("length"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(
        F.desc("mean"), F.desc("length"), "leaf"))
    chosen = scores.select(F.col("conv_id").alias("_conv"), F.col("leaf").alias("_leaf"),
                           rank.alias("branch")).filter(F.col("branch") <= per_conversation)

    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(SEPARATOR))
    said = escape(F.coalesce("text", F.lit("")))
    marked = _on(turns.drop("_conv"), chosen, "leaf", "_leaf").select(
        "conv_id", "branch", "distance", (F.col("role") == "assistant").alias("is_loss"),
        F.concat(head, said, F.lit(END)).alias("turn"), F.length(head).alias("head"),
        F.length(said).alias("said"))
    before = Window.partitionBy("conv_id", "branch").orderBy(F.desc("distance"))
    start = F.sum(F.length("turn")).over(before) - F.length("turn") + F.col("head")
    placed = marked.withColumn("span", F.when(
        F.col("is_loss"), F.struct(start.alias("start"), (start + F.col("said")).alias("end"))))
    ordered = F.sort_array(F.collect_list(
        F.struct((-F.col("distance")).alias("position"), "turn", "span")))
    return (placed.groupBy("conv_id", "branch").agg(ordered.alias("turns"))
            .select("conv_id", "branch",
                    F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                    F.array_compact(F.transform("turns", lambda t: t["span"]))
                    .alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs that a formatted conversation holds."""
    turns = F.slice(F.split(formatted, r"<\|im_end\|>"), 1,
                    F.size(F.split(formatted, r"<\|im_end\|>")) - 1)

    def turn(t: Column) -> Column:
        parts = F.split(F.substring(t, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>")
        return F.struct(unescape(F.get(parts, 0)).alias("role"),
                        unescape(F.get(parts, 1)).alias("text"))

    return F.transform(turns, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1,
                    (s["end"] - s["start"]).cast("int")))), "")
