"""Digests of formatted conversations, to compare them with their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.chat import as_replies, format_branches, read_loss_text, read_turns


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from each text.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars.
    """
    texts = format_branches(as_replies(conversations)).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
