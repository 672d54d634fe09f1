"""Conversations as training examples in which only one reply is learnt.

Every assistant turn becomes an example of its own: all turns before it as
context, the reply itself as the only trainable part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat models read as control tokens: ``<|...|>``, ``<s>``, ``</s>`` and ``[INST]`` kinds.
_CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    r"""Put a backslash into every control string, so that none is left: ``</s>`` to ``<\/s>``.

    A string that already has backslashes there gets one more, which makes it reversible.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def training_examples(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One example per reply, with every earlier turn of the conversation before it.

    Returns conv_id, ``example`` (0, 1, ...), ``formatted`` and the trainable
    characters ``loss_start`` (from 0) and ``loss_length``. Turns after the
    last reply, or a conversation without any, form a last example with
    nothing trainable, so no turn is lost. Turns are ordered by ``turn``, then
    role, then text, NULLs first; repeated rows are turns of their own; a NULL
    role or text counts as empty. Each conversation is gathered whole, as its
    examples hold it whole anyway.
    """
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    written = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == reply_role).alias("reply"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    blocks = written.select(
        "conv_id", "turns", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))).alias("blocks"),
        F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1)["reply"]
                 | (i == F.size("turns"))).alias("ends"))
    each = blocks.select("conv_id", "blocks", "turns", F.posexplode("ends").alias("example", "last"))
    last = F.element_at("turns", F.col("last"))
    text = F.array_join(F.slice("blocks", 1, F.col("last")), "")
    each = each.select("conv_id", "example", text.alias("formatted"), last["reply"].alias("reply"),
                       F.length(last["body"]).alias("size"))
    start = F.length("formatted") - len(END) - F.col("size")
    return each.select("conv_id", "example", "formatted", start.alias("loss_start"),
                       F.when(F.col("reply"), F.col("size")).otherwise(0).alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of role and text, unescaped."""
    blocks = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.struct(
        unescape(F.substring_index(F.substring(b, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(b, TEXT, -1)).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digests per conversation of what its examples hold, read back from their text.

    n_turns and turns_sha256 come from the longest example, which holds every
    turn; loss_chars and loss_sha256 from the trainable parts of all examples
    in order; formatted_chars is the length of all examples together.
    """
    learnt = F.when(F.col("loss_length") > 0, unescape(F.expr(
        "substring(formatted, loss_start + 1, loss_length)"))).otherwise("")
    per = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", learnt.alias("text")))).alias("learnt"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    per = per.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                     F.array_join(F.transform("learnt", lambda x: x["text"]), "").alias("learnt"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars")
