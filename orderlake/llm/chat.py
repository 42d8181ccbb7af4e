r"""Format conversations as training texts, with the parts that count for the loss.

    <|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Hello<|next|>How are you?<|end|>

Adjacent turns of one role are merged into one; ``<|next|>`` stands between
their texts.  Inside roles and texts a backslash is doubled and ``<|`` becomes
``<\|``, so no text can hold a mark, and :func:`read_chats` gets every text
back.  All of it is DataFrame expressions over one sorted array of turns per
conversation.  A conversation is one training text, so its turns meet in one row
however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, pieces`` from ``turns(conv_id, turn, role, text)``.

    The pieces in order are the formatted text; those with ``loss`` are the
    texts of ``trained_role``, alone and in whole.  A null role or text counts
    as empty.  Turns with one number go by role and text; repeated rows stay.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", empty).alias("role"),
                                            F.coalesce("text", empty).alias("text")).alias("row"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        begin = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        mark = (F.when(i == 0, begin).when(before == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), begin)))
        return F.array(_piece(mark, F.lit(False)), _piece(escape(turn["text"]), turn["role"] == trained_role))

    return chats.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)),
                                            F.array(_piece(F.lit(END), F.lit(False)))).alias("pieces"))


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def formatted_text(pieces: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(pieces["text"], "")


def trained_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_chats(formatted: Column) -> Column:
    """The turns of a training text: ``array<struct<role, text>>``, merged ones apart again."""
    quote = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, quote(END)), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len(TURN) + 1, F.length(block)), quote(TEXT))
        return F.transform(F.split(halves[1], quote(NEXT)),
                           lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Counts and hashes of formatted conversations, taken from the formatted text."""
    read = chats.select("conv_id", formatted_text(F.col("pieces")).alias("formatted"),
                        trained_text(F.col("pieces")).alias("trained"))
    read = read.withColumn("turns", read_chats(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
