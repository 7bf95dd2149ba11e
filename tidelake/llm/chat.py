r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all earlier turns are its context and
only that reply is trained on.  A turn is written as ``<|role|>assistant<|text|>Hello<|end|>``.

Everything that starts with ``<|`` is a control string.  Where a text or role has ``<`` followed by
any number of backslashes and ``|``, one more backslash is put in; reading takes it out again.  So no
text can open or close a turn, and every text is restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, and one more for turns after the last reply.

    Columns: conv_id, target (place of the reply among the conversation's turns, from 1), formatted
    (the turns up to it), loss_start and loss_length (the characters to train on: the reply's text).
    A conversation that does not end with a reply also gives its whole length once, with nothing to
    train on, so that the output holds every turn.

    Turns are ordered by turn, then role, then text, nulls first; repeated rows are repeated turns.
    A null role or text is empty.  A conversation must fit a row, as each of its examples does.  An
    empty table gives no rows; other columns are ignored.
    """
    rows = conversations.select("conv_id", F.struct("turn", "role", "text").alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    assistant = lambda r: F.coalesce(r["role"], F.lit("")) == "assistant"
    turns = F.transform(
        "rows",
        lambda r: F.struct(
            F.concat(F.lit(ROLE), escaped(r["role"]), F.lit(TEXT), escaped(r["text"]), F.lit(END)).alias("formatted"),
            F.length(escaped(r["text"])).alias("length"),
            assistant(r).alias("reply"),
        ),
    )
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["reply"] | (i == F.size("turns")))
    # The place is exploded first: each example's text is built in its own row, one at a time.
    each = whole.select("conv_id", turns.alias("turns")).select("conv_id", "turns", F.explode(places).alias("target"))
    last = F.element_at("turns", F.col("target"))
    each = each.select(
        "conv_id",
        "target",
        F.array_join(F.slice(F.col("turns.formatted"), F.lit(1), F.col("target")), "").alias("formatted"),
        F.when(last["reply"], last["length"]).otherwise(F.lit(0)).alias("loss_length"),
    )
    start = F.length("formatted") - len(END) - F.col("loss_length")
    return each.select("conv_id", "target", "formatted", start.alias("loss_start"), "loss_length")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    halves = F.transform(parts, lambda part: F.split(F.substring(part, len(ROLE) + 1, F.length(part)), r"<\|text\|>"))
    return F.transform(halves, lambda half: F.struct(unescaped(half[0]).alias("role"), unescaped(half[1]).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the formatted examples hold, read back: one row per conversation.

    turns_sha256 covers role, line feed, text and line feed of every turn; loss_chars and loss_sha256
    cover the text under the loss mask, example after example, without escapes.
    """
    under_mask = unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    one = examples.select("conv_id", "target", F.length("formatted").alias("chars"), "formatted", under_mask.alias("loss"))
    by_conversation = one.groupBy("conv_id").agg(
        F.max_by("formatted", "target").alias("longest"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("target", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = by_conversation.withColumn("turns", read_turns(F.col("longest")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
