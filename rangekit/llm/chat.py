"""Training examples from conversations: one for every assistant turn, with all earlier turns as context.

A conversation is written as `<|role|>text<|end|>` for each turn. Every assistant turn becomes an example
of its own: the conversation up to the end of that turn, with only the reply under the loss mask. A
conversation that does not end with an assistant turn also gets a closing example without a loss, so that no
turn is lost.

Strings in a text that chat templates use as control strings get a backslash after their first character,
or one more if they have some already; `unescaped` takes it away again. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What may follow `<` or `[` in a control string of the common chat templates: `<|...|>`, `<s>`, `</s>`,
#: `<<SYS>>`, `<</SYS>>`, `[INST]`, `[/INST]`.
_AFTER_ANGLE, _AFTER_BRACKET = r"(?:\||/?s>|</?SYS>>)", r"/?INST\]"
_ESCAPE = rf"<(?=\\*{_AFTER_ANGLE})|\[(?=\\*{_AFTER_BRACKET})"
_UNESCAPE = rf"(<)\\(?=\\*{_AFTER_ANGLE})|(\[)\\(?=\\*{_AFTER_BRACKET})"
TURN_END = "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Examples (conv_id, example, text, loss_start, loss_length) from turns (conv_id, turn, role, text).

    `example` counts from 0 in a conversation; the loss mask covers `loss_length` code points of `text` from
    `loss_start` (from 0). A null role or text counts as empty; turns without a number come first; turns with
    the same number are ordered by role and text, and repeated rows are repeated turns. Other columns are
    ignored. The rows of one conversation meet in one task, since each example holds the text of them all.
    """
    opening = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .select("*", opening.alias("opening"), escaped(F.col("text")).alias("body"))
        .select("conv_id", "role", F.concat("opening", "body", F.lit(TURN_END)).alias("piece"),
                F.length("opening").alias("before"), F.length("body").alias("loss_length"),
                F.row_number().over(in_order).alias("position"))
        .withColumn("end", F.sum(F.length("piece").cast("long")).over(
            Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)))
    )
    trained = F.col("role") == "assistant"
    start = F.col("end") - F.length("piece") + F.col("before")
    whole = pieces.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "piece"))), lambda x: x.piece), "").alias("whole"),
        F.array_sort(F.collect_list(F.when(trained, F.struct("end", start.alias("loss_start"), F.col("loss_length").cast("long").alias("loss_length"))))).alias("replies"),
        F.max("end").alias("length"))
    closing = F.struct(F.col("length").alias("end"), F.lit(None).cast("long").alias("loss_start"), F.lit(0).cast("long").alias("loss_length"))
    ends_trained = F.coalesce(F.try_element_at("replies", F.lit(-1)).end == F.col("length"), F.lit(False))
    return (
        whole.select("conv_id", "whole", F.posexplode(F.when(ends_trained, F.col("replies")).otherwise(F.concat("replies", F.array(closing)))).alias("example", "reply"))
        .select("conv_id", "example", F.expr("substring(whole, 1, int(reply.end))").alias("text"), "reply.loss_start", "reply.loss_length")
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained replies, parsed from the examples' text.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (of the text under the loss masks, in order), formatted_chars (code points of all examples).
    """
    reply = unescaped(F.expr("substring(text, int(loss_start) + 1, int(loss_length))"))
    gathered = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", reply.alias("reply"))))), lambda x: x.reply), "").alias("loss"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    turns = F.split("whole", r"<\|end\|>", -1)
    role_end = lambda turn: F.instr(turn, "|>")
    read = F.transform(
        F.slice("turns", F.lit(1), F.size("turns") - 1),
        lambda turn: F.concat(F.url_decode(F.substring(turn, F.lit(3), role_end(turn) - 3)), F.lit("\n"),
                              unescaped(F.substring(turn, role_end(turn) + 2, F.length(turn))), F.lit("\n")))
    return gathered.withColumn("turns", turns).select(
        "conv_id", (F.size("turns") - 1).cast("long").alias("n_turns"), F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
