"""Conversations as training text, with Spark expressions only.

The turns of a conversation are collected, sorted, merged where neighbours have the same
role, and joined into one text.  Each block of turns reads

    <|im_start|> role <|im_sep|> text [<|im_next|> text ...] <|im_end|>

without the spaces.  Control strings inside roles and texts, of this template and of other
common ones, get a backslash after their first character, which ``read_turns`` takes out
again.  ``segments`` holds the same text in parts, each with its part in the loss: the
assistant's texts have one, marks and other roles have none.

Null roles and texts count as empty.  Turns sort by number (null first), then by role and
text, so ties and repeated rows have a fixed order and all stay.  Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.frames import text_of

OPEN, ROLE_END, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: What follows the < or [ of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL_TAIL = r"(/?s>|/?INST\]|/?SYS>>|\|)"


def escape(text: Column) -> Column:
    """One more backslash behind the first character of every control string, written with any number of them."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2$3")


def format_conversations(rows: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): conv_id, segments, formatted."""
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", text_of("role").alias("role"), text_of("text").alias("text")))).alias("turns"))
    starts = turns.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    blocks = starts.select("conv_id", F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start).alias("turns")))
        .alias("blocks"))

    def part(text: Column, loss: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block_parts(block: Column) -> Column:
        texts = F.transform(block["turns"], lambda turn, k: F.concat(
            F.when(k > 0, F.array(part(F.lit(NEXT)))).otherwise(F.array().cast("array<struct<text:string,loss:boolean>>")),
            F.array(part(escape(turn["text"]), block["role"] == trained_role))))
        return F.concat(F.array(part(F.concat(F.lit(OPEN), escape(block["role"]), F.lit(ROLE_END)))),
                        F.flatten(texts), F.array(part(F.lit(CLOSE))))

    return (blocks.select("conv_id", F.flatten(F.transform("blocks", block_parts)).alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    def literal(mark: str) -> str:
        return mark.replace("|", r"\|")

    def turns(block: Column) -> Column:
        halves = F.split(block, literal(ROLE_END))
        role = unescape(F.substring(halves[0], len(OPEN) + 1, 1 << 30))
        return F.transform(F.split(halves[1], literal(NEXT)),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, literal(CLOSE)), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text that has a part in the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: sizes and SHA-256 digests of turns and loss text."""
    read = format_conversations(rows).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                             trained_text(F.col("segments")).alias("trained"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(whole, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
