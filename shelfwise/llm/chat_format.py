"""Chat conversations as training text with a loss mask.

A turn's content is a list of typed parts. Text parts are copied with the characters that
begin control strings escaped, so no text can pose as a mark of this template or of others
(``</s>``, ``[INST]``); unescaping gives the text back exactly. Images, audio and documents
become placeholders in their order, while a list beside the text records which file each
placeholder stands for and how many tokens it will take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: Characters with a meaning in the template, and what stands for them in texts.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))
PARTS = "array<struct<kind: string, text: string, ref: string, amount: double>>"
#: Tokens for each unit of ``amount``: an image's tiles, seconds of audio, a document's pages.
TOKENS_PER_UNIT = {"image": 170.0, "audio": 25.0, "document": 600.0}


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """Content that consists of one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("amount"))).cast(PARTS)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    * ``segments``: pieces of text in order, each with ``loss``, true where an assistant's
      content is to be learned; joined, they are the formatted conversation;
    * ``attachments``: kind, ref and ``n_tokens`` of each placeholder in order. Kinds without
      a known rate take one token.

    Turns are ordered by ``turn``, nulls first, and equal numbers by role and content. Null
    texts, roles and part lists are empty; repeated rows stay repeated turns. Other columns
    are left out.
    """
    kind = lambda p: F.coalesce(p.kind, F.lit("text"))
    visit = lambda p: F.when(kind(p) == "text", F.coalesce(escape(p.text), F.lit(""))).otherwise(
        F.concat(F.lit("<|"), escape(kind(p)), F.lit("|>")))
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    attached = lambda p: F.struct(p.kind.alias("kind"), p.ref.alias("ref"), F.coalesce(
        F.ceil(F.coalesce(p.amount, F.lit(1.0)) * F.try_element_at(rate, p.kind)), F.lit(1)).cast("long").alias("n_tokens"))
    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.coalesce(F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit(""))
    flat = turns.select(
        "conv_id", F.struct(
            "turn", role.alias("role"), F.array_join(F.transform(parts, visit), "").alias("content"),
            F.transform(F.filter(parts, lambda p: kind(p) != "text"), attached).alias("attached")).alias("t"))
    grouped = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("t", lambda t: F.array(
            piece(F.concat(F.lit(TURN), t.role, F.lit("\n")), F.lit(False)),
            piece(t.content, t.role == "assistant"),
            piece(F.lit(END), F.lit(False))))).alias("segments"),
        F.flatten(F.transform("t", lambda t: t.attached)).alias("attachments"))


def formatted(segments: Column) -> Column:
    """The whole conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column) -> Column:
    """Role and unescaped content of each turn, parsed from a formatted conversation."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")

    def parse(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.replace(F.replace(head, F.lit(TURN), F.lit("")), F.lit("&#10;"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(turn, F.length(head) + 2)).alias("text"))

    return F.transform(turns, parse)


def learned_text(segments: Column) -> Column:
    """All content under the loss mask, unescaped, in order with nothing between."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: s.text), ""))
