"""Chat transcripts as training text, with Spark expressions only.

The turns of a conversation are collected as structs and sorted. Neighbouring turns of one
role are merged by an array aggregation into one block::

    ### user: first message<next>second message</turn>
    ### assistant: answer</turn>

Control strings inside a role or a message are escaped by pairs that begin with a backslash,
so a message cannot end its turn or open another, and reading the text back gives the turns
exactly. ``loss_mask`` holds the places (first character from 0, length) of what the assistant
says; all else is context.

Null roles and texts are read as empty. Turns with equal numbers are ordered by role and text,
those without a number come first. Repeated rows count as turns. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, COLON, NEXT, CLOSE = "### ", ": ", "<next>", "</turn>"
# In order: the backslash first. Every backslash of an escaped text starts one of these pairs.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (NEXT, "\\n"), (CLOSE, "\\t"), (COLON, "\\c"))
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def blocks(turns: Column) -> Column:
    """Merges neighbouring (``turn``, ``role``, ``text``) of one role: (``role``, ``texts``)."""
    empty = F.expr("CAST(array() AS array<struct<role: string, texts: array<string>>>)")

    def add(done: Column, turn: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(new)))

    return F.aggregate(turns, empty, add)


def segments(merged: Column) -> Column:
    """The transcript as pieces of (``text``, ``learned``)."""
    def piece(text: Column, learned: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(False) if learned is None else learned).alias("learned"))

    def block(b: Column) -> Column:
        said = F.flatten(F.transform(b["texts"], lambda t, i: F.array(
            piece(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit(""))), piece(escape(t), b["role"] == LEARNED))))
        return F.concat(F.array(piece(F.concat(F.lit(OPEN), escape(b["role"]), F.lit(COLON)))), said,
                        F.array(piece(F.lit(CLOSE + "\n"))))

    return F.flatten(F.transform(merged, block))


def mask(pieces: Column) -> Column:
    """(``start``, ``length``) of the learned pieces, from the running length."""
    begin = F.expr("named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>))")

    def add(state: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = F.array(F.struct(state["at"].alias("start"), length.alias("length")))
        return F.struct((state["at"] + length).alias("at"),
                        F.when(piece["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, begin, add, lambda state: state["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``formatted``, ``loss_mask``) from rows of ``conv_id``, ``turn``, ``role``
    and ``text``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", segments(blocks(F.col("turns"))).alias("pieces"))
            .select("conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"),
                    mask(F.col("pieces")).alias("loss_mask")))


def read_turns(formatted: Column) -> Column:
    """The (``role``, ``text``) of each turn, as they were before merging."""
    def turns(block: Column) -> Column:
        head = F.substring_index(block, COLON, 1)
        said = F.substr(block, F.length(head) + F.lit(len(COLON) + 1))
        return F.transform(F.split(said, NEXT, -1), lambda text: F.struct(
            unescape(F.substr(head, F.lit(len(OPEN) + 1))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(formatted, CLOSE + "\n", -1), lambda b: b != ""), turns))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """The messages under the loss mask."""
    return F.transform(loss_mask, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])))
