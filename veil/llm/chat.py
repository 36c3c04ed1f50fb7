"""Formatting conversations for training by a declarative template.

A template names the control strings around a turn, the roles whose text counts for the loss, and which role may
follow which. Each turn becomes three segments: the opening, the text and the closing, each with its loss flag.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START = "start"  # the state before the first turn


@dataclass(frozen=True)
class ChatTemplate:
    """`follows` is the finite-state machine over roles: for each role, the states in which it may speak."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": (START,),
            "user": (START, "system", "assistant"),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """Text in which no control string is left: each `<|` gets a backslash between its signs, and one that already
    has backslashes there gets one more, so `unescape` can tell them apart."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """The segments of every turn: conv_id, turn, role, text, text_hash, valid and segments.

    `segments` is an array of (text, loss). `valid` says whether the role may follow the turn before it; turns out of
    order are formatted too. Turns are ordered by number, then role and text, so repeated numbers have a fixed order;
    repeated rows stay repeated. A NULL role or text counts as empty. Further columns of `turns` are left out.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    rows = rows.repartition("conv_id")  # the window and a later read-back use this one exchange
    previous = F.coalesce(F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text_hash")), F.lit(START))
    allowed = F.lit(False)
    for role, states in template.follows.items():
        allowed = allowed | ((F.col("role") == role) & F.col("previous").isin(*states))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    opening = F.concat(F.lit(template.opening), escape(F.col("role")), F.lit(template.after_role))
    return rows.withColumn("previous", previous).select(
        "conv_id",
        "turn",
        "role",
        "text_hash",
        allowed.alias("valid"),
        F.array(
            segment(opening, F.lit(False)),
            segment(escape(F.col("text")), F.col("role").isin(*template.loss_roles)),
            segment(F.lit(template.closing), F.lit(False)),
        ).alias("segments"),
    )


class _Digest:
    """What the formatted text of one conversation says when it is read back.

    The text arrives in pieces whose borders mean nothing: turns are found by the template's control strings alone. Only
    text that no closing string has ended yet is held.
    """

    def __init__(self, conv_id: int, template: ChatTemplate):
        self.conv_id, self.n_turns, self.valid = conv_id, 0, True
        self.template, self.end, self.waiting = template, template.closing.rstrip(), ""
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss: list[tuple[int, int]], valid: bool) -> None:
        *ended, self.waiting = (self.waiting + formatted).split(self.end)
        for turn in ended:
            role, _, text = turn.partition(self.template.opening)[2].partition(self.template.after_role)
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode("utf-8", "surrogatepass"))
        self.n_turns += len(ended)
        for first, last in loss:
            counted = unescape(formatted[first:last])
            self.loss.update(counted.encode("utf-8", "surrogatepass"))
            self.loss_chars += len(counted)
        self.formatted_chars += len(formatted)
        self.valid &= valid

    def row(self) -> tuple:
        return (
            self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
            self.formatted_chars, self.valid,
        )


def read_back(formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, together: bool = False) -> DataFrame:
    """Parse the formatted text of whole conversations again and digest each one.

    Columns: conv_id, n_turns, turns_sha256 (role, line end, text, line end of each turn), loss_chars, loss_sha256 (all
    text under the loss mask), formatted_chars, valid. A digest needs the turns of a conversation in order, so they are
    sorted within a partition and streamed: however long a conversation is, one turn is held at a time. `together`:
    the turns of a conversation are in one partition already, as `format_turns` leaves them.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        current = None
        for frame in frames:
            done = []
            for conv_id, text, first, last, valid in zip(
                frame["conv_id"], frame["text"], frame["loss_first"], frame["loss_last"], frame["valid"]
            ):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id, template)
                current.add(text, [(first, last)] if first >= 0 else [], valid)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    opening, text, _ = (F.col("segments")[i] for i in range(3))
    rows = formatted.select(
        "conv_id", "turn", "role", "text_hash", "valid",
        F.concat_ws("", F.col("segments.text")).alias("text"),
        F.when(text["loss"], F.length(opening["text"])).otherwise(-1).alias("loss_first"),
        F.when(text["loss"], F.length(opening["text"]) + F.length(text["text"])).otherwise(-1).alias("loss_last"),
    )
    ordered = (rows if together else rows.repartition("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text_hash")
    return ordered.select("conv_id", "text", "loss_first", "loss_last", "valid").mapInPandas(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, valid boolean",
    )


def format_and_read_back(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Format every conversation and return what reading the formatted text back gives, a row per conversation."""
    return read_back(format_turns(turns, template), template, together=True)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of the whole conversations table."""
    return format_turns(spark.read.parquet(f"{folder}/conversations.parquet"))
