"""Formats conversations as training text with a loss mask, by a declarative template."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED = "failed"


@dataclass(frozen=True)
class ChatTemplate:
    r"""How turns are written, which may follow which, and whose words are learned.

    A turn is written as opening, role, closing, text, end. `steps` is a finite-state
    machine: from each state, the roles that may speak and the state that follows.
    A backslash inside a text shows that the next character isn't part of a mark.
    """

    opening: str = "<|"
    closing: str = "|>"
    end: str = "<|>"
    start: str = "start"
    steps: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: tuple[str, ...] = ("asked", "answered")
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if "\\" in self.opening + self.closing + self.end or not self.end.startswith(self.opening) or len(self.opening) < 2:
            raise ValueError("marks have no backslash, and the end mark begins with the opening of two characters or more")
        if self.opening[0] in self.opening[1:] + self.end[1:]:
            raise ValueError("the first character of a mark stands only there")

    def escape(self, text: Column) -> Column:
        """Text without any opening in it: a backslash goes after each backslash and after each opening's first character."""
        first, rest = re.escape(self.opening[0]), re.escape(self.opening[1:])
        return F.regexp_replace(text, rf"\\|{first}(?={rest})", r"$0\\")

    def escape_role(self, role: Column) -> Column:
        marks = "".join(map(re.escape, sorted(set(self.opening + self.closing + self.end))))
        return F.regexp_replace(role, rf"[\\{marks}]", r"\\$0")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


CHAT = ChatTemplate()


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: conv_id, n_turns, valid, segments and formatted.

    `turns` has conv_id, turn, role and text. The template's machine reads them one
    by one and emits segments (text, loss); formatted is their text end to end. `valid` says whether the roles take a path
    of the template to one of its final states; other conversations are formatted
    just the same. Null texts and roles count as empty. Rows with equal turn
    numbers are ordered by role and text, repeated rows stay, and rows without a
    conv_id make up one conversation. A conversation is one training text, so its
    turns must fit in a row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def follow(state: Column, role: Column) -> Column:
        after = F.lit(FAILED)
        for origin, roles in template.steps.items():
            for name, target in roles.items():
                after = F.when((state == origin) & (role == name), F.lit(target)).otherwise(after)
        return after

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def write(turn: Column) -> Column:
        opened = F.concat(F.lit(template.opening), template.escape_role(turn.role), F.lit(template.closing))
        learned = turn.role.isin(*template.learned)
        return F.array(segment(opened, F.lit(False)), segment(template.escape(turn.text), learned), segment(F.lit(template.end), F.lit(False)))

    def step(machine: Column, turn: Column) -> Column:
        return F.struct(follow(machine.state, turn.role).alias("state"), F.concat(machine.segments, write(turn)).alias("segments"))

    start = F.struct(F.lit(template.start).alias("state"), F.expr("cast(array() as array<struct<text:string,loss:boolean>>)").alias("segments"))
    return grouped.withColumn("machine", F.aggregate("turns", start, step)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.col("machine.state").isin(*template.final).alias("valid"),
        F.col("machine.segments").alias("segments"),
        F.array_join("machine.segments.text", "").alias("formatted"),
    )


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, re.escape(template.end))

    def read(piece: Column) -> Column:
        closing = F.instr(piece, template.closing)
        role = F.substring(piece, F.lit(len(template.opening) + 1), closing - len(template.opening) - 1)
        text = F.substring(piece, closing + len(template.closing), F.length(piece))
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def digest_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Digests of the turns and of the learned text, as read back from formatted conversations.

    turns_sha256 covers role, line break, text and line break of each turn;
    loss_sha256 and loss_chars cover the text under the loss mask; valid is as in
    `format_conversations`.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda x: x.loss), lambda x: template.unescape(x.text)), "")
    read = F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n")))
    formatted = format_conversations(turns, template).withColumn("turns", read_turns(F.col("formatted"), template))
    back = formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(read, "").alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"), "valid"
    )
    return back.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
