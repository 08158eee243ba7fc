"""Conversations as training text, with a mark on what a model learns from.

A template names the control strings around a turn, the roles whose texts are
learned, and the allowed order of roles as a finite-state machine. Each turn gives
three segments: its opening with the role, its text, its end. Only the texts of
learned roles carry a loss.

All control strings begin with ``<|``. Where a text or role has ``<``, any number of
backslashes and ``|``, it gets one more backslash, so no text can end its turn or
open another, and taking one away gives the text back.

Everything is a column expression. A conversation is one training text, so it has to
fit in one row (2 GB).
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
ROLE_ORDER = {
    START: {"system": "system", "user": "user"},
    "system": {"user": "user"},
    "user": {"assistant": "assistant"},
    "assistant": {"user": "user", "tool": "tool"},
    "tool": {"assistant": "assistant"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """``moves``: for each state, the state that each allowed role leads to; ``ends``: states a whole conversation may stop in."""

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    moves: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: ROLE_ORDER)
    ends: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = {self.turn_start, self.role_end, self.turn_end}
        if len(controls) < 3 or not all(c.startswith("<|") and len(c) > 2 for c in controls):
            raise ValueError("control strings must differ and begin with '<|'")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _first_fault(roles: Column, template: ChatTemplate) -> Column:
    """The number (from 1) of the first turn that the machine has no move for; one more
    than there are turns if the conversation stops too early; null if all is in order."""
    moves = [F.lit(x) for state, to in template.moves.items() for role, new in to.items() for x in (f"{state}\0{role}", new)]
    table = F.create_map(*moves) if moves else F.lit(None).cast("map<string,string>")

    def move(at: Column, role: Column) -> Column:
        # without a move the state is null, and so are all after it
        new = F.try_element_at(table, F.concat(at["state"], F.lit("\0"), role))
        return F.struct(new.alias("state"), (at["turns"] + new.isNotNull().cast("int")).alias("turns"))

    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("turns"))
    ended = lambda at: F.when(~F.coalesce(at["state"].isin(*template.ends), F.lit(False)), at["turns"] + 1)
    return F.aggregate(roles, start, move, ended)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, n_turns, first_fault and segments (text, loss).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns run by
    their number, those without one last; equal numbers by role and text. A repeated row
    is a turn of its own. A null role or text is empty; turns with a null conv_id form
    one conversation. ``first_fault`` is the first turn out of order, null if there is none;
    such conversations are formatted like all others, so the caller decides what becomes of them.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), escaped(t["role"]), F.lit(template.role_end)), F.lit(False)),
        segment(escaped(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.turn_end), F.lit(False)),
    ))
    return ordered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        _first_fault(F.col("turns.role"), template).alias("first_fault"), F.flatten(parts).alias("segments"),
    )


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.col(f"{segments}.text"), "")


def learned_text(segments: str = "segments") -> Column:
    """The texts under a loss, as they were before formatting, with nothing between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text holds."""
    pieces = F.split(formatted, re.escape(template.turn_start), -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, template.role_end, 1)
        text = F.substr(piece, F.length(role) + len(template.role_end) + 1)
        text = F.left(text, F.length(text) - len(template.turn_end))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Checksums of all conversations and of what is learned from them, read back from the formatted text.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each
    turn), loss_chars, loss_sha256, formatted_chars and first_fault.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id", "first_fault", formatted_text().alias("formatted"), learned_text().alias("learned")
    )
    read = formatted.select("*", read_turns(F.col("formatted"), template).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "first_fault",
    )
