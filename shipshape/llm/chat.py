"""Chat formatting: conversations to training text with a loss mask.

A template declares how a turn is marked, which roles are trained on and, as a
finite-state machine, which role may follow which. Everything is a column
expression; the only shuffle brings the turns of a conversation together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTED = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, roles under the loss mask and the turn-order machine.

    ``opening`` starts every control string and occurs in none of them again, so
    a text without it cannot hold a control string.
    """

    opening: str = "<|"
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    accepting: tuple[str, ...] = ("assistant",)
    # (state, role read, next state)
    transitions: tuple[tuple[str, str, str], ...] = (
        ("start", "system", "system"),
        ("start", "user", "user"),
        ("system", "user", "user"),
        ("user", "assistant", "assistant"),
        ("assistant", "user", "user"),
    )

    def __post_init__(self) -> None:
        for mark in (self.turn_start, self.turn_end):
            if len(self.opening) < 2 or mark.rfind(self.opening) != 0:
                raise ValueError(f"{mark!r} must hold {self.opening!r} once, at its start")


CHATML = ChatTemplate()


def escape(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Put one more ``^`` inside everything that reads like a control opening.

    ``<|`` becomes ``<^|`` and ``<^|`` becomes ``<^^|``, so every text has an
    escaped form without openings and :func:`unescape` finds the way back.
    """
    first, rest = re.escape(template.opening[0]), re.escape(template.opening[1:])
    return F.regexp_replace(text, f"({first})(\\^*{rest})", "$1^$2")


def unescape(text: Column, template: ChatTemplate = CHATML) -> Column:
    first, rest = re.escape(template.opening[0]), re.escape(template.opening[1:])
    return F.regexp_replace(text, f"({first})\\^(\\^*{rest})", "$1$2")


def _write_role(role: Column, template: ChatTemplate) -> Column:
    """A role fills the rest of its line, so line breaks in it are encoded."""
    one_line = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return escape(one_line, template)


def _read_role(role: Column, template: ChatTemplate) -> Column:
    one_line = unescape(role, template)
    return F.replace(F.replace(one_line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(rows: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format every conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, valid (the machine accepts the roles), segments
    (array of text and loss, in order) and formatted (the segments joined).
    Turns are ordered by turn, then role and text, nulls first; repeated rows are
    repeated turns; a null text or role is empty; a null conv_id is a conversation
    of its own. Conversations in a wrong order are formatted too: filter on
    ``valid`` to leave them out. No rows give no conversations.
    """
    turns = rows.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    machine = F.create_map(*[F.lit(x) for state, role, then in template.transitions
                             for x in (f"{state}\n{role}", then)])
    last_state = F.aggregate(
        "turns", F.lit(template.start),
        lambda state, said: F.coalesce(
            F.try_element_at(machine, F.concat(state, F.lit("\n"), said["role"])), F.lit(REJECTED)))

    def segments(said: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.turn_start), _write_role(said["role"], template), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(said["text"], template), said["role"].isin(*template.loss_roles)),
            segment(F.lit(template.turn_end + "\n"), F.lit(False)))

    return (chats
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    last_state.isin(*template.accepting).alias("valid"),
                    F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (array of role and text) that a formatted conversation holds."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        marks = len(template.turn_end) + 2
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - marks)
        return F.struct(_read_role(role, template).alias("role"),
                        unescape(text, template).alias("text"))

    pieces = F.split(formatted, re.escape(template.turn_start))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def loss_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"], template)), "")


def chat_digests(rows: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations and fingerprint what is read back from the result.

    Per conversation: number of turns, digest of all roles and texts, length and
    digest of the text trained on, length of the formatted text, and whether the
    order of roles is valid. Two runs, or two templates, that keep the same
    content give the same digests.
    """
    chats = format_chats(rows, template)
    said = F.transform(read_turns(F.col("formatted"), template),
                       lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats
            .withColumn("said", said)
            .withColumn("trained", loss_text(F.col("segments"), template))
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
