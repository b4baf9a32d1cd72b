r"""Chat formatting: a declarative template, a state machine over roles and per-segment loss flags.

Every control string of a template begins with `<|`.  Inside roles and texts
`\` is written `\\` and `<|` is written `<\|`, so a control string can't
occur in what people said and reading back restores it exactly.  All steps
are Spark SQL expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings around a turn, roles whose texts bear loss, and which role may follow which ('' is the start)."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _in_order(turns: Column, template: Template) -> Column:
    """Run the roles through the template's transitions; a role out of place ends in a state that nothing leaves."""
    moves = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    step = lambda state, t: F.when(F.array_contains(moves, F.concat(state, F.lit(">"), t.role)), t.role).otherwise("!")
    return F.aggregate(turns, F.lit(""), step) != "!"


def format_conversations(turns: DataFrame, template: Template = Template(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, in_order, segments (text, loss) and formatted, their concatenation.

    Turns stand in the order of their number; equal numbers are ordered by
    role, then text, and repeated rows stay.  A NULL role or text is empty.
    `in_order` tells whether the roles follow the template's transitions;
    conversations that don't are formatted all the same.  Only the texts of
    trained roles bear loss.  Other columns are ignored; an empty table gives
    an empty result.
    """
    spoken = turns.select(F.col(id_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).alias("said"))
    gathered = spoken.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.turn), escape(t.role), F.lit(template.text)), F.lit(False)),
        part(escape(t.text), t.role.isin(*template.trained)),
        part(F.lit(template.end), F.lit(False)))))
    return (gathered.select("conv_id", _in_order(F.col("turns"), template).alias("in_order"), segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.slice(F.split(formatted, re.escape(template.turn)), F.lit(2), F.size(F.split(formatted, re.escape(template.turn))))
    body = lambda p: F.substring_index(F.substring_index(p, template.text, -1), template.end, 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, template.text, 1)).alias("role"), unescape(body(p)).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text that bears loss, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
