"""Formatting pairs of conversations for preference training, with built-in functions only."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from dockpulse.llm.corpus import string_or_empty

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening + role + separator + text + closing + gap``; the default is ChatML.

    Attributes:
        trained_role: Whose text, together with its closing marker, the masks select.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"

    def render(self, role: Column, text: Column) -> Column:
        """One turn as text."""
        parts = (self.opening, role, self.separator, text, self.closing + self.gap)
        return concat(*map(lit, parts))

    def has_marker(self, text: Column) -> Column:
        """Whether a text would seem to open or close a turn. An empty marker is no marker."""
        found = [
            text.contains(marker) for marker in (self.opening, self.closing) if marker
        ]
        return reduce(or_, found, lit(False))


def format_pairs(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the turns that both conversations begin with once, and what follows for each.

    Turns are equal if role and text are; their numbers only give the order. ``prompt + chosen`` is
    exactly the rendered chosen conversation, and likewise for the rejected one.

    A null text is empty and a null role is ``unknown``. Turns without a number come last, ties are
    ordered by role and text, and repeated rows count once. Rows without a ``conv_id`` belong to no
    conversation and are left out.
    Texts of any length are read whole, other columns are ignored, and no rows give no rows.

    Args:
        chosen, rejected: Turns with ``conv_id``, ``turn``, ``role`` and ``text``. The conversations
            with the same id form a pair.

    Returns:
        One row per ``conv_id``: ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``, and in
        ``chosen_mask`` and ``rejected_mask`` the spans that the loss covers, in code points of the
        completion with exclusive ends. ``status`` is ``ok`` or says why the pair is unfit:
        ``unpaired``, ``identical``, ``no_answer`` if a completion has nothing to train on, or
        ``holds_markers`` if a role or text contains the template's own markers.
    """
    turns = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
    in_order = Window.partitionBy("conv_id", "side").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    end = F.sum(length(template.render(col("role"), col("text")))).over(in_order)
    turn = struct("end", "role", "text")
    lists = [
        sort_array(collect_list(when(col("side") == side, turn))).alias(f"{side}_turns")
        for side in SIDES
    ]
    whole = {side: col(f"{side}_turns") for side in SIDES}
    marked = template.has_marker(col("role")) | template.has_marker(col("text"))
    pairs = (
        turns.repartition("conv_id")
        .distinct()
        .withColumn("end", end)
        .groupBy("conv_id")
        .agg(*lists, bool_or(marked).alias("marked"))
        .withColumn("shared", _common_prefix_length(*whole.values()))
    )

    def rendered(some_turns: Column) -> Column:
        return array_join(
            transform(some_turns, lambda t: template.render(t.role, t.text)), ""
        )

    shared = col("shared")
    own = {side: F.slice(whole[side], shared + 1, size(whole[side])) for side in SIDES}
    prompt_length = coalesce(get(whole["chosen"], shared - 1).end, lit(0))
    masks = {side: _mask(own[side], prompt_length, template) for side in SIDES}
    status = (
        when(least(*map(size, whole.values())) == 0, "unpaired")
        .when(greatest(*map(size, whole.values())) == shared, "identical")
        .when(least(*map(size, masks.values())) == 0, "no_answer")
        .when(col("marked"), "holds_markers")
        .otherwise("ok")
    )
    return pairs.select(
        "conv_id",
        shared.alias("n_prompt_turns"),
        rendered(F.slice(whole["chosen"], 1, shared)).alias("prompt"),
        *[rendered(own[side]).alias(side) for side in SIDES],
        *[masks[side].alias(f"{side}_mask") for side in SIDES],
        status.alias("status"),
    )


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.filter(isnotnull("conv_id")).select(
        "conv_id",
        lit(side).alias("side"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        string_or_empty("text").alias("text"),
    )


def _common_prefix_length(one: Column, other: Column) -> Column:
    same = zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(same, False), False) - 1).cast("int")


def _mask(turns: Column, prompt_length: Column, template: ChatTemplate) -> Column:
    def span(turn: Column) -> Column:
        end = turn.end - prompt_length - len(template.gap)
        start = end - len(template.closing) - length(turn.text)
        return struct(start.alias("start"), end.alias("end"))

    return transform(
        F.filter(turns, lambda turn: turn.role == template.trained_role), span
    )
