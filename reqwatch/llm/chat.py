"""Format conversations for supervised fine-tuning, with one example per assistant reply.

Each example contains all turns up to and including its reply, and its loss mask covers only that reply. Any turns
after the last reply produce one extra example without a mask, so the last example is always the full conversation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.llm.text import or_empty
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.operators.running import (
    RANGE_BLOCK_COLUMNS,
    in_even_blocks,
    with_preceding_aggregates,
)
from reqwatch.sources.scratch import materialize

PART_TURNS = 512

_TURN_ORDER = ["has_no_turn", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start + role + role_end + text + turn_end``.

    Delimiters and ``reserved`` tokens in a role or text are escaped with a backslash after their first character.
    Tokens that already look escaped get an extra backslash, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    trained_role: str = "assistant"

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        suffixes = [token[1:] for token in self.controls]
        if (
            not all(suffixes)
            or "\\" in "".join(self.controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and a first character of their own"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters(r"\\++") + r"\\", "$1")

    def opening(self, role: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.opening(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into an array of (role, text) turns."""

        def parse_turn(rendered: Column) -> Column:
            role, text = (
                F.split_part(rendered, F.lit(self.role_end), F.lit(part))
                for part in (1, 2)
            )
            role = F.substr(role, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def _first_characters(self, backslash_pattern: str) -> str:
        return "({})".format(
            "|".join(
                rf"\Q{token[0]}\E(?={backslash_pattern}\Q{token[1:]}\E)"
                for token in self.controls
            )
        )


class LengthSplit(NamedTuple):
    """Rows of single-part conversations (``whole``, partitioned by ``conv_id``) and multi-part ones (``cut``)."""

    whole: DataFrame
    cut: DataFrame


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Expand conversations into training examples.

    Returns ``conv_id``, ``example``, ``is_last``, ``part``, ``text``, ``loss_start`` and ``loss_end``. Mask offsets
    are in code points of ``text``, and ``loss_end`` is exclusive. Each example is one row, unless it exceeds
    ``part_turns`` turns: then it is split into ordered parts, one per row, and only the last has a mask. No row or
    task holds an entire long conversation, although the total size of its examples is quadratic in its length.

    Turns are sorted by ``turn`` (nulls last), then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Extra columns are
    ignored, and empty input returns no rows.
    """
    single_part, multi_part = expand_by_length(turns, template, part_turns)
    return single_part.unionByName(multi_part)


def expand_by_length(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> LengthSplit:
    """Return the ``expand_replies`` rows as a ``LengthSplit``. Grouping ``whole`` by ``conv_id`` needs no shuffle."""
    return LengthSplit(
        *(
            _build_examples(parts, template)
            for parts in _split_conversations(turns, template, part_turns)
        )
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss mask of an ``expand_replies`` row, or null if it has no mask."""
    return template.unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _build_examples(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    parts = parts.select(
        "conv_id",
        "part",
        "replies_before",
        "examples",
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("rendered"),
        F.array_compact(
            F.transform("turns.is_reply", lambda is_reply, i: F.when(is_reply == 1, i))
        ).alias("replies"),
    )
    example_index = F.explode(F.sequence("replies_before", F.col("examples") - 1))
    reply_index = F.get(
        "replies", (F.col("example") - F.col("replies_before")).cast("int")
    )
    context = F.array_join(
        F.slice("rendered", 1, F.coalesce(reply_index, F.size("rendered"))), ""
    )
    expanded = parts.withColumn("example", example_index).withColumns(
        {"context": context, "reply": F.get("rendered", reply_index)}
    )
    header_length = F.length(template.opening(F.lit(template.trained_role)))
    return expanded.select(
        "conv_id",
        "example",
        (F.col("example") == F.col("examples") - 1).alias("is_last"),
        "part",
        F.concat_ws("", "context", "reply").alias("text"),
        F.when(F.col("reply").isNotNull(), F.length("context") + header_length).alias(
            "loss_start"
        ),
        (F.length("context") + F.length("reply") - len(template.turn_end)).alias(
            "loss_end"
        ),
    )


def _split_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> LengthSplit:
    """Split conversations into one row per ``part``, with its ``turns``, ``replies_before`` and total ``examples``."""
    normalised = turns.select(
        "conv_id",
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("has_no_turn"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
        F.col("role").eqNullSafe(template.trained_role).cast("long").alias("is_reply"),
    )
    turn_counts = normalised.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.filter(F.col("count") > part_turns), "long-conversations"
    )
    lookup = broadcast_if_small(long_conversations)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_ORDER, "is_reply"))
    ).alias("turns")

    # One example per reply, plus one if the conversation does not end with a reply.
    num_examples = (
        F.size(F.array_remove("turns.is_reply", 0))
        - F.element_at("turns.is_reply", -1)
        + 1
    )
    zero = F.lit(0).cast("long")
    single_part = (
        normalised.join(lookup, "conversation", "anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    single_part = single_part.withColumns(
        {"part": zero, "replies_before": zero, "examples": num_examples}
    )
    if long_conversations.isEmpty():
        return LengthSplit(single_part, single_part.filter(F.lit(False)))

    blocks = in_even_blocks(
        normalised.join(lookup, "conversation", "semi"), ["conversation", *_TURN_ORDER]
    )
    sums = {"place": "one", "replies_before": "is_reply"}
    indexed = with_preceding_aggregates(
        blocks.withColumn("one", F.lit(1)),
        ["conversation"],
        _TURN_ORDER,
        RANGE_BLOCK_COLUMNS,
        sums=sums,
    )
    parts = indexed.groupBy(
        "conversation", F.floor(F.col("place") / part_turns).alias("part")
    ).agg(
        sorted_turns,
        F.min("replies_before").alias("replies_before"),
        F.max("replies_before").alias("before_last"),
    )
    parts = materialize(parts, "conversation-parts")
    example_counts = parts.groupBy("conversation").agg(
        (F.max("before_last") + 1).alias("examples")
    )
    multi_part = parts.join(broadcast_if_small(example_counts), "conversation")
    return LengthSplit(
        single_part,
        multi_part.withColumn("conv_id", F.col("conversation.conv_id")).select(
            single_part.columns
        ),
    )
