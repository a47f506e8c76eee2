"""Format conversations for training and parse them back, using only native Spark expressions.

The turns of a conversation are collected as structs and sorted. An array aggregation then folds over them,
merging consecutive turns with the same role into one block and starting a new block when the role changes:

    <s>[SYS]Be brief.[/SYS][INST]Hello[MORE]Anyone there?[/INST][REPLY]Yes.</s>
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.expressions import bind, index_blocks
from tailgauge.llm.tables import text_or_empty

# Opening and closing block markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings for a chat format. Roles not in `roles` are rendered by name: `[ROLE]tool[TEXT]...[/ROLE]`.

    Control strings are enclosed in square or angle brackets, with none inside, so they cannot span a text boundary.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_role: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    after_role_name: str = "[TEXT]"
    between_merged: str = "[MORE]"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.control_strings()
        well_formed = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control) for control in controls
        )
        if not well_formed or len(set(controls)) < len(controls):
            raise ValueError(
                "control strings must differ, and be in brackets with no bracket or backslash inside"
            )

    def control_strings(self) -> list[str]:
        """Return all control strings reserved by the template."""
        markers = [
            marker
            for pair in (*self.roles.values(), self.other_role)
            for marker in pair
        ]
        return [self.begin, self.after_role_name, self.between_merged, *markers]

    def escape(self, text: Column) -> Column:
        r"""Escape control strings with a backslash: `[INST]` becomes `[\INST]`, and `[\INST]` becomes `[\\INST]`."""
        return F.regexp_replace(text, rf"([<\[]){self._before_control_name()}", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, rf"([<\[])\\{self._before_control_name()}", "$1")

    def opener(self, role: Column) -> Column:
        """Return the opening marker for a role's block."""
        fallback = F.concat(
            F.lit(self.other_role[0]), self.escape(role), F.lit(self.after_role_name)
        )
        return F.coalesce(
            *(F.when(role == name, pair[0]) for name, pair in self.roles.items()),
            fallback,
        )

    def closer(self, role: Column) -> Column:
        """Return the closing marker for a role's block."""
        role_cases = (
            F.when(role == name, pair[1]) for name, pair in self.roles.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other_role[1]))

    def _before_control_name(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in self.control_strings())}))"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_sample: int | None = None,
) -> DataFrame:
    """Aggregate rows (conv_id, turn, role, text) into samples (conv_id, part, formatted, loss_spans) in one shuffle.

    `loss_spans` holds the UTF-8 byte range in `formatted` of each turn from a trained role, excluding markers.

    Each sample is a single value and must fit in one row. By default it is a whole conversation, with `part` 0.
    `turns_per_sample` splits conversations into parts by turn number, which also spreads very long ones across tasks.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null conv_id form one conversation. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    part = (
        F.floor(F.col("turn") / turns_per_sample)
        if turns_per_sample
        else F.lit(0).cast("long")
    )
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    return (
        turns.select("conv_id", part.alias("part"), turn.alias("turn"))
        # Map-side aggregation would save nothing, since every text has to be shuffled anyway.
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", "part", F.inline(F.array(_render(F.col("turns"), template))))
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted sample into an array of (role, text) structs, splitting merged turns."""
    closing_pattern = "|".join(
        re.escape(pair[1]) for pair in (*template.roles.values(), template.other_role)
    )

    def parse_role(block: Column) -> Column:
        name = F.substr(
            F.substring_index(block, template.after_role_name, 1),
            F.lit(len(template.other_role[0]) + 1),
        )
        role_cases = (
            F.when(block.startswith(pair[0]), role)
            for role, pair in template.roles.items()
        )
        return F.coalesce(*role_cases, template.unescape(name))

    def parse_block(block: Column, role: Column) -> Column:
        texts = F.split(
            F.substr(block, F.length(template.opener(role)) + 1),
            re.escape(template.between_merged),
        )
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(
        F.split(F.substr(formatted, F.lit(len(template.begin) + 1)), closing_pattern),
        "",
    )
    return F.flatten(
        F.transform(
            blocks,
            lambda block: bind(
                parse_role(block), lambda role: parse_block(block, role)
            ),
        )
    )


def extract_loss_span_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract(data: Column, span: Column) -> Column:
        return template.unescape(
            F.substr(data, span["start"] + 1, span["end"] - span["start"]).cast(
                "string"
            )
        )

    return bind(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract(data, span)),
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(sample: Column, index: Column) -> Column:
        role = turns[index]["role"]
        prev_role = F.get(turns, index - 1)["role"]
        prefix = (
            F.when(index == 0, F.concat(F.lit(template.begin), template.opener(role)))
            .when(role == prev_role, template.between_merged)
            .otherwise(F.concat(template.closer(prev_role), template.opener(role)))
        )

        def append_parts(parts: Column) -> Column:
            start = F.octet_length(parts[0])
            turn_span = F.array(_span_struct(start, start + F.octet_length(parts[1])))
            spans = F.when(role.isin(*template.trained_roles), turn_span).otherwise(
                F.array()
            )
            return _concat_samples(
                sample, _sample_struct(F.concat(parts[0], parts[1]), spans)
            )

        return bind(
            F.array(prefix, template.escape(turns[index]["text"])), append_parts
        )

    def finalize(sample: Column) -> Column:
        return _concat_samples(
            sample,
            _sample_struct(template.closer(F.element_at(turns, -1)["role"]), F.array()),
        )

    empty = _sample_struct(F.lit(""), F.array())
    partial_samples = F.transform(
        index_blocks(F.size(turns)),
        lambda indices: F.aggregate(indices, empty, add_turn),
    )
    return F.aggregate(partial_samples, empty, _concat_samples, finalize)


def _concat_samples(first: Column, second: Column) -> Column:
    offset = F.octet_length(first["formatted"])
    shifted = F.transform(
        second["loss_spans"],
        lambda span: _span_struct(span["start"] + offset, span["end"] + offset),
    )
    return _sample_struct(
        F.concat(first["formatted"], second["formatted"]),
        F.concat(first["loss_spans"], shifted),
    )


def _sample_struct(formatted: Column, loss_spans: Column) -> Column:
    return F.struct(
        formatted.alias("formatted"), loss_spans.cast(SPANS).alias("loss_spans")
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
