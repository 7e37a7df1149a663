"""Chat formatting: a finite-state machine over roles, driven by a declarative template.

The state is the role of the previous turn. Each turn is a transition that is validated against
the template and emits the turn's text segments with their loss flags. Only built-in Spark
expressions are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.functions.values import any_of, column
from fillgate.llm.frames import AliasedTable, columns_by_name
from fillgate.operators.ordered import (
    running_sum,
    running_last,
    with_running_aggregates,
)
from fillgate.operators.segments import Segments

START = None
ESCAPE = "\\"

# Per-turn overhead in bytes, added to the role and text lengths when sizing parts.
TURN_OVERHEAD = 128
PART_BYTES = 1 << 20


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed preceding roles (or `START`) and loss flags."""

    opening: str
    closing: str
    follows: tuple[str | None, ...] = ()
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions, the roles that may end a conversation, and markers for unknown roles.

    A turn with an unknown role is always an invalid transition. It is rendered with its role name,
    terminated by `name_end`. Every marker is a control string; occurrences in the text are escaped
    by inserting a backslash after the first character.
    """

    roles: Mapping[str, Role]
    final_roles: tuple[str, ...]
    other: Role = Role("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self) -> None:
        markers = self.markers
        first_chars = {marker[:1] for marker in markers}
        for marker in markers:
            if len(marker) < 2 or ESCAPE in marker or first_chars & set(marker[1:]):
                raise ValueError(
                    f"The marker {marker!r} could overlap a text or another marker."
                )
        openings = [role.opening for role in self.all_roles]
        if any(
            sum(marker.startswith(opening) for marker in markers) > 1
            for opening in openings
        ):
            raise ValueError("No other marker may begin like a role's opening.")

    @property
    def all_roles(self) -> list[Role]:
        """The named roles plus the fallback for unknown roles."""
        return [*self.roles.values(), self.other]

    @property
    def markers(self) -> list[str]:
        """All control strings used by the template."""
        pairs = ((role.opening, role.closing) for role in self.all_roles)
        return [self.name_end, *(marker for pair in pairs for marker in pair)]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", follows=(START,)),
        "user": Role("[INST]", "[/INST]", follows=(START, "system", "assistant")),
        "assistant": Role("<s>", "</s>", follows=("user",), loss=True),
    },
    final_roles=("assistant",),
)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    part_bytes: int = PART_BYTES,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Add `position`, `part`, `in_order`, `can_end` and `segments` columns to each turn.

    A segment is a struct of `text` and a `loss` flag. Conversations of any length are distributed
    across tasks, with state carried between them. Turns are grouped into parts of at most
    `part_bytes`, excluding each part's last turn. Part numbers increase from 0 but may have gaps.

    Every row is formatted as a turn, including duplicates and out-of-order turns. Null turn numbers
    sort last, and ties are broken by role and then by the MD5 digest of the text. A null role or
    text is treated as empty. Rows with a null conversation id form one conversation. Other columns
    pass through unless an output column has the same name.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive.")
    table = AliasedTable(turns_df, conversation_col, turn_col, role_col, text_col)
    role, text = (F.coalesce(table[name], F.lit("")) for name in (role_col, text_col))
    sort_key = F.struct(
        table[turn_col].isNull().alias("last"),
        table[turn_col].alias("turn"),
        role.alias("role"),
        F.md5(text).alias("digest"),
    )
    df = table.rows.withColumn("place", sort_key)
    segment_plan = Segments.plan(df, [table.alias(conversation_col)], "place")
    running_aggs = {
        "state": running_last(role),
        "turns_before": running_sum(F.lit(1)),
        "bytes_before": running_sum(estimate_turn_bytes(role, text)),
    }
    df = with_running_aggregates(df, segment_plan, running_aggs, include_current=False)

    transitions = [
        F.col("state").eqNullSafe(state) & (role == name)
        for name, role_spec in template.roles.items()
        for state in role_spec.follows
    ]
    df = df.withColumn("escaped", escape(text, template)).withColumns(
        {
            "position": F.coalesce("turns_before", F.lit(0)),
            "part": F.floor(F.coalesce("bytes_before", F.lit(0)) / part_bytes),
            "in_order": any_of(transitions),
            "can_end": role.isin(*template.final_roles),
            "segments": _build_segments(role, F.col("escaped"), template),
        }
    )
    return table.restore(
        df, columns_by_name("position", "part", "in_order", "can_end", "segments")
    )


def estimate_turn_bytes(role: Column, text: Column) -> Column:
    """Estimate a turn's size in bytes for splitting conversations into parts."""
    return (
        F.zeroifnull(F.octet_length(role))
        + F.zeroifnull(F.octet_length(text))
        + TURN_OVERHEAD
    )


def render_conversations(
    formatted_df: DataFrame, conversation_col: str = "conv_id"
) -> DataFrame:
    """Aggregate formatted turns into one row per conversation and `part`.

    Each row has the `text`, its `segments`, the position of the first out-of-order turn
    (`first_fault`, null if `valid`), and a `finished` flag for valid parts ending on a final role.
    A typical conversation has a single part. For longer ones, concatenating the parts gives the
    full text, so no task has to hold it all in memory.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "can_end", "segments"))
    )
    grouped_df = formatted_df.groupBy(
        column(conversation_col).alias("conversation"), "part"
    ).agg(
        sorted_turns.alias("turns"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_fault"),
    )
    segments = F.flatten("turns.segments")
    is_valid = F.col("first_fault").isNull()
    return grouped_df.select(
        F.col("conversation").alias(conversation_col),
        "part",
        F.concat_ws("", segments["text"]).alias("text"),
        segments.alias("segments"),
        "first_fault",
        is_valid.alias("valid"),
        (is_valid & F.element_at("turns", -1)["can_end"]).alias("finished"),
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Escape text by doubling backslashes and inserting one after each marker's first character."""
    patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in template.markers
    )
    return F.regexp_replace(text, "|".join([re.escape(ESCAPE), *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Invert `escape` to recover the original text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse rendered text into an array of (`role`, `text`) structs, one per turn."""
    opening_pattern = "|".join(re.escape(role.opening) for role in template.all_roles)

    def strip_markers(turn: Column, role: Role) -> Column:
        length = F.length(turn) - len(role.opening) - len(role.closing)
        return F.substring(turn, len(role.opening) + 1, length)

    def build_turn_struct(role_name: Column, escaped_text: Column) -> Column:
        return F.struct(role_name.alias("role"), unescape(escaped_text).alias("text"))

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            strip_markers(turn, template.other), re.escape(template.name_end)
        )
        parsed = build_turn_struct(unescape(F.get(parts, 0)), F.get(parts, 1))
        for name, role in template.roles.items():
            known_role_turn = build_turn_struct(F.lit(name), strip_markers(turn, role))
            parsed = F.when(turn.startswith(role.opening), known_role_turn).otherwise(
                parsed
            )
        return parsed

    return F.transform(F.split(text, f"(?={opening_pattern})"), parse_turn)


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the segments with `loss` set, without a separator, and unescape the result."""
    return unescape(
        F.concat_ws("", F.filter(segments, lambda segment: segment["loss"])["text"])
    )


def _build_segments(
    role_name: Column, escaped_text: Column, template: ChatTemplate
) -> Column:
    def build_role_segments(role: Role, opening: Column) -> Column:
        parts = (
            (opening, False),
            (escaped_text, role.loss),
            (F.lit(role.closing), role.closing_loss),
        )
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in parts
            )
        )

    fallback_header = (
        F.lit(template.other.opening),
        escape(role_name, template),
        F.lit(template.name_end),
    )
    segments = build_role_segments(template.other, F.concat(*fallback_header))
    for name, role in template.roles.items():
        segments = F.when(
            role_name == name, build_role_segments(role, F.lit(role.opening))
        ).otherwise(segments)
    return segments
