"""Format conversations for supervised fine-tuning.

A template defines a state machine over roles and the markers that wrap each role's text. The state machine
validates turn order and emits segments, each flagged for inclusion in the training loss. Text is escaped so
that it cannot be mistaken for a marker, which lets a formatted conversation be parsed back losslessly.

Long conversations are processed in blocks of turns. Each block only needs the final state of the previous one.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice, product
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.errors import InputError
from lapsewatch.functions.numbers import integer_divide
from lapsewatch.llm.cluster import Batches, map_batches
from lapsewatch.llm.spans import let, running, span
from lapsewatch.llm.words import split_batches_by_bytes

TURNS_PER_PART = 256

_ESCAPE_CHAR = "\\"
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, fault string"
)


class Role(NamedTuple):
    """A state in the role state machine: its markers, allowed transitions, and whether its text counts toward the loss."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    loss: bool = False
    may_start: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and role transitions for a chat format.

    `begin` starts a conversation. Undeclared roles use the `other` markers: opening, role/text separator and
    closing. If `learn_closing` is set, the loss mask also covers the closing marker of roles with `loss`.
    """

    begin: str
    roles: Mapping[str, Role]
    other: tuple[str, str, str]
    learn_closing: bool = False

    def __post_init__(self) -> None:
        openings = [
            self.begin,
            self.other[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings)) < len(openings) or any(
            len(marker) < 2 or _ESCAPE_CHAR in marker for marker in self.markers
        ):
            raise InputError(
                "Openings must differ, and a marker needs two characters and no backslash."
            )
        for left, right in product(self.markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise InputError(
                    f"The markers {left!r} and {right!r} overlap, so a text could not be read back."
                )

    @cached_property
    def markers(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(marker for role in self.roles.values() for marker in role[:2]),
            }
        )

    def escape(self, text: Column) -> Column:
        """Double every backslash and insert a backslash after the first character of every marker."""
        marker_pattern = "|".join(rf"\Q{marker}\E" for marker in self.markers)
        return F.regexp_replace(text, rf"(?s)(?=\\|{marker_pattern})(.)", r"$1\\")

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield `(role, text)` for each turn in a formatted conversation, or in one of its parts."""
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        tokens = re.split(
            f"({'|'.join(map(re.escape, self.markers))})",
            formatted.removeprefix(self.begin),
        )
        marker_text_pairs = zip(tokens[1::2], map(self.unescape, tokens[2::2]))
        for opening, text in marker_text_pairs:
            yield (
                (role_by_opening[opening], text)
                if opening in role_by_opening
                else (text, next(marker_text_pairs)[1])
            )
            next(marker_text_pairs)


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]", followed_by=("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",), may_start=True),
        "assistant": Role(
            "[ANSWER]", "</s>", followed_by=("user", "tool"), loss=True, may_end=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the zero-based `position`, `segments` and `fault` for each (`conv_id`, `turn`, `role`, `text`) row.

    Each segment has `text` and `loss` fields. `fault` is null or a validation error: `unknown_role`,
    `bad_start`, `bad_order` or `bad_end`. Invalid turns are still formatted, and validation resumes from their role.

    Null text and role are treated as empty strings. Null turn numbers sort last, and ties are broken by role,
    then text. Duplicate rows are separate turns, and rows with a null `conv_id` form a single conversation.
    """
    role = F.col("role")
    block_number = integer_divide(F.col("turn"), turns_per_part).alias("number")
    turns_with_block = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id"), block_number).alias(
            "block"
        ),
        "turn",
        *(
            F.ifnull(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    block_states = (
        turns_with_block.groupBy("block")
        .agg(
            F.count("*").alias("turns"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "block",
            (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
                "turns_before"
            ),
            F.sum("turns").over(Window.partitionBy("block.conv_id")).alias("n_turns"),
            F.lag("last_role").over(conversation_window).alias("entry_state"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    indexed_turns = turns_with_block.withColumns(
        {
            "step": F.row_number().over(block_window) - 1,
            "state": F.lag(role).over(block_window),
        }
    )
    positioned_turns = indexed_turns.join(block_states, "block").withColumn(
        "position", F.col("turns_before") + F.col("step")
    )
    is_last = F.col("position") == F.col("n_turns") - 1
    return positioned_turns.select(
        "block.conv_id",
        "position",
        "role",
        _build_segments(template, role, F.col("text"), F.col("position") == 0).alias(
            "segments"
        ),
        _validation_error(
            template, F.coalesce("state", "entry_state"), role, is_last
        ).alias("fault"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the formatted `text`, `loss_spans` (in code points) and first `fault` per `conv_id` and `part`.

    A conversation is the concatenation of its parts, each holding up to `turns_per_part` turns. Most only
    have part 0. Nulls, duplicates and invalid turns are handled as in `format_turns`.
    """

    def compute_loss_spans(segments: Column) -> Column:
        end_offsets = running(
            F.transform(segments["text"], lambda text: F.length(text)),
            lambda acc, x: acc + x,
        )
        spans = F.zip_with(
            segments["text"],
            end_offsets,
            lambda text, end: span(end - F.length(text), end),
        )
        return F.filter(spans, lambda _, i: segments[i]["loss"])

    part = integer_divide(F.col("position"), turns_per_part).alias("part")
    parts = (
        format_turns(turns, template, turns_per_part)
        .groupBy("conv_id", part)
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("position", "segments")))[
                    "segments"
                ]
            ).alias("segments"),
            F.min_by(
                "fault", F.when(F.col("fault").isNotNull(), F.col("position"))
            ).alias("fault"),
        )
    )
    text = F.array_join("segments.text", "").alias("text")
    return parts.select(
        "conv_id",
        "part",
        text,
        let(F.col("segments"), compute_loss_spans).alias("loss_spans"),
        "fault",
    )


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute digests for reconciliation against the source data.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` over each turn's role and text, both newline-terminated;
    `loss_chars` and `loss_sha256` of the unescaped text under the loss mask; `formatted_chars`; and the
    first `fault`. SHA-256 is sequential, so a conversation's parts are streamed in order through one task.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(
        sorted_parts,
        partial(_digest_batches, template, to_arrow_schema(schema)),
        schema,
    )


def _build_segments(
    template: ChatTemplate, role: Column, text: Column, is_first: Column
) -> Column:
    def make_segment(content: Column | str, loss: bool = False) -> Column:
        return F.struct(F.lit(content).alias("text"), F.lit(loss).alias("loss"))

    def wrap_with_markers(escaped_text: Column) -> Column:
        opening, separator, closing = template.other
        segments = F.array(
            *map(
                make_segment,
                (opening, template.escape(role), separator, escaped_text, closing),
            )
        )
        for name, role_spec in template.roles.items():
            closing_segment = make_segment(
                role_spec.closing, role_spec.loss and template.learn_closing
            )
            role_segments = F.array(
                make_segment(role_spec.opening),
                make_segment(escaped_text, role_spec.loss),
                closing_segment,
            )
            segments = F.when(role == name, role_segments).otherwise(segments)
        return segments

    prefix = F.slice(F.array(make_segment(template.begin)), 1, is_first.cast("int"))
    return F.concat(prefix, let(template.escape(text), wrap_with_markers))


def _validation_error(
    template: ChatTemplate, previous_role: Column, role: Column, is_last: Column
) -> Column:
    roles = template.roles
    transition_checks = (
        (previous_role == name) & role.isin(*role_spec.followed_by)
        for name, role_spec in roles.items()
    )
    return (
        F.when(~role.isin(*roles), "unknown_role")
        .when(
            previous_role.isNull()
            & ~role.isin(*(name for name in roles if roles[name].may_start)),
            "bad_start",
        )
        .when(
            previous_role.isin(*roles)
            & ~F.array_contains(F.array(*transition_checks), True),
            "bad_order",
        )
        .when(
            is_last & ~role.isin(*(name for name in roles if roles[name].may_end)),
            "bad_end",
        )
    )


def _digest_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Batches
) -> Batches:
    parts = (
        part for batch in split_batches_by_bytes(batches) for part in batch.to_pylist()
    )
    rows = (
        _digest_conversation(template, conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in chunk], schema
        )


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_error = None
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for loss_span in part["loss_spans"]:
            text = template.unescape(
                part["text"][loss_span["start"] : loss_span["end"]]
            )
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(part["text"])
        first_error = first_error or part["fault"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        first_error,
    )
