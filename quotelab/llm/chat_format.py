"""Vectorized chat template rendering with a loss mask over assistant messages.

Each turn has five segments: start marker, role, message marker, text and end marker. For each batch of conversations,
segment lengths are converted to offsets and the bytes are scattered into a single preallocated Arrow buffer.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    isnull,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    zeroifnull,
)

from quotelab.llm.arrays import lengths_to_offsets, concat_ranges, to_utf8_buffer
from quotelab.llm.batches import (
    ROW_OVERHEAD_BYTES,
    SLICE_BYTES,
    slice_bounds,
    sanitize_text,
)

TURNS_PER_SECTION = 4096
PART_BYTES = 8 * 2**20

FORMATTED_SCHEMA = "formatted string, loss_spans array<struct<start: long, stop: long>>"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and other reserved control strings that must be escaped in content before tokenization.

    Roles and texts are escaped by inserting a backslash after the first character of each control string and doubling
    existing backslashes. This prevents content from injecting a turn, and ``unescape`` restores the original.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.start, self.message, self.end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "A control string has two characters or more, and no backslash"
            )
        if any(
            marker[:n] == marker[-n:]
            for marker in markers
            for n in range(1, len(marker))
        ):
            raise ValueError(
                "A marker must not end as it begins, or the end of a text could complete it"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in a text column."""
        controls = (self.start, self.message, self.end, *self.reserved)
        control_pattern = "|".join(rf"\Q{control}\E" for control in controls)
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape` and return the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted chat into an unescaped ``(role, text)`` pair for each turn."""
        turn_pattern = "(.*?)".join(
            map(re.escape, (self.start, self.message, self.end))
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(turn_pattern, formatted, re.DOTALL)
        ]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, using a single shuffle.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``, the half-open code point ranges of ``formatted``
    that cover the texts of trained roles. A typical conversation produces one row. Very large conversations are split
    at turn boundaries, every ``turns_per_section`` turn numbers and roughly every ``part_bytes``, so that no task has
    to hold one in full. Concatenate the rows in ``part`` order to get the complete text.

    Other input columns are ignored. Null roles and texts are treated as empty strings. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    grouped into one conversation.
    """

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chats in batches:
            turn_bytes = (
                pc.binary_length(chats.flatten().field("text")).to_numpy()
                + ROW_OVERHEAD_BYTES
            )
            chat_bytes = np.diff(
                lengths_to_offsets(turn_bytes)[
                    lengths_to_offsets(pc.list_value_length(chats).to_numpy())
                ]
            )
            for start, stop in slice_bounds(chat_bytes, SLICE_BYTES):
                yield _render_chats(chats.slice(start, stop - start), template)

    escaped_df = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_section).alias("section"),
        isnull("turn").alias("unnumbered"),
        "turn",
        template.escape(sanitize_text("role")).alias("role"),
        template.escape(sanitize_text("text")).alias("text"),
        sanitize_text("role").isin(*template.trained_roles).alias("trained"),
    )
    window = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    byte_offset = zeroifnull(
        F.sum(octet_length("text") + octet_length("role") + ROW_OVERHEAD_BYTES).over(
            window
        )
    )
    chats_df = (
        escaped_df.withColumn("piece", floor(byte_offset / part_bytes))
        .groupBy("conv_id", "section", "unnumbered", "piece")
        .agg(
            sort_array(collect_list(struct("turn", "role", "text", "trained"))).alias(
                "turns"
            )
        )
    )
    part_col = struct("unnumbered", "section", "piece").alias("part")
    chat_col = arrow_udf(render_batches, FORMATTED_SCHEMA)("turns").alias("chat")
    return chats_df.select("conv_id", part_col, chat_col).select(
        "conv_id", "part", "chat.*"
    )


def _render_chats(chats: pa.ListArray, template: ChatTemplate) -> pa.StructArray:
    turns = chats.flatten()
    turn_offsets = lengths_to_offsets(pc.list_value_length(chats).to_numpy())
    start, message, end = (
        pa.repeat(marker, len(turns))
        for marker in (template.start, template.message, template.end)
    )
    segments = (start, turns.field("role"), message, turns.field("text"), end)
    n_segments, text_segment_idx = len(segments), 3

    buffers = [to_utf8_buffer(segment) for segment in segments]
    lengths = np.column_stack(
        [np.diff(segment_offsets) for _, segment_offsets in buffers]
    )
    byte_offsets = lengths_to_offsets(lengths.ravel())
    output = pa.allocate_buffer(byte_offsets[-1])
    output_view = np.frombuffer(output, np.uint8)
    for i, (data, _) in enumerate(buffers):
        output_view[concat_ranges(byte_offsets[i:-1:n_segments], lengths[:, i])] = data
    formatted = pa.LargeStringArray.from_buffers(
        len(chats), pa.py_buffer(byte_offsets[n_segments * turn_offsets]), output
    )

    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments]
        ).ravel()
    )
    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    loss_segments = n_segments * np.flatnonzero(is_trained) + text_segment_idx
    chat_starts = np.repeat(
        char_offsets[n_segments * turn_offsets[:-1]], np.diff(turn_offsets)
    )[is_trained]
    spans = pa.StructArray.from_arrays(
        [char_offsets[loss_segments + i] - chat_starts for i in (0, 1)],
        ["start", "stop"],
    )
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained)[turn_offsets], spans
    )
    return pa.StructArray.from_arrays(
        [formatted.cast(pa.string()), loss_spans], ["formatted", "loss_spans"]
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats into one row of checksums per conversation, to detect data loss, injection or bad masks.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is sequential, so all parts of a
    conversation are streamed in order through a single task, one batch at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        grouped = itertools.groupby(parts, lambda part: part["conv_id"])
        digests = (
            {"conv_id": conv_id} | _digest_conversation(conv_parts, template)
            for conv_id, conv_parts in grouped
        )
        while rows := list(itertools.islice(digests, 4096)):
            batch = pa.RecordBatch.from_pylist(rows)
            yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))

    sorted_df = chats.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest_partition, DIGEST_SCHEMA
    )


def _digest_conversation(
    parts: Iterable[dict[str, Any]], template: ChatTemplate
) -> dict[str, int | str]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["stop"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
