"""Vectorised formatting of conversations into training text with a loss mask.

Turns are shuffled once and sorted within partitions. For each batch, NumPy computes the length and
offset of every header, text and footer, then copies their bytes into a single preallocated Arrow
buffer. No intermediate strings are built for individual turns or conversations.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.chat_templates import INSTRUCT, ChatTemplate
from lapledger.llm.tables import to_valid_utf8, write_scratch_table
from lapledger.llm.tasks import (
    Batches,
    Columns,
    group_starts,
    map_batches,
    rebatch_by_group,
)
from lapledger.llm.words import counts_to_offsets, concat_ranges
from lapledger.operators.ordering import OrderedGroups, sum_before
from lapledger.operators.salting import join_summary_salted

_TURN_ORDER_COLUMNS = ["turn", "role", "text"]
_PART_KEY_COLUMNS = ["conv_id", "part"]
_KEY_SCHEMA = "conv_id long, part long, whole boolean"
# Estimated turn size. Includes a fixed overhead for markers so that empty turns also count.
_TURN_BYTES = "bigint(octet_length(role)) + octet_length(text) + 16"
# Segment indices within a turn. Only a conversation's first turn has a start segment.
_START, _HEADER, _TEXT, _FOOTER = range(4)
_MARKER_SEGMENTS = [_START, _HEADER, _FOOTER]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    *,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_footer: bool = False,
    part_bytes: int = 8 << 20,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Apply a chat template to each conversation and compute its loss mask.

    Returns ``conv_id``, ``part``, ``whole``, ``n_turns``, ``text`` and ``loss``. ``loss`` holds a
    ``start``/``end`` span, in code points of ``text``, for the content of each turn whose role is
    in ``loss_roles``. With ``loss_on_footer``, each span also includes the turn's footer.

    A conversation of up to ``part_bytes`` produces one row with ``whole`` set. Larger ones are
    split at turn boundaries into parts of about that size and formatted by separate tasks.
    Concatenating them in ``part`` order gives the full text. Turns are never split or truncated.

    Null texts and roles are treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort first, ties are broken by role and then text, and duplicate rows are kept as
    repeated turns. Empty input produces an empty result.
    """
    turns_df = turns.select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.col(turn_column).alias("turn"),
        to_valid_utf8(role_column).alias("role"),
        to_valid_utf8(text_column).alias("text"),
    )
    sorted_df = (
        _assign_parts(turns_df, part_bytes)
        .repartition(*_PART_KEY_COLUMNS)
        .sortWithinPartitions(*_PART_KEY_COLUMNS, *_TURN_ORDER_COLUMNS)
    )
    formatter = _ConversationFormatter(
        template, list(loss_roles), _FOOTER if loss_on_footer else _TEXT
    )
    return map_batches(
        sorted_df.drop("turn"),
        lambda batches: map(
            formatter.assemble, rebatch_by_group(batches, _PART_KEY_COLUMNS)
        ),
        f"{_KEY_SCHEMA}, n_turns long, text string, loss array<struct<start: long, end: long>>",
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Invert :func:`format_conversations` using only each row's text and loss mask.

    Returns ``conv_id``, ``part``, ``whole``, ``turns`` (role and unescaped text), ``loss_texts``
    (the unescaped text of each loss span) and ``formatted_chars`` (the formatted text's length).
    """
    return map_batches(
        formatted_df.select(*_PART_KEY_COLUMNS, "whole", "text", "loss"),
        partial(_parse_conversation_batches, template=template),
        f"{_KEY_SCHEMA}, turns array<struct<role: string, text: string>>, loss_texts array<string>,"
        " formatted_chars long",
    )


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``whole``, computing a running size only for oversized conversations."""
    sizes_df = df.groupBy("conv_id").agg(
        F.expr(f"sum({_TURN_BYTES}) > {part_bytes} AS long")
    )
    oversized_df = write_scratch_table(sizes_df.where("long"))
    unsplit_exprs = [*df.columns, "0L AS part", "true AS whole"]
    if oversized_df.isEmpty():
        return df.selectExpr(*unsplit_exprs)
    flagged_df = join_summary_salted(df, oversized_df, ["conv_id"], spread_by="turn")
    groups = OrderedGroups.of(
        flagged_df.where("long"), ["conv_id"], _TURN_ORDER_COLUMNS, hot=F.lit(True)
    )
    offsets_df = groups.with_running(before=sum_before(_TURN_BYTES)).rows
    split_df = offsets_df.selectExpr(
        *df.columns, f"nvl(before, 0) div {part_bytes}", "false"
    )
    return flagged_df.where("long IS NULL").selectExpr(*unsplit_exprs).union(split_df)


@dataclass(frozen=True)
class _ConversationFormatter:
    """Formats batches of turns. ``last_learned`` is the last segment included in a loss span."""

    template: ChatTemplate
    loss_roles: Sequence[str]
    last_learned: int

    def assemble(self, turns: pa.RecordBatch) -> Columns:
        """Format a batch of sorted turns. The batch must contain only complete parts."""
        part_starts = group_starts(turns, _PART_KEY_COLUMNS)
        bounds = np.append(part_starts, len(turns))
        texts = self.template.escape(turns["text"])
        markers, marker_ids = self._marks(turns, part_starts)

        byte_lengths = _segment_lengths(
            pc.binary_length(markers), marker_ids, pc.binary_length(texts)
        )
        segment_offsets = counts_to_offsets(byte_lengths.ravel())
        buffer = _scatter_segments(
            markers, marker_ids, texts, byte_lengths, segment_offsets
        )
        part_offsets = pa.py_buffer(segment_offsets[bounds * byte_lengths.shape[1]])
        formatted = pa.LargeStringArray.from_buffers(
            len(part_starts), part_offsets, buffer
        )

        char_lengths = _segment_lengths(
            pc.utf8_length(markers), marker_ids, pc.utf8_length(texts)
        )
        keys = (turns[name].take(part_starts) for name in (*_PART_KEY_COLUMNS, "whole"))
        loss_spans = self._loss(turns["role"], char_lengths, bounds)
        return *keys, np.diff(bounds), formatted.cast(pa.string()), loss_spans

    def _marks(
        self, turns: pa.RecordBatch, part_starts: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the batch's markers and the indices of each turn's start, header and footer."""
        roles = turns["role"].dictionary_encode()
        pairs = map(self.template.marks_of, roles.dictionary.to_pylist())
        markers = pa.array(
            ["", self.template.start, *(marker for pair in pairs for marker in pair)]
        )
        start_ids = np.zeros(len(turns), np.int64)
        start_ids[part_starts] = turns["part"].to_numpy()[part_starts] == 0
        header_ids = 2 + 2 * roles.indices.to_numpy()
        return markers, np.column_stack([start_ids, header_ids, header_ids + 1])

    def _loss(
        self, roles: pa.Array, char_lengths: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        ends = np.cumsum(char_lengths).reshape(char_lengths.shape)
        ends -= np.repeat((ends - char_lengths)[bounds[:-1], _START], np.diff(bounds))[
            :, None
        ]
        is_loss_turn = pc.is_in(roles, pa.array(self.loss_roles, roles.type))
        is_loss_turn = is_loss_turn.to_numpy(zero_copy_only=False)
        span_bounds = ends[is_loss_turn, _HEADER], ends[is_loss_turn, self.last_learned]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        return _build_list_array(counts_to_offsets(is_loss_turn)[bounds], spans)


def _segment_lengths(
    marker_lengths: pa.Array, marker_ids: np.ndarray, text_lengths: pa.Array
) -> np.ndarray:
    """Return a matrix of lengths with one row per turn and one column per segment."""
    lengths = marker_lengths.to_numpy().astype(np.int64)[marker_ids]
    return np.insert(lengths, _TEXT, text_lengths.to_numpy(), axis=1)


def _scatter_segments(
    markers: pa.Array,
    marker_ids: np.ndarray,
    texts: pa.Array,
    sizes: np.ndarray,
    offsets: np.ndarray,
) -> pa.Buffer:
    """Copy all segments into a single buffer.

    Markers are scattered by index. The texts are already in order and fill the remaining bytes
    through a boolean mask, which avoids storing an index per byte for arbitrarily long texts.
    """
    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    marker_bytes, marker_offsets = _get_string_buffers(markers)
    lengths = sizes[:, _MARKER_SEGMENTS].ravel()
    target_indices = concat_ranges(
        offsets[:-1].reshape(sizes.shape)[:, _MARKER_SEGMENTS].ravel(), lengths
    )
    output[target_indices] = marker_bytes[
        concat_ranges(marker_offsets[marker_ids.ravel()], lengths)
    ]
    text_mask = np.ones(len(output), bool)
    text_mask[target_indices] = False
    output[text_mask] = _get_string_buffers(texts)[0]
    return buffer


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string bytes and each string's offset into it."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _parse_conversation_batches(
    batches: Batches, template: ChatTemplate
) -> Iterator[Columns]:
    def unescape_texts(texts: list[str]) -> pa.Array:
        return template.unescape(pa.array(texts, pa.string()))

    for batch in batches:
        rows = batch.select(["part", "text", "loss"]).to_pylist()
        turns_by_row = [
            template.split(row["text"], has_start=row["part"] == 0) for row in rows
        ]
        roles = pa.array(
            [role for turns in turns_by_row for role, _ in turns], pa.string()
        )
        turn_texts = unescape_texts(
            [text for turns in turns_by_row for _, text in turns]
        )
        loss_texts = [
            row["text"][span["start"] : span["end"]]
            for row in rows
            for span in row["loss"]
        ]
        turns = pa.StructArray.from_arrays([roles, turn_texts], ["role", "text"])
        yield (
            *batch.select([*_PART_KEY_COLUMNS, "whole"]).columns,
            _build_list_array(
                counts_to_offsets([len(turns) for turns in turns_by_row]), turns
            ),
            _build_list_array(
                counts_to_offsets([len(row["loss"]) for row in rows]),
                unescape_texts(loss_texts),
            ),
            [len(row["text"]) for row in rows],
        )
