"""Encode conversations as token sequences with a loss mask, and decode them back into turns.

A turn is rendered as ``<turn>`` role ``<text>`` text ``</turn>``. Role and text are encoded
separately, so no token crosses a segment boundary. Special tokens are inserted as reserved ids that
no text can produce. They are also escaped inside a role or text, so rendered text is unambiguous.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.llm.batches import (
    Columns,
    from_binary,
    map_batches,
    map_partitions,
    nest,
    lengths_to_offsets,
    to_binary,
    unnest,
)
from footprint_mart.llm.byte_bpe import ByteDecoder, ByteEncoder
from footprint_mart.llm.corpus import sanitize_text
from footprint_mart.llm.tokenizing import ID_TYPE, Vocabulary

# Sort key for the parts of a conversation.
PART_KEY = ("conv_id", "block", "part")

_PART_KEY_SCHEMA = "conv_id long, block long, part long"
_TURN_SCHEMA = "struct<role string, text string, learned string>"
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)
_DIGESTS_PER_BATCH = 4_096
_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens (assigned the first ids after the vocabulary) and roles to train on."""

    marks: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.marks):
            raise ValueError("a mark needs at least two characters and no backslash")

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each special token's first character."""
        pattern = "|".join(map(re.escape, ("\\", *self.marks)))
        return re.sub(f"(?s)(?={pattern}).", r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def _group_turns_into_parts(
    turns: DataFrame, block_turns: int, part_chars: int
) -> DataFrame:
    """Group ordered turns into size-bounded rows; blocks of turns can be processed in parallel."""
    df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).withColumn("block", F.expr(f"nvl(turn DIV {block_turns:d}, {_LAST_BLOCK})"))
    window = (
        Window.partitionBy("conv_id", "block")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum(F.length("role") + F.length("text") + 1).over(window))
    parts_df = df.withColumn("before", offset).selectExpr(
        "*", f"before DIV {part_chars:d} AS part"
    )
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(before, role, text))) AS turns"
    )
    return parts_df.groupBy(*PART_KEY).agg(sorted_turns)


def _encode_parts(
    parts: pa.RecordBatch, encoder: ByteEncoder, template: ChatTemplate
) -> Columns:
    turns, part_offsets = unnest(parts["turns"])
    roles = turns.field("role").to_pylist()
    texts = turns.field("text").to_pylist()
    segments = [
        template.escape(segment) for turn in zip(roles, texts) for segment in turn
    ]
    content_ids, content_offsets = from_binary(
        encoder.encode(pa.array(segments)), ID_TYPE
    )

    # Five spans per turn: start token, role, separator token, text and end token.
    lengths = np.ones((len(roles), 5), np.int64)
    lengths[:, 1::2] = np.diff(content_offsets).reshape(-1, 2)
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(-1, 5)
    ids = np.zeros(offsets[-1], ID_TYPE)
    ids[starts[:, ::2]] = encoder.first_free_id + np.arange(3)
    ids[ids == 0] = content_ids

    target_starts = starts[[role in template.learned_roles for role in roles]]
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[target_starts[:, 3]], mask_deltas[target_starts[:, 4] + 1] = 1, -1
    loss_mask = np.cumsum(mask_deltas[:-1], dtype=np.int8)

    prefix, separator, suffix = template.marks
    rendered = [
        f"{prefix}{r}{separator}{t}{suffix}"
        for r, t in zip(segments[::2], segments[1::2])
    ]
    part_texts = [
        "".join(rendered[start:end])
        for start, end in zip(part_offsets, part_offsets[1:])
    ]
    keys = parts.select(PART_KEY).columns
    bounds = offsets[5 * part_offsets]
    return [*keys, part_texts, to_binary(ids, bounds), to_binary(loss_mask, bounds)]


def format_conversations(
    turns: DataFrame,
    ranks_file: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    block_turns: int = 4_096,
    part_chars: int = 2**20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``block``, ``part``, the rendered ``text``, the binary ``ids``, and a
    ``loss_mask`` with one byte per id, set to 1 for the text and end token of ``learned_roles``.
    Each conversation is one row unless its turn numbers exceed ``block_turns`` or its length
    exceeds ``part_chars``. In that case, concatenate its rows in ``PART_KEY`` order.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept.
    Turns are never split, and empty input produces empty output.
    """
    vocabulary = Vocabulary.read(turns.sparkSession, ranks_file)
    return map_batches(
        _group_turns_into_parts(turns, block_turns, part_chars),
        lambda parts: _encode_parts(parts, vocabulary.load(ByteEncoder), template),
        f"{_PART_KEY_SCHEMA}, text string, ids binary, loss_mask binary",
    )


def _decode_parts(
    parts: pa.RecordBatch, decoder: ByteDecoder, template: ChatTemplate
) -> Columns:
    ids, bounds = from_binary(parts["ids"], ID_TYPE)
    is_content = ids < decoder.first_free_id
    special_pos = np.flatnonzero(~is_content)

    def decode_segments(mask: np.ndarray) -> list[str]:
        spans = to_binary(
            ids[mask], lengths_to_offsets(mask)[np.append(special_pos, len(ids))]
        )
        return [
            template.unescape(span.decode())
            for span in decoder.decode(spans).to_pylist()
        ]

    segments = decode_segments(is_content)
    loss_segments = decode_segments(
        is_content & from_binary(parts["loss_mask"], bool)[0]
    )
    loss_texts = [
        "".join(loss_segments[i : i + 3]) for i in range(0, len(special_pos), 3)
    ]
    turns = pa.record_batch(
        {"role": segments[::3], "text": segments[1::3], "learned": loss_texts}
    )
    turns = turns.to_struct_array()
    return [*parts.columns[:-2], nest(turns, np.searchsorted(special_pos[::3], bounds))]


def read_turns(
    formatted_df: DataFrame, ranks_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each part's ``formatted_chars`` and its ``turns``, decoded from ids and mask alone.

    Each turn has a ``role``, a ``text``, and a ``learned`` field with the text in the loss mask.
    """
    vocabulary = Vocabulary.read(formatted_df.sparkSession, ranks_file)
    return map_batches(
        formatted_df.select(
            *PART_KEY, F.length("text").cast("long"), "ids", "loss_mask"
        ),
        lambda parts: _decode_parts(parts, vocabulary.load(ByteDecoder), template),
        f"{_PART_KEY_SCHEMA}, formatted_chars long, turns array<{_TURN_SCHEMA}>",
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += part["formatted_chars"]
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(turn["learned"].encode())
            n_turns = n_turns + 1
            loss_chars = loss_chars + len(turn["learned"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_conversations(
    formatted_df: DataFrame, ranks_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and its loss-mask text.

    Parts are decoded in parallel. Hashing is sequential, so a conversation's decoded parts are
    then streamed through a single task, which holds one batch in memory at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield [*map(list, zip(*rows))]

    parts = read_turns(formatted_df, ranks_file, template).repartition("conv_id")
    return map_partitions(
        parts.sortWithinPartitions(*PART_KEY), digest_partition, _DIGESTS_SCHEMA
    )
