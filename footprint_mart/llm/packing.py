"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder. Pieces
are placed from longest to shortest, each in the open window with the least remaining capacity that
fits it (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Pieces are hash-partitioned into groups of a few thousand, which each task packs sequentially. Every
group reflects the corpus's length distribution, so this is nearly as efficient as global packing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.llm.batches import (
    Columns,
    expand_run_lengths,
    from_binary,
    map_batches,
    map_partitions,
    nest,
    lengths_to_offsets,
    to_binary,
)
from footprint_mart.llm.corpus import select_texts
from footprint_mart.llm.tokenizing import (
    ID_TYPE,
    TextEncoder,
    Vocabulary,
    narrowest_id_type,
)

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens")
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)
_PACKING_ORDER = [
    ("length", "descending"),
    *((c, "ascending") for c in ("doc_id", "start", "ids")),
]
# A group that exceeds this size because of heavily duplicated rows is packed in several chunks.
_MAX_BUFFER_BYTES = 64 * 2**20
# One task per group would create millions of shuffle partitions for a large corpus.
_MAX_GROUPS_PER_TASK = 64


class OpenWindows:
    """Open windows indexed by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, window_id: int, capacity: int) -> None:
        self._windows[capacity].append(window_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``; return its ID and capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._windows[capacity].pop()
        self._refresh(capacity)
        return window_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._windows[capacity] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def pack_best_fit(lengths: Sequence[int], window: int) -> list[tuple[int, int]]:
    """Pack ``lengths`` in the given order and return each one's zero-based window ID and offset."""
    open_windows = OpenWindows(window)
    num_windows = 0
    placements = []
    for length in lengths:
        window_id, capacity = open_windows.take_tightest(length) or (
            num_windows,
            window,
        )
        num_windows = max(num_windows, window_id + 1)
        placements.append((window_id, window - capacity))
        if capacity > length:
            open_windows.add(window_id, capacity - length)
    return placements


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, window: int
) -> Columns:
    doc_lengths = np.diff(offsets)
    doc_idx, piece_idx = expand_run_lengths(-(-doc_lengths // window))
    starts = piece_idx * window
    lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
    return [
        doc_ids.take(doc_idx),
        starts,
        lengths,
        doc_lengths[doc_idx],
        to_binary(ids, lengths_to_offsets(lengths)),
    ]


def _iter_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Iterate over each group's ID and batch slices. The input must be sorted by ``group``."""
    batch_slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            np.flatnonzero(np.diff(batch["group"], prepend=-1, append=-1))
        )
    )
    return groupby(batch_slices, lambda batch_slice: batch_slice["group"][0].as_py())


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(b.nbytes for b in buffer) > _MAX_BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_sequences(
    pieces: pa.RecordBatch, id_type: np.dtype, window: int, pad_id: int
) -> Columns:
    """Pack ``pieces`` and return each sequence's token count, padded token IDs and piece list."""
    lengths = pieces["length"].to_numpy()
    seq_idx, offsets = np.array(pack_best_fit(lengths.tolist(), window)).T
    token_counts = np.bincount(seq_idx, lengths).astype(np.int64)
    bounds = lengths_to_offsets(
        np.where(np.bitwise_count(token_counts) == 1, token_counts, window)
    )
    padded_ids = np.full(bounds[-1], pad_id, ID_TYPE)
    ids, source_offsets = from_binary(pieces["ids"], id_type)
    for target, source, length in zip(
        bounds[seq_idx] + offsets, source_offsets, lengths
    ):
        padded_ids[target : target + length] = ids[source : source + length]
    piece_metadata = pieces.select(_PIECE_FIELDS).append_column(
        "offset", pa.array(offsets)
    )
    sorted_pieces = piece_metadata.to_struct_array().take(
        np.lexsort((offsets, seq_idx))
    )
    return [
        token_counts,
        to_binary(padded_ids, bounds),
        nest(sorted_pieces, lengths_to_offsets(np.bincount(seq_idx))),
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 2048,
    pad_id: int = 0,
    group_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, binary ``ids`` and ``pieces``.

    Each piece records its ``doc_id``, its ``start`` and ``length`` in the document, the document's
    ``doc_tokens`` and its ``offset`` in the sequence. Every document ends with ``end_id``; null or
    empty text produces only that token. A sequence is padded to ``window`` unless its length is a
    power of two. Sequence IDs are unique but not consecutive.

    All rows are packed, even with a null or duplicate ``doc_id``. Length ties are broken by
    ``doc_id``, so the result is independent of input partitioning and task count. Empty input
    produces no sequences. ``group_bytes`` is the approximate text size of each packing group.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    texts = select_texts(docs)
    vocabulary = Vocabulary.read(docs.sparkSession, tokenizer_file)
    id_type = narrowest_id_type(tokenizer_file, end_id)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + 8 * len(_PIECE_FIELDS))).first()[0]
        or 0
    )
    num_groups = total_bytes // group_bytes + 1
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_groups, shuffle_partitions), -(-num_groups // _MAX_GROUPS_PER_TASK)
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.load(TextEncoder).encode(batch["text"], end_id)
        return _split_into_pieces(batch["doc_id"], ids.astype(id_type), offsets, window)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group_id, batch_slices in _iter_groups(batches):
            num_sequences = 0
            for pieces in _coalesce_batches(batch_slices):
                columns = _build_sequences(
                    pieces.sort_by(_PACKING_ORDER), id_type, window, pad_id
                )
                seq_idx = num_sequences + np.arange(len(columns[0]))
                num_sequences += len(seq_idx)
                yield [seq_idx * num_groups + group_id, *columns]

    schema = ", ".join(f"{name} long" for name in _PIECE_FIELDS) + ", ids binary"
    group_col = F.pmod(F.xxhash64("doc_id", "start", "ids"), num_groups).cast("int")
    pieces = map_batches(texts, tokenize_and_split, schema).withColumn(
        "group", group_col
    )
    partitioned = pieces.repartitionById(num_tasks, F.col("group") % num_tasks)
    # A total ordering ensures that a retried task splits an oversized group at the same boundaries.
    sorted_pieces = partitioned.sortWithinPartitions("group", *_PIECE_FIELDS, "ids")
    return map_partitions(sorted_pieces, pack_partition, _SEQUENCES_SCHEMA)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of ``ids`` and their checksum."""
    piece_ids_sql = "substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    return sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {piece_ids_sql} AS ids)))",
    ).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids",
    )
