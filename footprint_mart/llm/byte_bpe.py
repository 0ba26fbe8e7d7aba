"""Byte-level BPE encoding and decoding in NumPy, producing the same token ids as ``tiktoken``.

Text is pre-tokenized into pieces with a regex, and each piece starts as one token per byte. Pieces
are bucketed by length into padded matrices, one piece per row. Each iteration merges the leftmost
lowest-ranked pair in every row, compacts the row, and removes rows with no remaining merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.llm.batches import (
    from_binary,
    map_batches,
    nest,
    lengths_to_offsets,
    to_binary,
    unnest,
)
from footprint_mart.llm.corpus import doc_id, select_texts
from footprint_mart.llm.tokenizing import (
    ID_TYPE,
    SPLIT_PATTERN,
    Vocabulary,
    parse_ranks,
)
from footprint_mart.llm.word_cache import WordCache

# Sentinel used both as row padding and as the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_MATRIX_CELLS = 2**18
# 2**64 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table mapping adjacent token pairs to their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1)
        self._merged = np.full(2**self._bits, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._after(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, which is also the id of the merged token."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] = self._after(slots[pending])
        return self._merged[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        slots = keys.view(np.uint64) * _HASH_FACTOR >> np.uint64(64 - self._bits)
        return keys, slots.view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def _build_token_array(ranks: dict[bytes, int]) -> pa.BinaryArray:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


class ByteDecoder:
    """Decodes token ids to bytes using a ``.tiktoken`` rank file."""

    def __init__(self, contents: bytes):
        self._tokens = _build_token_array(parse_ranks(contents))
        self.first_free_id = len(self._tokens)

    def decode(self, encoded: pa.BinaryArray) -> pa.BinaryArray:
        ids, offsets = from_binary(encoded, ID_TYPE)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        data, token_offsets = from_binary(tokens, np.uint8)
        return to_binary(data, token_offsets[offsets])


class ByteEncoder:
    """Encodes text as token ids using a ``.tiktoken`` rank file."""

    def __init__(self, contents: bytes):
        self._ranks = parse_ranks(contents)
        self._tokens = _build_token_array(self._ranks)
        self.first_free_id = len(self._tokens)
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(self._ranks)
        self._by_piece = WordCache(self._encode_pieces)

    def encode(
        self, texts: pa.StringArray, pattern: str = SPLIT_PATTERN
    ) -> pa.BinaryArray:
        pretokenize = regex.compile(pattern).findall
        pieces = [
            pa.array(pretokenize(text), pa.string()) for text in texts.to_pylist()
        ]
        ids, piece_offsets = unnest(self._by_piece(pa.concat_arrays(pieces)))
        return to_binary(
            ids.to_numpy(), piece_offsets[lengths_to_offsets([*map(len, pieces)])]
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode each piece, buffering its ids at its byte offset (ids never outnumber bytes)."""
        data, offsets = from_binary(pieces, np.uint8)
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[data]
        ids = np.full(len(data), _NO_RANK, np.int32)

        # A piece in the vocabulary maps directly to its id, even if merges would not produce it.
        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        is_token = (vocab_ids >= 0) & (lengths > 0)
        ids[starts[is_token]] = vocab_ids[is_token]

        buckets = np.where(
            is_token | (lengths == 0), -1, np.searchsorted(_BUCKET_WIDTHS, lengths)
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            columns = np.arange(width)
            for chunk_start in range(0, len(piece_indices), _MATRIX_CELLS // width):
                chunk = piece_indices[
                    chunk_start : chunk_start + _MATRIX_CELLS // width
                ]
                matrix = byte_ids.take(starts[chunk, None] + columns, mode="clip")
                matrix[columns >= lengths[chunk, None]] = _NO_RANK
                for rows, merged in self._merge_rows(matrix):
                    row, column = np.nonzero(merged != _NO_RANK)
                    ids[starts[chunk[rows]][row] + column] = merged[row, column]
        for piece in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long(
                data[offsets[piece] : offsets[piece + 1]].tobytes()
            )
            ids[starts[piece] : starts[piece] + len(merged)] = merged
        is_valid = ids != _NO_RANK
        return nest(
            ids[is_valid].astype(ID_TYPE), lengths_to_offsets(is_valid)[offsets]
        )

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges, yielding the indices and padded tokens of rows as they finish.

        A padding column on each side gives every merged token two neighbours. Only the ranks of
        those two pairs need to be recomputed after a merge.
        """
        row_indices = np.arange(len(matrix))
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._pairs.lookup(tokens[:, :-1], tokens[:, 1:])
        while len(row_indices):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged != _NO_RANK
            if not active.all():
                yield row_indices[~active], tokens[~active, 1:]
                row_indices = row_indices[active]
                tokens = tokens[active]
                ranks = ranks[active]
                merge_pos = merge_pos[active]
                merged = merged[active]
            prefix_mask = np.arange(ranks.shape[1]) <= merge_pos[:, None]
            tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(merge_pos))
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.lookup(
                tokens[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.lookup(
                merged, tokens[rows, merge_pos + 1]
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece with a heap, avoiding the matrix's quadratic cost."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]


def encode_documents(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and binary token ``ids`` for each row, with no special tokens or shuffle.

    Null or empty text produces no tokens. Null and duplicate document ids pass through, and empty
    input produces empty output. ``pattern`` must not contain capturing groups.
    """
    vocabulary = Vocabulary.read(docs.sparkSession, ranks_file)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            batch["doc_id"],
            vocabulary.load(ByteEncoder).encode(batch["text"], pattern),
        ]

    return map_batches(select_texts(docs), encode_batch, "doc_id long, ids binary")


def decode_documents(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for each row.

    A truncated sequence may end mid-character. Null ``ids`` are treated as empty, and an
    out-of-vocabulary id fails the job.
    """
    vocabulary = Vocabulary.read(encoded_df.sparkSession, ranks_file)
    return map_batches(
        encoded_df.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids")),
        lambda batch: [
            *batch.columns,
            vocabulary.load(ByteDecoder).decode(batch["ids"]),
        ],
        "doc_id long, ids binary, decoded binary",
    )
