"""Store a tokenised corpus as wavelet-matrix files, which serve as both training data and an index.

Each shard is a single-row, zstd-compressed Parquet file holding the bit planes of its tokens, their
rank directories, and the ids and sizes of its documents. Spark's writers commit the files, so a
failed task leaves no partial output. The ``manifest`` table is written last and records each
shard's position in the global token stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footprint_mart.llm.batches import (
    Columns,
    flat_map_batches,
    map_partitions,
    lengths_to_offsets,
    to_binary,
)
from footprint_mart.llm.corpus import select_texts
from footprint_mart.llm.tokenizing import ID_TYPE, TextEncoder, Vocabulary
from footprint_mart.llm.wavelet import BitPlane, WaveletMatrix
from footprint_mart.operators.ordering import with_running_totals, sort_balanced
from footprint_mart.runtime import scratch_scope

_SHARD_SCHEMA = (
    "shard long, size long, doc_ids array<long>, doc_sizes array<long>, "
    "planes array<binary>, ranks array<binary>"
)
_MANIFEST_SCHEMA = "shard long, shard_start long, size long"
_LOOKUPS_PER_BATCH = 2**16

# A chunk of consecutive documents: (doc ids, token counts, concatenated token ids).
_DocumentChunk = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Shard:
    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, number: int, chunks: Sequence[_DocumentChunk]) -> _Shard:
        doc_ids, sizes, token_ids = zip(*chunks)
        matrix = WaveletMatrix.of(np.concatenate(token_ids))
        return cls(
            number,
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(sizes)),
            matrix,
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> _Shard:
        planes = [
            *map(BitPlane.from_bytes, row["planes"].as_py(), row["ranks"].as_py())
        ]
        offsets = lengths_to_offsets(row["doc_sizes"].values.to_numpy())
        matrix = WaveletMatrix(row["size"].as_py(), planes)
        return cls(row["shard"].as_py(), row["doc_ids"].values, offsets, matrix)

    def to_row(self) -> Columns:
        return [
            [self.number],
            [self.matrix.size],
            [self.doc_ids.to_pylist()],
            [np.diff(self.offsets)],
            [[plane.blocks.tobytes() for plane in self.matrix.planes]],
            [[plane.ones_before.tobytes() for plane in self.matrix.planes]],
        ]

    def described(self, offsets: np.ndarray) -> Columns:
        """Return the doc id, shard number and offset columns for the tokens at ``offsets``."""
        doc_indices = np.searchsorted(self.offsets, offsets, side="right") - 1
        return [
            self.doc_ids.take(doc_indices),
            np.full(len(offsets), self.number),
            offsets,
        ]


def _group_into_shards(
    chunks: Iterable[_DocumentChunk], shard_tokens: int
) -> Iterator[list[_DocumentChunk]]:
    """Group whole documents into shards, closing each once it has at least ``shard_tokens``."""
    buffer, remaining = [], shard_tokens
    for doc_ids, sizes, token_ids in chunks:
        while len(sizes):
            end_offsets = np.cumsum(sizes)
            num_docs = min(int(np.searchsorted(end_offsets, remaining)) + 1, len(sizes))
            num_tokens = end_offsets[num_docs - 1]
            buffer.append(
                (doc_ids[:num_docs], sizes[:num_docs], token_ids[:num_tokens])
            )
            doc_ids = doc_ids[num_docs:]
            sizes = sizes[num_docs:]
            token_ids = token_ids[num_tokens:]
            remaining = remaining - num_tokens
            if remaining <= 0:
                yield buffer
                buffer, remaining = [], shard_tokens
    if buffer:
        yield buffer


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_tokens: int = 2**21,
) -> TokenShards:
    """Encode each text, append ``end_id``, and write the ids in ``doc_id`` order to a new path.

    A null or empty text produces only the end id. Null doc ids sort last, ties are broken by a hash
    of the text, and duplicate rows are all written. Documents are never split, so a shard can
    exceed ``shard_tokens``. Empty input produces no shards.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(spark, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> _DocumentChunk:
        token_ids, offsets = vocabulary.load(TextEncoder).encode(batch["text"], end_id)
        return batch["doc_id"], np.diff(offsets), token_ids

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_shard = TaskContext.get().partitionId() << 32
        for number, chunks in enumerate(
            _group_into_shards(map(encode_batch, batches), shard_tokens), first_shard
        ):
            yield _Shard.of(number, chunks).to_row()

    ordered = sort_balanced(select_texts(docs), ["doc_id", F.xxhash64("text")])
    writer = map_partitions(ordered, build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        f"{path}/shards", compression="zstd"
    )

    shards = TokenShards(spark, path)
    with scratch_scope(spark):
        sizes = shards.files().select("shard", "size")
        shard_ends = with_running_totals(sizes, ["shard"], {"shard_end": F.col("size")})
        manifest = shard_ends.selectExpr(
            "shard", "shard_end - size AS shard_start", "size"
        )
        manifest.write.parquet(f"{path}/manifest")
    return shards


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory written by ``write_token_shards``."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its first token's position (``shard_start``) and ``size``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add the global token ``position`` to rows that have a ``shard`` and an ``offset``.

        This is a join, so drop or hash the large ``ids`` column first.
        """
        joined = df.join(self.manifest().drop("size"), "shard")
        return joined.withColumn("position", F.expr("shard_start + offset")).drop(
            "shard_start"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``shard``, ``offset``, ``n_tokens`` and binary ``ids`` per document."""

        def decode_shard(shard: _Shard) -> Iterator[Columns]:
            token_ids = to_binary(shard.matrix.decode().astype(ID_TYPE), shard.offsets)
            yield [
                *shard.described(shard.offsets[:-1]),
                np.diff(shard.offsets),
                token_ids,
            ]

        schema = "doc_id long, shard long, offset long, n_tokens long, ids binary"
        return _map_shards(self.files(), decode_shard, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position``, ``token`` and ``doc_id`` for a range, reading only its shards."""
        overlaps = (F.col("shard_start") < stop) & (
            F.expr("shard_start + size") > start
        )
        overlapping = self.manifest().filter(overlaps)
        shard_key = F.struct("shard", "shard_start")
        first, last = (
            bound or (-1, 0)
            for bound in overlapping.agg(F.min(shard_key), F.max(shard_key)).first()
        )

        def read_range(shard: _Shard) -> Iterator[Columns]:
            low = max(start - first[1], 0) if shard.number == first[0] else 0
            high = stop - last[1] if shard.number == last[0] else shard.matrix.size
            for offsets in _iter_index_batches(low, min(high, shard.matrix.size)):
                yield [*shard.described(offsets), shard.matrix.access(offsets)]

        pruned_files = self.files().filter(F.col("shard").between(first[0], last[0]))
        token_rows = _map_shards(
            pruned_files, read_range, "doc_id long, shard long, offset long, token long"
        )
        return self.with_position(token_rows).select("position", "token", "doc_id")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token``, using two rank queries per plane."""
        unique_tokens = sorted(set(tokens))

        def count_occurrences(shard: _Shard) -> Iterator[Columns]:
            yield [
                unique_tokens,
                [shard.matrix.count(token) for token in unique_tokens],
            ]

        shard_counts = _map_shards(
            self.files(), count_occurrences, "token long, occurrences long"
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of a token."""

        def locate_token(shard: _Shard) -> Iterator[Columns]:
            for occurrence_indices in _iter_index_batches(0, shard.matrix.count(token)):
                yield shard.described(shard.matrix.locate(token, occurrence_indices))

        matches = _map_shards(
            self.files(), locate_token, "doc_id long, shard long, offset long"
        )
        return self.with_position(matches).select("position", "doc_id")


def _iter_index_batches(start: int, stop: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, stop, _LOOKUPS_PER_BATCH):
        yield np.arange(batch_start, min(batch_start + _LOOKUPS_PER_BATCH, stop))


def _map_shards(
    files: DataFrame, read_shard: Callable[[_Shard], Iterable[Columns]], schema: str
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_struct_array():
            yield from read_shard(_Shard.from_row(row))

    return flat_map_batches(files, process_batch, schema)
