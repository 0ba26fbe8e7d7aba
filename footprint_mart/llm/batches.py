"""Helpers for running NumPy code on size-limited Arrow batches and handling list columns."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footprint_mart.runtime import outside_scratch_scope, scratch_dir
from footprint_mart.sources import files

# Spark's default 64 MB batch expands to gigabytes once the text is split into words.
BATCH_BYTES = 4 * 2**20

# A task's output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence

_package_upload_lock = threading.Lock()
_package_uploaded_to: set[str] = set()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to executors that may not have it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    with _package_upload_lock:
        if spark.sparkContext.applicationId in _package_uploaded_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("footprint_mart"), "footprint_mart"
            ):
                archive.writestr(name, source)
        # The archive must outlive the scratch scope so that executors added later can fetch it.
        with outside_scratch_scope():
            path = f"{scratch_dir(spark, 'code')}/footprint_mart_tasks.zip"
        files.create_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _package_uploaded_to.add(spark.sparkContext.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches; it must yield the output columns."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently to produce the columns of ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` yields zero or more output batches per input batch."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum, element-wise, the integer arrays of fixed ``shape`` that ``func`` returns per batch.

    Spark aggregates the per-partition partial sums, so the driver collects at most one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            sums += func(batch)
        yield [np.flatnonzero(sums), sums[sums != 0]]

    sums_df = (
        map_partitions(df, sum_partition, "cell long, amount long")
        .groupBy("cell")
        .sum("amount")
    )
    sums_table = sums_df.toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums_table[0].to_numpy()] = sums_table[1].to_numpy()
    return total


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its values and zero-based list offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def nest(elements: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets; the inverse of ``unnest``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` and encode each slice's raw bytes as one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    values: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``to_binary`` output into values and offsets. Also reads strings as UTF-8 bytes."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    data_slice = memoryview(data or b"")[offsets[0] : offsets[-1]]
    return (
        np.frombuffer(data_slice, dtype),
        (offsets - offsets[0]) // np.dtype(dtype).itemsize,
    )
