"""Process available files as a stream, applying each micro-batch to tables exactly once.

Spark's checkpoint tracks the files in each batch and replays the batch if it was interrupted. The
store records which batches it has published, so replays are idempotent.

Most of these jobs must handle arbitrarily late rows, which rules out a watermark. Their state is
therefore stored in tables partitioned by period, and each batch reads and rewrites only the
affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.runtime import scratch_scope, union_by_name
from footprint_mart.sources.store import Run, TableStore, materialize_with_periods


class MicroBatch(NamedTuple):
    """A micro-batch whose ``run_id`` is stable across replays."""

    rows: DataFrame
    number: int
    run_id: str


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    query_name: str,
    handler: Callable[[MicroBatch], None],
) -> None:
    """Call ``handler`` on every currently available micro-batch, then stop."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so the run ID includes the query ID.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(store.spark):
            handler(
                MicroBatch(batch_df, batch_id, f"{query_name} {query_id} {batch_id}")
            )

    writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.start(
        checkpointLocation=f"{store.root}/_checkpoints/{query_name}"
    ).awaitTermination()


def apply_available_batches(
    stream: DataFrame,
    store: TableStore,
    query_name: str,
    update: Callable[[Run, DataFrame], object],
) -> None:
    """Apply every available micro-batch to the store's tables, each as one atomic run."""

    def apply_once(batch: MicroBatch) -> None:
        run = store.begin(batch.run_id)
        if not run.is_published:
            update(run, batch.rows)
            run.publish()

    process_available_batches(stream, store, query_name, apply_once)


def merge_periods(
    run: Run,
    table: str,
    changes: DataFrame,
    period_column: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch into a table, rewriting only the period partitions present in the batch.

    ``combine`` reduces rows to one per key. It must give the same result on raw rows as on a mix
    of raw rows and its own partial results, so that batching and order do not affect the output.
    """
    changes, periods = materialize_with_periods(combine(changes), period_column)
    if table in run:
        changes = combine(union_by_name([run.read(table, periods), changes]))
    run.replace_periods(table, changes, periods)


def split_into_ranges(
    tables: Sequence[DataFrame], column: str, num_ranges: int
) -> Iterator[list[DataFrame]]:
    """Split tables into consecutive ranges of a non-null time or key column for ordered replay."""
    keys = union_by_name(df.select(column) for df in tables)
    min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
    split_points = (
        []
        if min_key is None
        else [
            min_key + (max_key - min_key) * i // num_ranges
            for i in range(1, num_ranges)
        ]
    )
    bounds = [
        F.lit(str(point)).cast(keys.schema[column].dataType) for point in split_points
    ]
    for index in range(len(bounds) + 1):
        in_range = F.lit(True)
        if index > 0:
            in_range &= F.col(column) > bounds[index - 1]
        if index < len(bounds):
            in_range &= F.col(column) <= bounds[index]
        yield [df.filter(in_range) for df in tables]
