"""Detect when a warehouse stops sending energy readings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.dates import micros_between
from footprint_mart.runtime import materialize, union_by_name, run_concurrently
from footprint_mart.sources.store import Run, TableStore
from footprint_mart.streaming.batches import apply_available_batches

_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class InactivityDetector:
    """Detects gaps longer than ``max_hours`` in a stream ordered by ``received_at``.

    The only state is the ``last_seen`` table, with one row per warehouse. Closed gaps are
    appended to ``ended_silences``; ongoing gaps are maintained in ``open_silences``.
    """

    store: TableStore
    max_hours: int = 48

    def run(self, energy: DataFrame) -> None:
        """Process the available files, then stop."""
        heartbeats = energy.selectExpr("location AS warehouse_name", "received_at")
        apply_available_batches(heartbeats, self.store, "silences", self._update)

    def silences(self) -> DataFrame:
        """Return all gaps detected so far; ``resumed_at`` is null for ongoing gaps."""
        snapshot = self.store.snapshot()
        return union_by_name(
            [snapshot.read("ended_silences"), snapshot.read("open_silences")]
        )

    def _too_long(self, gaps: DataFrame, end_time: Column | str) -> DataFrame:
        hours = micros_between("last_seen_at", end_time) / _MICROS_PER_HOUR
        # Rows without a location belong to no warehouse; they only advance event time.
        warehouse_gaps = gaps.filter("warehouse_name IS NOT NULL")
        return warehouse_gaps.withColumn("silent_hours", hours).filter(
            F.col("silent_hours") > self.max_hours
        )

    def _update(self, run: Run, heartbeats: DataFrame) -> None:
        run.create("last_seen", heartbeats.schema)
        # No reportable gap fits in a ``max_hours`` bucket, so its first and last heartbeat suffice.
        # However often a warehouse reports, the window below processes one row per bucket.
        epoch_micros = micros_between(
            F.expr("TIMESTAMP_NTZ '1970-01-01'"), "received_at"
        )
        bucket_start = epoch_micros - F.pmod(
            epoch_micros, F.lit(self.max_hours * _MICROS_PER_HOUR)
        )
        time_buckets = materialize(
            union_by_name([run.read("last_seen"), heartbeats])
            .groupBy("warehouse_name", bucket_start.alias("slot"))
            .agg(
                F.min("received_at").alias("first"), F.max("received_at").alias("last")
            )
        )

        previous_heartbeat = F.lag("last").over(
            Window.partitionBy("warehouse_name").orderBy("slot")
        )
        gaps = time_buckets.select(
            "warehouse_name",
            previous_heartbeat.alias("last_seen_at"),
            F.col("first").alias("resumed_at"),
        )
        last_seen = time_buckets.groupBy("warehouse_name").agg(
            F.max("last").alias("last_seen_at")
        )
        max_event_time = time_buckets.agg(F.max("last")).scalar()
        run_concurrently(
            partial(run.append, "ended_silences", self._too_long(gaps, "resumed_at")),
            partial(
                run.replace, "open_silences", self._too_long(last_seen, max_event_time)
            ),
            partial(run.replace, "last_seen", last_seen.toDF(*heartbeats.columns)),
        )
