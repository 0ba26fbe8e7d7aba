"""The daily load, split into three stages that a scheduler can run and retry individually.

Stages pass data through typed staging tables in a per-run directory, never through messages.
Each stage publishes atomically, logs its failures in the warehouse, and is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footprint_mart.plans import load
from footprint_mart.plans.extract import Extracted, FeedCounts, extract
from footprint_mart.plans.load import (
    STAGED_LOAD,
    LoadProfile,
    LoadResult,
    TransformedBatch,
)
from footprint_mart.sources.csv_files import Delivery, read_delivery
from footprint_mart.sources.store import Run, Snapshot, TableStore


def _save_counts(run: Run, counts: FeedCounts) -> None:
    values = (
        F.lit(count).cast("bigint").alias(name)
        for name, count in counts._asdict().items()
    )
    run.replace("counts", run.spark.range(1, numPartitions=1).select(*values))


def _read_extracted(snapshot: Snapshot) -> Extracted:
    return Extracted(
        snapshot.read("extracted"), FeedCounts(*snapshot.read("counts").first())
    )


@dataclass(frozen=True)
class StagedLoad:
    """One run of the daily load, with its staging tables stored under ``stage_root``."""

    warehouse: TableStore
    stage_root: str
    run_id: str
    profile: LoadProfile = STAGED_LOAD

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def handover(self) -> TableStore:
        return TableStore(
            self.spark, f"{self.stage_root}/{quote(self.run_id, safe='')}"
        )

    def _once(self, stage: str, write: Callable[[Run], None]) -> None:
        run = self.handover.begin(stage)
        if run.is_published:
            return
        with load.audited(self.warehouse, self.profile.source):
            write(run)
            run.publish()

    def extract(self, delivery: Delivery | str) -> None:
        """Read the delivered CSV files into the ``extracted`` and ``counts`` staging tables."""

        def write(run: Run) -> None:
            combined_feeds = read_delivery(self.spark, delivery)
            _save_counts(
                run, extract(combined_feeds, partial(run.replace, "extracted")).counts
            )

        self._once("extract", write)

    def transform(self) -> None:
        """Clean and join the extracted feeds into the ``joined`` staging table."""

        def write(run: Run) -> None:
            run.replace(
                "joined", load.transform(_read_extracted(run), self.profile).rows
            )

        self._once("transform", write)

    def load(self, sites: DataFrame, *, publish: bool = True) -> LoadResult | None:
        """Write the transformed rows to the warehouse."""

        def read_batch(_: Run) -> TransformedBatch:
            snapshot = self.handover.snapshot()
            extracted = _read_extracted(snapshot)
            return TransformedBatch(
                snapshot.read("joined"), extracted.rejected(), extracted.counts
            )

        return load.run_load(
            self.warehouse,
            read_batch,
            sites,
            self.profile,
            run_id=self.run_id,
            publish=publish,
        )
