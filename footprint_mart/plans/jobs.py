"""Batch load jobs for each source: CSV files, the lake, or typed tables.

All take the ``run_id`` and ``publish`` options of ``run_load``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.operators.cleaning import side_by_side
from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.plans.extract import Extracted, extract
from footprint_mart.plans.load import (
    CSV_LOAD,
    LAKE_REFRESH,
    LoadProfile,
    LoadResult,
    TransformedBatch,
    run_load,
    transform,
)
from footprint_mart.runtime import materialize
from footprint_mart.schemas import Feeds
from footprint_mart.sources.csv_files import Delivery, read_delivery
from footprint_mart.sources.documents import parse_documents
from footprint_mart.sources.lake import Lake
from footprint_mart.sources.store import Run, TableStore

log = logging.getLogger(__name__)


def _load(
    warehouse: TableStore,
    read_source: Callable[[], DataFrame],
    sites: DataFrame,
    profile: LoadProfile,
    **options: Any,
) -> LoadResult | None:
    """Run a load, reading inside the run so a missing input is logged like any other failure."""
    return run_load(
        warehouse,
        lambda _: transform(extract(read_source()), profile),
        sites,
        profile,
        **options,
    )


def load_csv(
    warehouse: TableStore,
    delivery: Delivery | str,
    sites: DataFrame,
    profile: LoadProfile = CSV_LOAD,
    **options: Any,
) -> LoadResult | None:
    """Load a CSV delivery, given as a ``Delivery`` or a directory path. This is the main job."""
    read_source = partial(read_delivery, warehouse.spark, delivery)
    return _load(warehouse, read_source, sites, profile, **options)


def load_lake(
    warehouse: TableStore,
    lake: Lake | DataFrame,
    sites: DataFrame,
    profile: LoadProfile = LAKE_REFRESH,
    *,
    literal_text: bool = False,
    **options: Any,
) -> LoadResult | None:
    """Rebuild the facts from the lake, or from a lake dump with ``feed`` and ``body`` columns."""

    def read_source() -> DataFrame:
        return parse_documents(
            lake.documents() if isinstance(lake, Lake) else lake, literal_text
        )

    return _load(warehouse, read_source, sites, profile, **options)


def load_tables(
    warehouse: TableStore,
    feeds: Feeds,
    sites: DataFrame,
    profile: LoadProfile,
    **options: Any,
) -> LoadResult | None:
    """Load feeds that are already typed tables, such as the feed archive."""
    return _load(warehouse, partial(side_by_side, feeds), sites, profile, **options)


def load_by_delivery_month(
    warehouse: TableStore, feeds: Feeds, sites: DataFrame, profile: LoadProfile
) -> Iterator[tuple[date, ConstraintError | None]]:
    """Backfill from an archive with one run per month of ``received_at``, oldest first.

    Yields each month after its run, with the error if it failed a constraint. Later months still run.
    """
    unified_df = side_by_side(feeds).select("*", period_start("month", "received_at"))
    # Partition by month once, so each run reads its own deliveries rather than the whole archive.
    staged_df = extract(
        unified_df, lambda df: materialize(df, "month_start", "section")
    ).rows

    def prepare_batch(month_start: date, _: Run) -> TransformedBatch:
        return transform(
            Extracted.recount(staged_df.filter(F.col("month_start") == month_start)),
            profile,
        )

    for (month_start,) in sorted(staged_df.select("month_start").distinct().collect()):
        run_id = f"{profile.source} {month_start}"
        try:
            run_load(
                warehouse,
                partial(prepare_batch, month_start),
                sites,
                profile,
                run_id=run_id,
            )
        except ConstraintError as error:
            log.warning("the deliveries of %s were refused", f"{month_start:%Y-%m}")
            yield month_start, error
        else:
            yield month_start, None
