"""Streaming fact loads that either append new sales or restate facts as reports arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.operators.cleaning import fill_from_medians, side_by_side
from footprint_mart.operators.conform import (
    SALE_COLUMNS,
    standardize_feeds,
    join_feeds,
    drop_invalid_waste,
)
from footprint_mart.operators.facts import (
    DATED_FACT_COLUMNS,
    to_fact_rows,
    filter_valid_rows,
)
from footprint_mart.plans.extract import extract
from footprint_mart.plans.load import (
    INCREMENTAL_LOAD,
    LoadProfile,
    LoadResult,
    TransformedBatch,
    run_load,
)
from footprint_mart.runtime import materialize, union_by_name, run_concurrently
from footprint_mart.schemas import FEEDS, PRODUCT_DAY_KEY, SITE_DAY_KEY, Feeds
from footprint_mart.sources import files
from footprint_mart.sources.csv_files import Delivery, read_files, stream_files
from footprint_mart.sources.store import Periods, Run, TableStore
from footprint_mart.streaming.batches import (
    MicroBatch,
    process_available_batches,
    apply_available_batches,
)
from footprint_mart.streaming.running_medians import MEDIANS_TABLE, update_medians

# Facts with median-imputed CO2 are hash-partitioned by category into this many buckets.
_IMPUTATION_BUCKETS = 16


def _impute_co2(run: Run, joined: DataFrame) -> DataFrame:
    return fill_from_medians(
        joined, run.read(MEDIANS_TABLE), "category", "co2_kg"
    ).drop("imputed")


@dataclass(frozen=True)
class IncrementalLoad:
    """Appends new sales to a warehouse, joined to all energy and waste reports received so far.

    Each row is parsed, counted and, if needed, quarantined once, by the run that ingests it. Valid
    reports are stored in ``energy_reports`` and ``waste_reports``, partitioned by day. A report
    that arrives after its sale was loaded does not update the fact; ``restate_facts`` does that.
    """

    warehouse: TableStore
    sites: DataFrame
    profile: LoadProfile = INCREMENTAL_LOAD
    files_per_batch: int = 100_000

    def run(self, delivery: Delivery | str) -> list[LoadResult]:
        """Load all unprocessed files, one run per micro-batch, then stop.

        Every call must read the same feeds, since they are recorded in the stream's checkpoint.
        """
        spark, delivery, results = self.warehouse.spark, Delivery.of(delivery), []

        def prepare_batch(batch: MicroBatch, run: Run) -> TransformedBatch:
            file_listing = (
                batch.rows.groupBy("feed").agg(F.collect_list("path")).collect()
            )
            paths = {
                feed: [*map(files.without_wildcards, names)]
                for feed, names in file_listing
            }
            return self._transform(run, read_files(spark, paths, delivery))

        def load_batch(batch: MicroBatch) -> None:
            if not batch.rows.isEmpty():
                results.append(self._load(partial(prepare_batch, batch), batch.run_id))

        process_available_batches(
            stream_files(spark, delivery, self.files_per_batch),
            self.warehouse,
            "feeds",
            load_batch,
        )
        return [result for result in results if result]

    def add(self, feeds: Feeds, run_id: str) -> LoadResult | None:
        """Load typed tables as one batch, e.g. to backfill archived reports before streaming."""
        return self._load(lambda run: self._transform(run, side_by_side(feeds)), run_id)

    def _load(
        self, prepare: Callable[[Run], TransformedBatch], run_id: str
    ) -> LoadResult | None:
        return run_load(
            self.warehouse, prepare, self.sites, self.profile, run_id=run_id
        )

    def _transform(self, run: Run, raw_df: DataFrame) -> TransformedBatch:
        extracted = extract(raw_df)
        sales, energy, waste = drop_invalid_waste(extracted.feeds())
        energy = energy.select(*SITE_DAY_KEY, "energy_kwh")
        waste = waste.select(*PRODUCT_DAY_KEY, "category", "waste_kg", "co2_kg")

        def append_reports(table: str, reports: DataFrame, row_count: int) -> None:
            run.create(table, reports.schema)
            if row_count:
                run.append(table, reports, "full_date")

        sale_days, *_ = run_concurrently(
            partial(Periods.of, sales, "full_date"),
            partial(
                append_reports, "energy_reports", energy, extracted.counts.energy_rows
            ),
            partial(
                append_reports, "waste_reports", waste, extracted.counts.waste_rows
            ),
            partial(update_medians, run, waste),
        )
        feeds = Feeds(
            sales,
            run.read("energy_reports", sale_days),
            run.read("waste_reports", sale_days),
        )
        joined = join_feeds(feeds, divisor=self.profile.energy_divisor)
        return TransformedBatch(
            _impute_co2(run, joined), extracted.rejected(), extracted.counts
        )


def _imputation_bucket() -> Column:
    return F.pmod(F.xxhash64("category"), _IMPUTATION_BUCKETS).alias("fill_group")


def _restate_batch(run: Run, batch: DataFrame) -> None:
    new_rows = run.append("feed_rows", batch, "week_start")

    def rejoin_affected_weeks() -> tuple[Periods, DataFrame]:
        weeks = Periods.of(new_rows, "week_start")
        feed_rows = run.read("feed_rows", weeks)
        feeds = Feeds(*(feed_rows.filter(F.col("feed") == feed.name) for feed in FEEDS))
        bucket = F.when(
            F.isnull("co2_kg") & F.isnotnull("category"), _imputation_bucket()
        )
        joined = join_feeds(feeds, match_nulls=False).withColumn("fill_group", bucket)
        return weeks, materialize(joined.select("*", period_start("week")))

    def refresh_medians() -> Periods:
        return Periods.of(
            update_medians(run, new_rows).select(_imputation_bucket()), "fill_group"
        )

    (weeks, joined), changed_buckets = run_concurrently(
        rejoin_affected_weeks, refresh_medians
    )
    missing_co2 = run.replace_periods(
        "awaiting_co2", joined.filter("fill_group IS NOT NULL"), weeks
    )
    stale_rows = run.read("awaiting_co2", changed_buckets).filter(
        ~weeks.condition(joined.schema)
    )
    restated_rows = union_by_name(
        [
            joined.filter("fill_group IS NULL"),
            _impute_co2(run, union_by_name([missing_co2, stale_rows])),
        ]
    )
    run.drop_periods("facts", weeks)
    run.drop_periods("facts", changed_buckets)
    partition_columns = ("week_start", "fill_group")
    run.append(
        "facts",
        to_fact_rows(filter_valid_rows(restated_rows), *partition_columns),
        *partition_columns,
    )


def restate_facts(streams: Feeds, store: TableStore) -> None:
    """Keep ``facts`` equivalent to a full load of all data received from the three streams.

    Each batch rejoins only the affected weeks. New waste reports can also change a median used to
    impute missing CO2 in any week, so imputed facts are partitioned separately, by category, and
    rewritten only when their median changes.
    """
    feeds = drop_invalid_waste(standardize_feeds(streams))
    feed_rows = union_by_name(
        df.withColumn("feed", F.lit(feed.name)) for df, feed in feeds.described()
    )
    columns = ("feed", *SALE_COLUMNS, "category", "waste_kg", "co2_kg", "energy_kwh")
    apply_available_batches(
        feed_rows.select(*columns, period_start("week")), store, "feeds", _restate_batch
    )


def read_restated_facts(store: TableStore) -> DataFrame:
    """Return the facts as of the latest ``restate_facts`` batch."""
    return store.read("facts").select(*DATED_FACT_COLUMNS)
