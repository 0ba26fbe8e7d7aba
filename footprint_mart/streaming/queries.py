"""Run each streaming job by replaying a data folder's tables in arrival order.

The job is restarted for every delivery, so every run after the first resumes from a checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footprint_mart.plans.summaries import facts_after_key
from footprint_mart.plans.warehouse import shallow_clone
from footprint_mart.runtime import scratch_dir, run_concurrently
from footprint_mart.schemas import ENERGY, SALES, WASTE, Feeds
from footprint_mart.sources.csv_files import Delivery, write_feed
from footprint_mart.sources.store import scratch_store
from footprint_mart.sources.tables import DataFolder
from footprint_mart.streaming import current_tables, loads
from footprint_mart.streaming.batches import split_into_ranges
from footprint_mart.streaming.matching import MATCHES_TABLE, WasteMatcher
from footprint_mart.streaming.silence import InactivityDetector

NUM_DELIVERIES = 3


def _replay(
    tables: Sequence[DataFrame], order: str = "received_at"
) -> Iterator[list[DataFrame]]:
    """Write the tables to input directories slice by slice, yielding their streams after each."""
    spark = tables[0].sparkSession
    input_dirs = [scratch_dir(spark, "inbox") for _ in tables]
    for slices in split_into_ranges(tables, order, NUM_DELIVERIES):
        deliveries = list(zip(slices, input_dirs))
        run_concurrently(
            *(partial(df.write.parquet, path, "append") for df, path in deliveries)
        )
        yield [
            spark.readStream.schema(df.schema).parquet(path) for df, path in deliveries
        ]


def stream_late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate facts as all three feeds stream in, and return the final fact table."""
    store = scratch_store(spark)
    for streams in _replay(DataFolder(spark, data_dir).feeds()):
        loads.restate_facts(Feeds(*streams), store)
    return loads.read_restated_facts(store)


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales records, regardless of how often or how late they are resent."""
    store = scratch_store(spark)
    for (sales,) in _replay([DataFolder(spark, data_dir).feed(SALES)]):
        current_tables.deduplicate_sales(sales, store)
    return store.read(current_tables.DISTINCT_SALES).select(*SALES.columns)


def stream_latest_energy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest meter reading per warehouse and day as corrections arrive."""
    store = scratch_store(spark)
    for (energy,) in _replay([DataFolder(spark, data_dir).feed(ENERGY)]):
        current_tables.upsert_readings(energy, store)
    return store.read(current_tables.CURRENT_READINGS).select(
        "warehouse_name",
        "full_date",
        "energy_kwh",
        "solar_pct",
        "received_at",
        "versions",
    )


def stream_waste_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag warehouses with a high weekly rate of negative or missing weights."""
    store = scratch_store(spark)
    for (waste,) in _replay([DataFolder(spark, data_dir).feed(WASTE)]):
        current_tables.watch_waste_quality(waste, store)
    return store.read(current_tables.WASTE_QUALITY)


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's monthly totals as loads append facts."""
    star = DataFolder(spark, data_dir).star()
    store = scratch_store(spark)
    for (facts,) in _replay([star.facts], "fact_id"):
        current_tables.maintain_dashboard_totals(star._replace(facts=facts), store)
    return store.read(current_tables.DASHBOARD_TOTALS)


def stream_sales_waste_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to waste reports that arrive within a week, keeping unmatched sales."""
    data = DataFolder(spark, data_dir)
    matcher = WasteMatcher(scratch_store(spark))
    for sales, waste in _replay([data.feed(SALES), data.feed(WASTE)]):
        matcher.run(sales, waste)
    matcher.close()
    return matcher.store.read(MATCHES_TABLE)


def stream_meter_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect warehouses that send no energy readings for more than two days."""
    detector = InactivityDetector(scratch_store(spark))
    for (energy,) in _replay([DataFolder(spark, data_dir).feed(ENERGY)]):
        detector.run(energy)
    return detector.silences()
