"""Streaming jobs that keep tables up to date despite late or out-of-order rows.

Each job processes the available files, updates its table and stops; the next run resumes from
its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.dates import parse_date, period_start
from footprint_mart.functions.numbers import total
from footprint_mart.operators.cleaning import (
    standardize_and_drop_undated,
    nullify_non_finite_measures,
)
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.picking import max_row_per_key
from footprint_mart.operators.star import StarSchema
from footprint_mart.schemas import ENERGY, SALES, WASTE
from footprint_mart.sources.store import Run, TableStore, materialize_with_periods
from footprint_mart.streaming.batches import apply_available_batches, merge_periods

DISTINCT_SALES = "distinct_sales"
CURRENT_READINGS = "current_readings"
WASTE_QUALITY = "waste_quality"
DASHBOARD_TOTALS = "dashboard_totals"

_UNDATED_BUCKETS = 64


def deduplicate_sales(sales: DataFrame, store: TableStore) -> None:
    """Append each distinct sales record to ``distinct_sales`` the first time that it appears.

    Copies have the same date, so a batch is compared only with the stored weeks that it touches.
    Undated records are spread over sections of their own by a hash, and looked up likewise.
    """
    week = F.trunc(parse_date(SALES.date_column, SALES.date_pattern), "week")
    bucket = F.pmod(F.xxhash64(*SALES.columns), _UNDATED_BUCKETS)
    partition_key = F.coalesce(
        week.cast("string"), F.concat(F.lit("undated-"), bucket)
    ).alias("section")

    def append_new_records(run: Run, batch: DataFrame) -> None:
        distinct_df = batch.distinct().select("*", partition_key)
        records, partitions = materialize_with_periods(distinct_df, "section")
        if DISTINCT_SALES in run:
            existing_df = run.read(DISTINCT_SALES, partitions)
            records = join_on(
                records, existing_df, SALES.columns, "left_anti", match_nulls=True
            )
        run.append(DISTINCT_SALES, records, "section")

    records = nullify_non_finite_measures(sales, SALES).select(*SALES.columns)
    apply_available_batches(records, store, DISTINCT_SALES, append_new_records)


def upsert_readings(energy: DataFrame, store: TableStore) -> None:
    """Upsert the most recently received reading per warehouse and day into ``current_readings``."""

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df,
            ["week_start", "warehouse_name", "full_date"],
            ["received_at", "energy_kwh", "solar_pct"],
            F.sum("versions").alias("versions"),
        )

    def merge_batch(run: Run, batch: DataFrame) -> None:
        merge_periods(run, CURRENT_READINGS, batch, "week_start", get_latest_readings)

    readings = (
        standardize_and_drop_undated(energy, ENERGY)
        .filter("warehouse_name IS NOT NULL")
        .drop("city", "notes")
        .select("*", period_start("week"), F.lit(1).alias("versions"))
    )
    apply_available_batches(readings, store, CURRENT_READINGS, merge_batch)


def watch_waste_quality(
    waste: DataFrame, store: TableStore, min_rows: int = 10, alert_percent: int = 10
) -> None:
    """Count invalid weights per warehouse and week in ``waste_quality``, and flag high rates."""
    count_conditions = {
        "row_count": F.lit(True),
        "negative_rows": F.col("waste_kg") < 0,
        "missing_waste_rows": F.isnull("waste_kg"),
        "missing_co2_rows": F.isnull("co2_kg"),
    }
    row_count = F.col("row_count")
    invalid_count = F.col("negative_rows") + F.col("missing_waste_rows")
    alert = (row_count >= min_rows) & (invalid_count * 100 > row_count * alert_percent)

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("wh_name", "week_start").agg(
            *(F.sum(n).alias(n) for n in count_conditions)
        )
        return totals.withColumn("alert", alert)

    def merge_batch(run: Run, batch: DataFrame) -> None:
        merge_periods(run, WASTE_QUALITY, batch, "week_start", aggregate_counts)

    quality_flags = standardize_and_drop_undated(waste, WASTE).select(
        F.col("warehouse_name").alias("wh_name"),
        period_start("week"),
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    apply_available_batches(quality_flags, store, WASTE_QUALITY, merge_batch)


def maintain_dashboard_totals(star: StarSchema, store: TableStore) -> None:
    """Add the streaming ``star.facts`` to the monthly aggregates in ``dashboard_totals``."""
    measures = ("revenue", "co2_kg")

    def aggregate_totals(totals: DataFrame) -> DataFrame:
        grouped = totals.groupBy("month_start", "region", "warehouse_name", "category")
        return grouped.agg(F.sum("facts").alias("facts"), *map(total, measures))

    def merge_batch(run: Run, batch: DataFrame) -> None:
        totals = star._replace(facts=batch).totals([period_start("month")], measures)
        merge_periods(run, DASHBOARD_TOTALS, totals, "month_start", aggregate_totals)

    facts = star.facts.select("date_id", "location_id", "product_id", *measures)
    apply_available_batches(facts, store, DASHBOARD_TOTALS, merge_batch)
