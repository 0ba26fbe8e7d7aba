"""Standardise feed columns and dates, quarantine invalid rows, and impute missing values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.dates import parse_date
from footprint_mart.functions.numbers import finite_or_null
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.medians import compute_group_medians
from footprint_mart.operators.picking import max_row_per_key
from footprint_mart.runtime import union_by_name
from footprint_mart.schemas import (
    DOUBLE,
    ENERGY,
    FEEDS,
    SITE_DAY_KEY,
    WASTE,
    Feed,
    Feeds,
)

# The waste feed's source columns, with the parsed date in place of the raw one.
WASTE_REPORT_COLUMNS = ("full_date", *WASTE.columns[1:])


def nullify_non_finite_measures(rows: DataFrame, feed: Feed) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return rows.withColumns(
        {c.name: finite_or_null(c.name) for c in feed.schema if c.dataType == DOUBLE}
    )


def standardize(rows: DataFrame, feed: Feed) -> DataFrame:
    """Apply shared column names, nullify non-finite measures and parse ``full_date`` (null if invalid)."""
    return (
        nullify_non_finite_measures(rows, feed)
        .withColumn("full_date", parse_date(feed.date_column, feed.date_pattern))
        .withColumnsRenamed(feed.shared_names)
    )


def standardize_and_drop_undated(rows: DataFrame, feed: Feed) -> DataFrame:
    """Standardise a feed and drop rows without a valid date."""
    return standardize(rows, feed).filter("full_date IS NOT NULL")


def restore_feed_column_names(rows: DataFrame, feed: Feed) -> DataFrame:
    """Rename shared columns back to the feed's source column names."""
    return rows.withColumnsRenamed(
        {shared: source for source, shared in feed.shared_names.items()}
    )


def to_json_record(*columns: str) -> Column:
    """Serialise columns to a JSON string, the storage format for quarantined rows."""
    return F.expr(
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    )


def side_by_side(feeds: Feeds) -> DataFrame:
    """Union typed feeds into the text readers' output schema: ``feed`` plus ``UNIFIED_FEED_SCHEMA``."""
    return union_by_name(
        nullify_non_finite_measures(rows, feed)
        .withColumnsRenamed(feed.shared_names)
        .withColumn("feed", F.lit(feed.name))
        .selectExpr("*", "string(NULL) AS reason", "string(NULL) AS record")
        for rows, feed in feeds.described()
    )


def _case_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in FEEDS)
    )


def parse_feed_date() -> Column:
    """Parse ``date_text`` using the date pattern of the row's ``feed``; null if invalid."""
    return _case_by_feed(lambda feed: parse_date("date_text", feed.date_pattern))


def flag_invalid_rows(unified_df: DataFrame) -> DataFrame:
    """Parse ``full_date`` for rows of any feed, setting ``reason`` and ``record`` where it is null.

    Rows already flagged by a reader keep their original reason.
    """
    is_undated = F.isnull("full_date")
    json_record = _case_by_feed(
        lambda feed: to_json_record(*feed.shared_names.values())
    )
    return unified_df.withColumn("full_date", parse_feed_date()).withColumns(
        {
            "reason": F.coalesce("reason", F.when(is_undated, "undated")),
            "record": F.coalesce("record", F.when(is_undated, json_record)),
        }
    )


def get_valid_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return flagged_df.filter("reason IS NULL").drop("reason", "record")


def get_rejected_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation as ``origin`` (the feed), ``reason`` and ``record``."""
    return flagged_df.filter("reason IS NOT NULL").selectExpr(
        "feed AS origin", "reason", "record"
    )


def negative_rows(rows: DataFrame, measure: str) -> DataFrame:
    """Return rows with a negative measure. Zero and null are not treated as anomalies."""
    return rows.filter(F.col(measure) < 0)


def filter_non_negative(rows: DataFrame, measure: str) -> DataFrame:
    """Keep rows with a non-negative measure; this also drops rows where it is null."""
    return rows.filter(F.col(measure) >= 0)


def get_valid_waste_reports(waste: DataFrame) -> DataFrame:
    """Standardise the raw waste feed and keep rows with a valid date and a non-negative weight."""
    return filter_non_negative(standardize_and_drop_undated(waste, WASTE), "waste_kg")


def fill_from_medians(
    rows: DataFrame, medians: DataFrame, group_key: str, measure: str
) -> DataFrame:
    """Impute a null measure with its group's ``median`` and flag those rows as ``imputed``."""
    imputed_columns = {
        measure: F.coalesce(measure, "median"),
        "imputed": F.isnull(measure) & F.isnotnull("median"),
    }
    return (
        join_on(rows, medians, [group_key]).withColumns(imputed_columns).drop("median")
    )


def fill_with_group_median(rows: DataFrame, group_key: str, measure: str) -> DataFrame:
    """Impute a null measure with the exact median of its group.

    The measure stays null if the group key is null or the group has no non-null values.
    """
    return fill_from_medians(
        rows, compute_group_medians(rows, [group_key], measure), group_key, measure
    )


def latest_versions(rows: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate to the feed's grain, keeping the latest row and breaking ties by greatest values.

    Rows without ``received_at``, such as those from a single batch, are tied on arrival time.
    """
    tiebreak_columns = [
        name
        for name in feed.shared_names.values()
        if name not in (*feed.grain, "date_text")
    ]
    arrival_columns = ["received_at"] if "received_at" in rows.columns else []
    return max_row_per_key(rows, feed.grain, [*arrival_columns, *tiebreak_columns])


def get_latest_daily_readings(
    energy: DataFrame, *, allow_negative: bool = False
) -> DataFrame:
    """Return the latest meter reading per named warehouse and date, breaking ties by highest value."""
    readings = standardize_and_drop_undated(energy, ENERGY).dropna(
        subset=["warehouse_name", "energy_kwh"]
    )
    if not allow_negative:
        readings = filter_non_negative(readings, "energy_kwh")
    return max_row_per_key(readings, SITE_DAY_KEY, ["received_at", "energy_kwh"]).drop(
        "received_at"
    )
