"""Per-feed data quality checks on dates, values and delivery lag."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.dates import parse_date
from footprint_mart.functions.numbers import overflows
from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.cleaning import (
    WASTE_REPORT_COLUMNS,
    standardize_and_drop_undated,
    nullify_non_finite_measures,
    standardize,
    get_valid_rows,
    get_valid_waste_reports,
    restore_feed_column_names,
)
from footprint_mart.operators.constraints import count_violations
from footprint_mart.operators.facts import (
    DECIMAL_MEASURES,
    MAX_LENGTH,
    REQUIRED_COLUMNS,
)
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.medians import compute_group_medians
from footprint_mart.runtime import (
    materialize,
    union_by_name,
    run_concurrently,
    write_measured,
)
from footprint_mart.schemas import ENERGY, PRODUCTS_PER_SITE, SALES, WASTE, Feed, Feeds
from footprint_mart.sources.store import TableStore

# Scales the median absolute deviation (MAD) to the standard deviation for normal data.
MAD_TO_SIGMA = 1.4826

_BOUND_SLACK_KG = 1e-9


def profile_date_strings(feeds: Feeds) -> DataFrame:
    """Return each feed's distinct date strings with the parsed date and an ambiguity flag.

    Strings are grouped first, so each is parsed once. A day-first string is ``ambiguous`` if
    parsing it as month-first would silently produce a different date.
    """

    def profile_feed(df: DataFrame, feed: Feed) -> DataFrame:
        parsed_date = parse_date("date_text", feed.date_pattern)
        is_ambiguous = F.coalesce(
            parsed_date != parse_date("date_text", "M/d/yyyy"), F.lit(False)
        )
        return (
            df.groupBy(F.col(feed.date_column).alias("date_text"))
            .agg(F.count("*").alias("row_count"))
            .select(
                F.lit(feed.name).alias("feed"),
                "date_text",
                parsed_date.alias("full_date"),
                "row_count",
                is_ambiguous.alias("ambiguous"),
            )
        )

    return union_by_name(profile_feed(*pair) for pair in feeds.described())


def quarantine_waste(waste: DataFrame, store: TableStore) -> dict[str, int]:
    """Split the waste feed into the tables ``usable_waste`` and ``quarantined_waste``.

    Returns the number of quarantined rows by reason (``negative`` or ``missing``).
    """
    reasons = {"negative": F.col("waste_kg") < 0, "missing": F.isnull("waste_kg")}
    labeled = nullify_non_finite_measures(waste, WASTE).withColumn(
        "reason", first_matching_label(reasons)
    )
    quarantined = labeled.filter("reason IS NOT NULL").hint("rebalance")
    counts_expr = (
        "struct(" + ", ".join(f"count_if(reason = '{r}') AS {r}" for r in reasons) + ")"
    )
    run = store.begin()
    _, (_, counts) = run_concurrently(
        partial(run.replace, "usable_waste", get_valid_rows(labeled)),
        partial(
            write_measured,
            quarantined,
            counts_expr,
            partial(run.replace, "quarantined_waste"),
        ),
    )
    run.publish()
    return counts.asDict()


def _feed_rules(feed: Feed) -> dict[tuple[str, str], Column]:
    """Return the violation conditions for a standardized feed, keyed by (column, rule)."""
    columns = feed.columns
    measures = {name: F.col(name) for name in DECIMAL_MEASURES if name in columns}
    if feed is ENERGY:
        measures["energy_kwh"] /= PRODUCTS_PER_SITE
    return (
        {(feed.date_column, "valid_date"): F.isnull("full_date")}
        | {
            (name, "not_null"): F.isnull(name)
            for name in REQUIRED_COLUMNS
            if name in columns
        }
        | {
            (n, "max_length"): F.length(n) > limit
            for n, limit in MAX_LENGTH.items()
            if n in columns
        }
        | {
            (n, "in_range"): overflows(value, DECIMAL_MEASURES[n])
            for n, value in measures.items()
        }
    )


def count_feed_violations(feeds: Feeds) -> DataFrame:
    """Count the feed rows that would violate each data warehouse constraint."""
    names_per_id = (
        feeds.sales.groupBy("warehouse_id", "warehouse_name")
        .agg(F.count("*").alias("row_count"))
        .groupBy("warehouse_id")
        .agg(
            F.count("warehouse_name").alias("names"),
            F.sum("row_count").alias("row_count"),
        )
    )
    name_conflicts = names_per_id.selectExpr(
        f"'{SALES.name}' AS feed",
        "'warehouse_id' AS column_name",
        "'one_name' AS rule",
        "zeroifnull(sum(if(warehouse_id IS NOT NULL AND names > 1, row_count, 0))) AS violations",
        "zeroifnull(sum(row_count)) AS rows_checked",
    )
    feed_violations = [
        count_violations(standardize(df, feed), _feed_rules(feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for df, feed in feeds.described()
    ]
    return union_by_name([*feed_violations, name_conflicts])


def summarize_delivery_lag(feeds: Feeds, allowed_lag_days: int = 1) -> DataFrame:
    """Summarize the lag in days from event date to arrival, per feed and warehouse."""
    lags = union_by_name(
        standardize_and_drop_undated(df, feed).select(
            F.lit(feed.name).alias("feed"),
            "warehouse_name",
            "full_date",
            F.datediff(F.col("received_at").cast("date"), "full_date").alias("lag"),
        )
        for df, feed in feeds.described()
    )
    return lags.groupBy("feed", "warehouse_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("lag") > allowed_lag_days).alias("late_rows"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.max("full_date").alias("last_day"),
    )


def check_emission_factors(
    waste: DataFrame, factors: DataFrame, tolerance: float = 0.2
) -> DataFrame:
    """Compare each report's CO2 with its waste multiplied by the category's emission factor."""
    valid_reports = restore_feed_column_names(get_valid_waste_reports(waste), WASTE)
    reported = F.col("co2_kg")
    expected = F.col("waste_kg") * F.col("factor")
    status = first_matching_label(
        {
            "no_factor": F.isnull("factor"),
            "not_reported": reported.isNull(),
            "low": reported < expected * (1 - tolerance) - _BOUND_SLACK_KG,
            "high": reported > expected * (1 + tolerance) + _BOUND_SLACK_KG,
        },
        "ok",
    )
    return join_on(valid_reports, factors, ["category"]).select(
        *WASTE_REPORT_COLUMNS, expected.alias("expected_co2_kg"), status.alias("status")
    )


def find_energy_outliers(
    energy: DataFrame, threshold: float = 3.5, min_readings: int = 10
) -> DataFrame:
    """Return readings whose absolute modified z-score, per warehouse, exceeds ``threshold``."""
    site_key = ["warehouse_name"]
    readings = materialize(
        standardize_and_drop_undated(energy, ENERGY)
        .select(*site_key, "full_date", "energy_kwh")
        .dropna()
    )
    medians = compute_group_medians(
        readings, site_key, "energy_kwh", "median_kwh", min_rows=min_readings
    )
    with_median = readings.join(medians, site_key)
    deviation = F.col("energy_kwh") - F.col("median_kwh")
    return (
        with_median.join(
            compute_group_medians(with_median, site_key, F.abs(deviation), "mad_kwh"),
            site_key,
        )
        .withColumn("score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("mad_kwh")))
        .filter(F.abs("score") > threshold)
    )
