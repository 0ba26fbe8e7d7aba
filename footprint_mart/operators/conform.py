"""Join the three standardised feeds into one row per sale and combination of matching reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import round_half_even
from footprint_mart.operators.cleaning import (
    standardize_and_drop_undated,
    fill_from_medians,
    filter_non_negative,
)
from footprint_mart.operators.joins import (
    multi_skew_join,
    join_nested_keys,
    join_group_aggregates,
)
from footprint_mart.operators.medians import compute_group_medians
from footprint_mart.operators.sieve import BloomFilter
from footprint_mart.runtime import run_concurrently
from footprint_mart.schemas import (
    PRODUCT_DAY_KEY,
    PRODUCTS_PER_SITE,
    QUANTITY,
    SITE_DAY_KEY,
    Feeds,
)

SALE_COLUMNS = (
    "full_date",
    "warehouse_id",
    "warehouse_name",
    "product_id",
    "product_name",
    "units_sold",
    "revenue",
)


def standardize_feeds(feeds: Feeds) -> Feeds:
    """Standardise all three feeds and drop rows without a valid date."""
    return Feeds(
        *(standardize_and_drop_undated(df, feed) for df, feed in feeds.described())
    )


def drop_invalid_waste(feeds: Feeds) -> Feeds:
    """Drop waste reports whose weight is negative or null."""
    return feeds._replace(waste=filter_non_negative(feeds.waste, "waste_kg"))


def _waste_join_input(waste: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    return (
        waste.select(*PRODUCT_DAY_KEY, "category", "waste_kg", "co2_kg"),
        PRODUCT_DAY_KEY,
    )


def _energy_join_input(energy: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    return energy.select(*SITE_DAY_KEY, "energy_kwh"), SITE_DAY_KEY


def join_waste(sales: DataFrame, waste: DataFrame) -> DataFrame:
    """Left join category, waste and CO2 to sales. A sale fans out to one row per matching report."""
    return multi_skew_join(sales, _waste_join_input(waste), match_nulls=True)


def join_energy(sales: DataFrame, energy: DataFrame) -> DataFrame:
    """Left join unallocated daily warehouse readings. A sale fans out to one row per reading."""
    return multi_skew_join(sales, _energy_join_input(energy), match_nulls=True)


def allocate_energy(
    df: DataFrame, divisor: int | None = PRODUCTS_PER_SITE
) -> DataFrame:
    """Allocate a share of the warehouse's reading to each row, rounded to four decimal places.

    With ``divisor=None`` the reading is divided by the actual row count for its warehouse and
    date, so that the shares sum to the reading.
    """
    if divisor is None:
        row_counts = df.groupBy(*SITE_DAY_KEY).agg(F.count("*").alias("_divisor"))
        df = join_group_aggregates(df, row_counts, SITE_DAY_KEY, match_nulls=True)
    else:
        df = df.withColumn("_divisor", F.lit(divisor))
    allocated_kwh = round_half_even(F.expr("energy_kwh / _divisor"), QUANTITY.scale)
    return df.withColumn("energy_kwh", allocated_kwh).drop("_divisor")


def join_feeds(
    feeds: Feeds, *, divisor: int | None = PRODUCTS_PER_SITE, match_nulls: bool = True
) -> DataFrame:
    """Left join standardised sales to waste and energy without imputation, preserving every sale."""
    sales = feeds.sales.select(
        *SALE_COLUMNS, *{"row_id"}.intersection(feeds.sales.columns)
    )
    join_inputs = _waste_join_input(feeds.waste), _energy_join_input(feeds.energy)
    return allocate_energy(
        join_nested_keys(sales, *join_inputs, match_nulls=match_nulls), divisor
    )


def _prefilter_reports(feeds: Feeds) -> Feeds:
    """Use Bloom filters to drop reports that match no sale; false positives may remain."""
    energy, waste = run_concurrently(
        lambda: BloomFilter.of(feeds.sales, SITE_DAY_KEY).keep(feeds.energy),
        lambda: BloomFilter.of(feeds.sales, PRODUCT_DAY_KEY).keep(feeds.waste),
    )
    return feeds._replace(energy=energy, waste=waste)


def join_and_fill(
    feeds: Feeds,
    *,
    divisor: int | None = PRODUCTS_PER_SITE,
    match_nulls: bool = True,
    few_sales: bool = False,
) -> DataFrame:
    """Join standardised feeds and impute missing CO2 with the category median.

    Medians are computed before the join, so each report counts once regardless of how many sales
    it matches. ``few_sales`` prefilters unmatched reports to keep them out of the join shuffle.
    """
    feeds_to_join = _prefilter_reports(feeds) if few_sales else feeds
    joined, medians = run_concurrently(
        lambda: join_feeds(feeds_to_join, divisor=divisor, match_nulls=match_nulls),
        lambda: compute_group_medians(feeds.waste, ["category"], "co2_kg"),
    )
    return fill_from_medians(joined, medians, "category", "co2_kg").drop("imputed")


def conform(feeds: Feeds, *, divisor: int | None = PRODUCTS_PER_SITE) -> DataFrame:
    """Transform raw feeds: standardise, drop invalid waste, join, allocate energy and impute CO2."""
    return join_and_fill(drop_invalid_waste(standardize_feeds(feeds)), divisor=divisor)
