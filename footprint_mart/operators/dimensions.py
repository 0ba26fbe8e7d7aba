"""Build the location, product and date dimensions. Dimension loads are insert-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.dates import calendar_attributes
from footprint_mart.operators.joins import (
    join_on,
    lookup_known_only,
    lookup_with_default,
)
from footprint_mart.operators.picking import first_per_key
from footprint_mart.schemas import (
    DEFAULT_COUNTRY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    UNKNOWN_LOCATION,
)


def find_new_members(members: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the members whose key is not in the existing dimension."""
    return join_on(members, existing_df.select(key), [key], "left_anti")


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key value, or 0 for an empty table."""
    return df.agg(F.zeroifnull(F.max(key))).first()[0]


def sightings(joined: DataFrame) -> DataFrame:
    """Aggregate joined rows into the input for all three dimensions in a single scan.

    Rows flagged ``is_first`` hold the earliest date for each distinct combination of ids, names
    and category. The remaining rows hold the distinct sales dates for each warehouse id.
    """
    member_columns = [
        "warehouse_id",
        "warehouse_name",
        "product_id",
        "product_name",
        "category",
    ]
    grouped = joined.withColumn("day", F.col("full_date")).groupingSets(
        [member_columns, ["warehouse_id", "day"]], *member_columns, "day"
    )
    min_dates = grouped.agg(F.min("full_date").alias("full_date"))
    return min_dates.select(
        *member_columns, "full_date", F.isnull("day").alias("is_first")
    )


def _to_location_rows(members: DataFrame, country: str) -> DataFrame:
    locations = members.withColumns(
        {"location_id": F.col("warehouse_id"), "country": F.lit(country)}
    )
    return locations.select(*DIM_LOCATION.columns)


def build_all_locations(
    sales: DataFrame, sites: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Build one location per warehouse id from its earliest name; lookup misses default to Unknown."""
    first_sales = first_per_key(
        sales, ["warehouse_id"], ["full_date", "warehouse_name"]
    )
    enriched_df = lookup_with_default(
        first_sales, sites, "warehouse_name", UNKNOWN_LOCATION
    )
    return _to_location_rows(enriched_df, country)


def build_listed_locations(
    sales: DataFrame, sites: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Build one location per warehouse id that has the earliest sale for a name in ``sites``."""
    first_sales = first_per_key(
        sales, ["warehouse_name"], ["full_date", "warehouse_id"]
    )
    matched_df = lookup_known_only(first_sales, sites, "warehouse_name")
    deduplicated_df = first_per_key(
        matched_df, ["warehouse_id"], ["warehouse_name", "city", "region"]
    )
    return _to_location_rows(deduplicated_df, country)


def products(joined: DataFrame, *, prefer_known_category: bool = False) -> DataFrame:
    """Build one product per id, using the name and category of its earliest joined row.

    That row is used even if it matched no waste report and so has a null category, unless
    ``prefer_known_category`` is set, which sorts such rows last.
    """
    order_by = ["full_date", "warehouse_id", "product_name", "category"]
    if prefer_known_category:
        joined = joined.withColumn("uncategorised", F.isnull("category"))
        order_by.insert(0, "uncategorised")
    first_rows = first_per_key(joined, ["product_id"], order_by)
    return first_rows.withColumn("subcategory", F.lit(None).cast("string")).select(
        *DIM_PRODUCT.columns
    )


def get_distinct_dates(rows: DataFrame) -> DataFrame:
    """Return the distinct ``full_date`` values."""
    return rows.select("full_date").distinct()


def build_new_dates(sales: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Build rows for new dates, assigning surrogate keys in date order after the current maximum."""
    new_dates = find_new_members(get_distinct_dates(sales), existing_df, "full_date")
    max_date_id = existing_df.agg(F.zeroifnull(F.max("date_id"))).scalar()
    # The unpartitioned window runs in one task, but holds at most one row per calendar date.
    date_id = max_date_id + F.row_number().over(Window.orderBy("full_date"))
    return new_dates.withColumns({"date_id": date_id, **calendar_attributes()}).select(
        *DIM_DATE.columns
    )
