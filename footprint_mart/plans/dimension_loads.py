"""Load a single dimension before the facts. Each job returns the updated dimension."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators import dimensions
from footprint_mart.operators.cleaning import (
    standardize_and_drop_undated,
    get_valid_waste_reports,
)
from footprint_mart.operators.conform import join_waste
from footprint_mart.operators.facts import MAX_LENGTH
from footprint_mart.plans.load import insert_members
from footprint_mart.runtime import union_by_name
from footprint_mart.schemas import DIM_DATE, DIM_LOCATION, DIM_PRODUCT, SALES, Table
from footprint_mart.sources.store import TableStore


def _filter_by_max_length(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.zeroifnull(F.length(column)) <= MAX_LENGTH[column])


def candidates(sales_df: DataFrame, entity: str) -> DataFrame:
    """Return dated sales with a ``warehouse`` or ``product`` id and a name of valid length."""
    non_null_df = standardize_and_drop_undated(sales_df, SALES).dropna(
        subset=[f"{entity}_id", f"{entity}_name"]
    )
    return _filter_by_max_length(non_null_df, f"{entity}_name")


def _extend_dimension(
    warehouse: TableStore, table: Table, build_members: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    run = warehouse.begin()
    existing_df = run.read(table.name)
    inserted_df = insert_members(run, table, build_members(existing_df))
    run.publish()
    return existing_df.withColumn("is_new", F.lit(False)).union(
        inserted_df.withColumn("is_new", F.lit(True))
    )


def load_locations(
    warehouse: TableStore, sales_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Insert new warehouse ids, defaulting to Unknown for those missing from the site lookup."""
    locations_df = dimensions.build_all_locations(
        candidates(sales_df, "warehouse"), sites_df
    )
    return _extend_dimension(warehouse, DIM_LOCATION, lambda _: locations_df)


def load_listed_locations(
    warehouse: TableStore, sales_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Insert only warehouses in the lookup. ``status`` is stored, added, or left_out (other ids)."""
    candidates_df = candidates(sales_df, "warehouse")
    dim_df = _extend_dimension(
        warehouse,
        DIM_LOCATION,
        lambda _: dimensions.build_listed_locations(candidates_df, sites_df),
    )
    ids_df = candidates_df.selectExpr("warehouse_id AS location_id").distinct()
    unmatched_df = dimensions.find_new_members(ids_df, dim_df, "location_id")
    status = first_matching_label(
        {"left_out": F.isnull("is_new"), "added": F.col("is_new")}, "stored"
    )
    return (
        union_by_name([dim_df, unmatched_df])
        .withColumn("status", status)
        .drop("is_new")
    )


def load_products(
    warehouse: TableStore, sales_df: DataFrame, waste_df: DataFrame
) -> DataFrame:
    """Insert each new product id, taking the category from the waste report on its first sale."""
    reports_df = get_valid_waste_reports(waste_df)
    joined_df = _filter_by_max_length(
        join_waste(candidates(sales_df, "product"), reports_df), "category"
    )
    return _extend_dimension(
        warehouse, DIM_PRODUCT, lambda _: dimensions.products(joined_df)
    )


def load_dates(warehouse: TableStore, sales_df: DataFrame) -> DataFrame:
    """Insert new sales dates without filling gaps in the calendar."""
    dated_df = standardize_and_drop_undated(sales_df, SALES)
    return _extend_dimension(
        warehouse,
        DIM_DATE,
        lambda existing_df: dimensions.build_new_dates(dated_df, existing_df),
    )
