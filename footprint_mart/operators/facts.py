"""Validate joined rows against warehouse constraints and convert them to fact rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from footprint_mart.functions.dates import timestamp_ntz_literal, period_start
from footprint_mart.functions.numbers import overflows
from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.joins import join_on
from footprint_mart.schemas import DIM_LOCATION, DIM_PRODUCT, MEASURES

# Columns that must be non-null for a joined row to be loaded.
REQUIRED_COLUMNS = (
    "warehouse_id",
    "warehouse_name",
    "product_id",
    "product_name",
    "units_sold",
)
MAX_LENGTH = {
    "warehouse_name": DIM_LOCATION.max_length["warehouse_name"],
    "product_name": DIM_PRODUCT.max_length["product_name"],
    "category": DIM_PRODUCT.max_length["category"],
}
DECIMAL_MEASURES = {
    name: dtype for name, dtype in MEASURES.items() if isinstance(dtype, DecimalType)
}

# These default to zero when no report matched. Null revenue stays null.
ZERO_FILL_COLUMNS = ("co2_kg", "energy_kwh", "waste_kg")

DATED_FACT_COLUMNS = ("full_date", "location_id", "product_id", *MEASURES)


def reject_reason() -> Column:
    """Return the first warehouse constraint that a joined row violates, or null if it is valid."""
    return first_matching_label(
        {f"missing_{name}": F.isnull(name) for name in REQUIRED_COLUMNS}
        | {
            f"{name}_too_long": F.length(name) > limit
            for name, limit in MAX_LENGTH.items()
        }
        | {
            f"{name}_out_of_range": overflows(name, dtype)
            for name, dtype in DECIMAL_MEASURES.items()
        }
    )


def filter_valid_rows(joined: DataFrame) -> DataFrame:
    """Keep the joined rows that satisfy all warehouse constraints."""
    return joined.filter(reject_reason().isNull())


def zero_fill(df: DataFrame) -> DataFrame:
    """Fill missing CO2, energy and waste with 0."""
    return df.fillna(0.0, subset=list(ZERO_FILL_COLUMNS))


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast any measure columns present to their target types; decimals are rounded half-up."""
    measure_columns = [name for name in df.columns if name in MEASURES]
    return df.withColumns(
        {name: F.col(name).cast(MEASURES[name]) for name in measure_columns}
    )


def to_fact_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project valid joined rows to date, location and product ids, measures and ``extra_columns``."""
    facts = cast_measures(zero_fill(df)).withColumnRenamed(
        "warehouse_id", "location_id"
    )
    return facts.select(*DATED_FACT_COLUMNS, *extra_columns)


def with_date_id(df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Resolve ``full_date`` to ``date_id``; a date missing from the dimension fails the job."""
    missing_date_error = F.raise_error(
        F.concat_ws(" ", F.lit("dim_date has no row for"), "full_date")
    )
    joined = join_on(df, dim_date.select("full_date", "date_id"), ["full_date"])
    return joined.withColumn("date_id", F.coalesce("date_id", missing_date_error))


def with_full_date(
    facts: DataFrame, dim_date: DataFrame, how: str = "left"
) -> DataFrame:
    """Resolve ``date_id`` to ``full_date``."""
    return join_on(facts, dim_date.select("date_id", "full_date"), ["date_id"], how)


def with_month(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add ``month_start`` to each fact; null if its date is missing from the dimension."""
    return join_on(
        facts, dim_date.select("date_id", period_start("month")), ["date_id"]
    )


def with_load_timestamp(facts: DataFrame, run_time: datetime) -> DataFrame:
    """Add the load's run timestamp as ``created_at``."""
    return facts.withColumn("created_at", timestamp_ntz_literal(run_time))
