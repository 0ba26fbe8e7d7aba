"""Reports on the source meter readings, since each fact row stores only a fifth of a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.operators.cleaning import (
    get_latest_daily_readings,
    standardize_and_drop_undated,
    filter_non_negative,
)
from footprint_mart.operators.joins import join_on, lookup_with_default
from footprint_mart.operators.picking import max_row_per_key
from footprint_mart.runtime import materialize, union_by_name
from footprint_mart.schemas import (
    ENERGY,
    PRODUCT_DAY_KEY,
    SALES,
    SITE_DAY_KEY,
    UNKNOWN_LOCATION,
)


def allocate_energy_conserved(sales: DataFrame, energy: DataFrame) -> DataFrame:
    """Allocate each daily reading to the products sold, evenly and by units, preserving the total.

    A reading on a day without sales is allocated in full to a null product.
    """
    product_units = materialize(
        standardize_and_drop_undated(sales, SALES)
        .dropna(subset=list(PRODUCT_DAY_KEY))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(F.expr("sum(greatest(units_sold, 0)) AS units"))
    )
    site_day_totals = product_units.groupBy(*SITE_DAY_KEY).agg(
        F.count("*").alias("products"), F.sum("units").alias("all_units")
    )
    readings = materialize(
        join_on(
            get_latest_daily_readings(energy, allow_negative=True),
            site_day_totals,
            SITE_DAY_KEY,
        )
    )
    allocated = join_on(product_units, readings, SITE_DAY_KEY, "inner").selectExpr(
        *PRODUCT_DAY_KEY,
        "energy_kwh / products AS even_kwh",
        "energy_kwh * if(all_units > 0, units / all_units, 1 / products) AS weighted_kwh",
    )
    unmatched = readings.filter("products IS NULL").selectExpr(
        *SITE_DAY_KEY, "energy_kwh AS even_kwh", "energy_kwh AS weighted_kwh"
    )
    return union_by_name([allocated, unmatched])


def energy_gap_fill(energy: DataFrame) -> DataFrame:
    """Return a daily series per warehouse, filling missing days by linear interpolation."""
    # Readings are deduplicated per warehouse and day, so the date range bounds each partition.
    date_window = Window.partitionBy("warehouse_name").orderBy("full_date")
    intervals = get_latest_daily_readings(energy).withColumns(
        {
            "span": F.datediff(F.lead("full_date").over(date_window), "full_date"),
            "next_kwh": F.lead("energy_kwh").over(date_window),
        }
    )
    days = intervals.withColumn(
        "step", F.expr("explode(sequence(0, coalesce(span, 1) - 1))")
    )
    return days.selectExpr(
        "warehouse_name",
        "date_add(full_date, step) AS full_date",
        "energy_kwh + if(step = 0, 0, (next_kwh - energy_kwh) * (step / span)) AS energy_kwh",
        "step > 0 AS estimated",
    )


def solar_share_by_region(energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the monthly solar share per region, based on readings with a valid ``solar_pct``."""
    valid_readings = (
        filter_non_negative(standardize_and_drop_undated(energy, ENERGY), "energy_kwh")
        .filter("warehouse_name IS NOT NULL")
        .withColumn(
            "solar_pct", F.expr("if(solar_pct BETWEEN 0 AND 100, solar_pct, NULL)")
        )
    )
    latest_readings = max_row_per_key(
        valid_readings, SITE_DAY_KEY, ["received_at", "energy_kwh", "solar_pct"]
    )
    return (
        lookup_with_default(latest_readings, sites, "warehouse_name", UNKNOWN_LOCATION)
        .groupBy("region", period_start("month"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(energy_kwh) AS energy_kwh"),
            F.expr("sum(if(solar_pct IS NULL, 0, energy_kwh)) AS rated_kwh"),
            F.expr("sum(zeroifnull(energy_kwh * solar_pct / 100)) AS solar_kwh"),
        )
        .withColumn("solar_share", F.try_divide("solar_kwh", "rated_kwh"))
    )
