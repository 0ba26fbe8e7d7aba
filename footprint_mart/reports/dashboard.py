"""The three dashboard views and the KPI rollup used for drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.functions.numbers import total
from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.star import StarSchema
from footprint_mart.schemas import MEASURES


def co2_trend_by_region(star: StarSchema) -> DataFrame:
    """Monthly CO2 per region."""
    monthly_totals = star.totals(["year", "month"], ["co2_kg"])
    return monthly_totals.groupBy("region", "year", "month").agg(total("co2_kg"))


def revenue_by_warehouse(star: StarSchema) -> DataFrame:
    """Return total revenue per warehouse name, combining ids that share a name."""
    return star.totals([], ["revenue"]).groupBy("warehouse_name").agg(total("revenue"))


def co2_by_category(star: StarSchema) -> DataFrame:
    """Return total CO2 per category, ranked from highest to lowest."""
    category_totals = (
        star.totals([], ["co2_kg"]).groupBy("category").agg(total("co2_kg"))
    )
    # The unpartitioned window runs in a single task, but there is only one row per category.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("co2_kg")))
    return category_totals.withColumn("emitter_rank", rank)


def build_dashboard_views(extract: DataFrame) -> DataFrame:
    """Build all three views in one scan of the flat extract, as ``view_name``, group and ``total``."""
    unpivoted = extract.selectExpr("""stack(3,
            'co2_trend_by_region',  region,         year, month, CAST(co2_kg AS DECIMAL(14, 4)),
            'revenue_by_warehouse', warehouse_name, NULL, NULL,  CAST(revenue AS DECIMAL(14, 4)),
            'co2_by_category',      category,       NULL, NULL,  CAST(co2_kg AS DECIMAL(14, 4))
        ) AS (view_name, label, year, month, amount)""")
    grouped = unpivoted.groupBy("view_name", "label", "year", "month")
    return grouped.agg(F.sum("amount").alias("total"))


def kpi_rollup(star: StarSchema) -> DataFrame:
    """Roll up all five measures across three location levels and four time levels.

    Facts are pre-aggregated by warehouse and month, so only those totals feed the 12 grouping sets.
    """
    sum_exprs = [F.sum("facts").alias("facts"), *map(total, MEASURES)]
    monthly_totals = (
        star.totals([period_start("month")], MEASURES)
        .groupBy("region", "warehouse_name", "month_start")
        .agg(*sum_exprs)
        .select(
            "*",
            period_start("quarter", "month_start"),
            period_start("year", "month_start"),
        )
    )
    location_sets = [[], ["region"], ["region", "warehouse_name"]]
    periods = {unit: f"{unit}_start" for unit in ("month", "quarter", "year")}
    time_sets = [[], *([column] for column in periods.values())]
    location_levels = {"warehouse": "warehouse_name", "region": "region"}
    level_labels = [
        first_matching_label(
            {label: F.grouping(c) == 0 for label, c in columns.items()}, "all"
        ).alias(name)
        for name, columns in (("place_level", location_levels), ("time_level", periods))
    ]
    rollup = monthly_totals.groupingSets(
        [location + time for location in location_sets for time in time_sets],
        *location_sets[-1],
        *periods.values(),
    ).agg(*level_labels, *sum_exprs)
    return rollup.select(
        "place_level",
        "time_level",
        "region",
        "warehouse_name",
        F.coalesce(*periods.values()).alias("period_start"),
        "facts",
        *MEASURES,
    )
