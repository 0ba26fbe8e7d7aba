"""Emission rankings: warehouses by carbon intensity and products by share of CO2."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.functions.numbers import safe_ratio, total, total_or_zero
from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.joins import join_on, join_group_aggregates
from footprint_mart.operators.ordering import with_running_totals
from footprint_mart.operators.star import StarSchema
from footprint_mart.runtime import materialize
from footprint_mart.schemas import MEASURES

# A product gets the first band whose threshold exceeds the cumulative CO2 % of preceding products.
PARETO_BANDS = {"A": 80, "B": 95}
DEFAULT_BAND = "C"


def carbon_intensity_ranking(star: StarSchema) -> DataFrame:
    """Rank warehouses within each region and quarter by CO2 per unit of revenue.

    Warehouses may be heavily skewed toward one region, so the rank is a distributed running
    count over the distinct intensities rather than a window partitioned by region.
    """
    units = F.when(F.col("units_sold") > 0, F.col("units_sold"))
    quarterly_df = materialize(
        star.totals([period_start("quarter")], MEASURES, ["location_id"])
        .filter("revenue > 0")
        .fillna(0, list(MEASURES))
        .select(
            "location_id",
            "quarter_start",
            "region",
            "revenue",
            "co2_kg",
            safe_ratio("co2_kg", "revenue").alias("co2_per_revenue"),
            safe_ratio("energy_kwh", units).alias("kwh_per_unit"),
            safe_ratio("waste_kg", units).alias("waste_per_unit"),
        )
    )
    partition_keys = ["region", "quarter_start"]
    rank_keys = [*partition_keys, "co2_per_revenue"]
    ranks = with_running_totals(
        quarterly_df.groupBy(*rank_keys).agg(F.count("*").alias("tied")),
        [F.desc("co2_per_revenue")],
        {"at_least": F.col("tied")},
        partition_keys,
    ).selectExpr(*rank_keys, "CAST(at_least - tied + 1 AS INT) AS intensity_rank")
    return join_group_aggregates(
        quarterly_df, ranks, rank_keys, "inner", match_nulls=True
    )


def top_emitting_products(star: StarSchema, how_many: int = 10) -> DataFrame:
    """Return the top products by CO2 per region and month, with their share of the group total."""
    group_keys = ["region", "month_start"]
    products = (
        star.totals([period_start("month")], ["co2_kg"])
        .groupBy(*group_keys, "product_id", "product_name")
        .agg(total_or_zero("co2_kg"))
    )
    products = materialize(products)
    # Spark applies the limit in every task before the shuffle, so no task processes a whole region.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("co2_kg"), "product_id"
    )
    top_products = products.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= how_many)
    totals = (
        products.groupBy(*group_keys)
        .agg(total("co2_kg"))
        .withColumnRenamed("co2_kg", "whole")
    )
    return join_on(top_products, totals, group_keys, "inner", match_nulls=True).select(
        *group_keys,
        "position",
        "product_id",
        "product_name",
        "co2_kg",
        safe_ratio("co2_kg", "whole").alias("share"),
    )


def emission_pareto(star: StarSchema) -> DataFrame:
    """Rank all emitting products by descending CO2, with cumulative shares and ABC bands."""
    totals = star.facts.groupBy("product_id").agg(total("co2_kg")).filter("co2_kg > 0")
    products = materialize(
        totals.join(star.products, "product_id").select(
            "product_id", "product_name", "co2_kg"
        )
    )
    ranked = with_running_totals(
        products,
        [F.desc("co2_kg"), "product_id"],
        {"position": F.lit(1), "so_far": F.col("co2_kg")},
    ).withColumn("whole", products.agg(F.sum("co2_kg")).scalar())
    prior_total = F.col("so_far") - F.col("co2_kg")
    bands = {
        band: prior_total * 100 < F.col("whole") * pct
        for band, pct in PARETO_BANDS.items()
    }
    return ranked.select(
        *products.columns,
        "position",
        safe_ratio("so_far", "whole").alias("cumulative_share"),
        first_matching_label(bands, DEFAULT_BAND).alias("band"),
    )
