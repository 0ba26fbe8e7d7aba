"""Entry points that run each report against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footprint_mart.reports import dashboard, energy, estimates, rankings, trends
from footprint_mart.schemas import ENERGY, FACT_DAILY, SALES, WASTE
from footprint_mart.sources.store import scratch_store
from footprint_mart.sources.tables import DataFolder


def co2_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: monthly CO2 per region."""
    return dashboard.co2_trend_by_region(DataFolder(spark, data_dir).star())


def revenue_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: total revenue per warehouse."""
    return dashboard.revenue_by_warehouse(DataFolder(spark, data_dir).star())


def co2_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: total CO2 per product category, ranked."""
    return dashboard.co2_by_category(DataFolder(spark, data_dir).star())


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rollup of all measures at every level of the location and date hierarchies."""
    summary = dashboard.kpi_rollup(DataFolder(spark, data_dir).star())
    return scratch_store(spark).save("kpi_rollup", summary)


def carbon_intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses within each region and quarter by CO2 per unit of revenue."""
    return rankings.carbon_intensity_ranking(DataFolder(spark, data_dir).star())


def top_emitting_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by CO2 for each region and month."""
    return rankings.top_emitting_products(DataFolder(spark, data_dir).star())


def emission_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by CO2, with cumulative shares and ABC bands."""
    return rankings.emission_pareto(DataFolder(spark, data_dir).star())


def co2_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year CO2 change per warehouse."""
    return trends.co2_period_change(DataFolder(spark, data_dir).star())


def co2_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's monthly CO2 change into volume, intensity and assortment effects."""
    return trends.co2_change_causes(DataFolder(spark, data_dir).star())


def co2_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of daily CO2 for each region and category."""
    return trends.co2_trend_slope(DataFolder(spark, data_dir).star())


def rolling_site_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's daily CO2 with rolling and year-to-date totals."""
    return trends.rolling_site_emissions(DataFolder(spark, data_dir).star())


def weekday_waste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and waste by category and day of week."""
    return trends.weekday_waste_profile(DataFolder(spark, data_dir).star())


def energy_allocation_conserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each daily meter reading across the products actually sold."""
    data = DataFolder(spark, data_dir)
    return energy.allocate_energy_conserved(data.feed(SALES), data.feed(ENERGY))


def energy_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous daily energy series per warehouse, with missing days imputed."""
    return energy.energy_gap_fill(DataFolder(spark, data_dir).feed(ENERGY))


def solar_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly solar share of energy per region."""
    data = DataFolder(spark, data_dir)
    return energy.solar_share_by_region(data.feed(ENERGY), data.sites())


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the waste rows with CO2 imputed from approximate medians; return the fill stats."""
    fill_stats, imputed = estimates.approx_median_fill(
        DataFolder(spark, data_dir).feed(WASTE)
    )
    scratch_store(spark).save("filled_waste", imputed)
    return fill_stats


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and listing counts per region and month."""
    return estimates.estimate_active_assortment(DataFolder(spark, data_dir).star())


def approx_waste_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of waste per unit sold, by category and month."""
    return estimates.waste_rate_quantiles(DataFolder(spark, data_dir).star())


def approx_heavy_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouses and products that each account for at least 0.5% of total CO2."""
    return estimates.find_heavy_emitters(DataFolder(spark, data_dir).table(FACT_DAILY))


def fact_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of up to 50 facts per region and category."""
    return estimates.audit_sample(DataFolder(spark, data_dir).star())
