"""Entry points that run each model on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footprint_mart.models import emissions, notes, products, sites
from footprint_mart.schemas import (
    DIM_DATE,
    DIM_PRODUCT,
    ENERGY,
    FACT_DAILY,
    SALES,
    WASTE,
)
from footprint_mart.sources.tables import DataFolder


def product_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product to a canonical id across any sequence of name and id changes."""
    data = DataFolder(spark, data_dir)
    return products.resolve_product_identities(
        data.feed(SALES), data.table(DIM_PRODUCT)
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names for uncategorised and held-out products."""
    return products.predict_categories(DataFolder(spark, data_dir).table(DIM_PRODUCT))


def learned_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each category's CO2 per kilogram of waste and compare it with the reference factor."""
    data = DataFolder(spark, data_dir)
    return emissions.fit_emission_factors(data.feed(WASTE), data.emission_factors())


def co2_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CO2 for waste reports that are missing it or fall on held-out dates."""
    return emissions.predict_co2(DataFolder(spark, data_dir).feed(WASTE))


def co2_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of each warehouse's daily CO2 on the latest stored weeks."""
    data = DataFolder(spark, data_dir)
    return emissions.backtest_co2_forecast(data.table(FACT_DAILY), data.table(DIM_DATE))


def co2_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each warehouse's daily CO2 for the four weeks after the latest stored date."""
    data = DataFolder(spark, data_dir)
    return emissions.forecast_co2(data.table(FACT_DAILY), data.table(DIM_DATE))


def site_energy_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each warehouse's idle energy use and its energy per unit sold."""
    data = DataFolder(spark, data_dir)
    return sites.fit_energy_baselines(data.feed(SALES), data.feed(ENERGY))


def waste_site_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate warehouse and product effects on waste, each controlling for the other."""
    return sites.fit_waste_effects(DataFolder(spark, data_dir).table(FACT_DAILY))


def site_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster warehouses into four segments by volume, waste and energy use."""
    return sites.cluster_warehouses(DataFolder(spark, data_dir).table(FACT_DAILY))


def energy_note_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring meter note themes and their association with unusually high energy use."""
    return notes.extract_note_themes(DataFolder(spark, data_dir).feed(ENERGY))
