"""Entry points that run each data quality check on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footprint_mart.operators.constraints import count_table_violations
from footprint_mart.quality import feeds, matching, names, recovery, stored
from footprint_mart.runtime import union_by_name
from footprint_mart.schemas import (
    DIM_DATE,
    ENERGY,
    ETL_LOG,
    FACT_DAILY,
    SALES,
    WAREHOUSE_TABLES,
    WASTE,
)
from footprint_mart.sources.store import scratch_store
from footprint_mart.sources.tables import DataFolder


def normalize_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in the feeds to identify invalid and ambiguous dates."""
    return feeds.profile_date_strings(DataFolder(spark, data_dir).feeds())


def waste_anomaly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the waste feed into valid and quarantined rows, and return the quarantined rows."""
    store = scratch_store(spark)
    feeds.quarantine_waste(DataFolder(spark, data_dir).feed(WASTE), store)
    return store.read("quarantined_waste").select(*WASTE.columns, "reason")


def column_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that would violate each data warehouse constraint."""
    return feeds.count_feed_violations(DataFolder(spark, data_dir).feeds())


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery lag per feed and warehouse."""
    return feeds.summarize_delivery_lag(DataFolder(spark, data_dir).feeds())


def emission_factor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reported CO2 that differs by over 20% from waste times the category's emission factor."""
    data = DataFolder(spark, data_dir)
    return feeds.check_emission_factors(data.feed(WASTE), data.emission_factors())


def energy_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter readings that are outliers relative to their warehouse's median."""
    return feeds.find_energy_outliers(DataFolder(spark, data_dir).feed(ENERGY))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of a load, from the feeds to the joined table."""
    return matching.stage_row_counts(DataFolder(spark, data_dir).feeds())


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate waste or energy join keys that would fan out facts and inflate revenue."""
    return matching.find_join_fanout(DataFolder(spark, data_dir).feeds())


def unmatched_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the waste and energy rows with no matching sale."""
    return matching.find_unmatched_rows(DataFolder(spark, data_dir).feeds())


def unmatched_report_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unmatched waste and energy reports to the warehouse and product ids in sales."""
    return recovery.recover_reports(
        DataFolder(spark, data_dir).feeds(), scratch_store(spark)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a feed has no rows for a warehouse or product."""
    return matching.coverage_gaps(DataFolder(spark, data_dir).feeds())


def energy_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare energy allocated by the fixed five-way split with each warehouse's metered total."""
    data = DataFolder(spark, data_dir)
    return matching.check_energy_conservation(data.feed(SALES), data.feed(ENERGY))


def co2_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each warehouse's monthly CO2 by provenance."""
    data = DataFolder(spark, data_dir)
    return matching.co2_provenance(data.feed(SALES), data.feed(WASTE))


def site_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known site for each warehouse name with no exact match."""
    data = DataFolder(spark, data_dir)
    return names.suggest_sites(data.feeds(), data.sites())


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in stored facts and incoming sales that have no dimension row."""
    data = DataFolder(spark, data_dir)
    return stored.find_missing_dimension_keys(data.star(), data.feed(SALES))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each key, not-null, length and range constraint."""
    data = DataFolder(spark, data_dir)
    return union_by_name(
        count_table_violations(data.table(table), table) for table in WAREHOUSE_TABLES
    )


def load_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit log by loader and day."""
    return stored.load_log_health(DataFolder(spark, data_dir).table(ETL_LOG))


def log_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's stored fact count with the count in the audit log."""
    data = DataFolder(spark, data_dir)
    return stored.reconcile_log(data.table(ETL_LOG), data.table(FACT_DAILY))


def feed_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored facts with the feeds to find missing, extra, duplicate or mismatched rows."""
    data = DataFolder(spark, data_dir)
    return stored.reconcile_feeds(
        data.feeds(), data.table(FACT_DAILY), data.table(DIM_DATE)
    )
