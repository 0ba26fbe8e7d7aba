"""Run individual load steps against a data folder to inspect their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footprint_mart.functions.dates import calendar_attributes as calendar_columns
from footprint_mart.operators import (
    cleaning,
    conform,
    dimensions,
    facts,
    joins,
    picking,
)
from footprint_mart.operators.cleaning import (
    WASTE_REPORT_COLUMNS,
    standardize_and_drop_undated,
    nullify_non_finite_measures,
)
from footprint_mart.operators.conform import SALE_COLUMNS
from footprint_mart.operators.dimensions import get_max_key
from footprint_mart.operators.ordering import with_row_numbers, sort_balanced
from footprint_mart.operators.star import EXTRACT_ORDER
from footprint_mart.runtime import materialize, union_by_name, run_concurrently
from footprint_mart.schemas import (
    DIM_DATE,
    ENERGY,
    FACT_DAILY,
    SALES,
    UNKNOWN_LOCATION,
    WASTE,
)
from footprint_mart.sources.tables import DataFolder


def _read_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite_measures(
        DataFolder(spark, data_dir).feed(WASTE), WASTE
    ).select(*WASTE.columns)


def _read_sales(source: DataFolder) -> DataFrame:
    return standardize_and_drop_undated(source.feed(SALES), SALES).select(*SALE_COLUMNS)


def _read_warehouses(source: DataFolder) -> DataFrame:
    return source.feed(SALES).select("warehouse_id", "warehouse_name").distinct()


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waste rows with a negative weight."""
    return cleaning.negative_rows(_read_waste(spark, data_dir), "waste_kg")


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dated waste rows with a negative weight, as a load would log them."""
    waste_df = standardize_and_drop_undated(
        DataFolder(spark, data_dir).feed(WASTE), WASTE
    )
    return cleaning.negative_rows(waste_df, "waste_kg").agg(
        F.count("*").alias("records_failed")
    )


def drop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop waste rows with a negative or missing weight."""
    return cleaning.filter_non_negative(_read_waste(spark, data_dir), "waste_kg")


def waste_co2_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid waste rows, imputing missing CO2 with the exact category median."""
    reports_df = cleaning.get_valid_waste_reports(
        DataFolder(spark, data_dir).feed(WASTE)
    )
    imputed_df = cleaning.fill_with_group_median(reports_df, "category", "co2_kg")
    return cleaning.restore_feed_column_names(imputed_df, WASTE).select(
        *WASTE_REPORT_COLUMNS, "imputed"
    )


def join_sales_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join dated sales to their valid waste reports, before CO2 imputation."""
    source = DataFolder(spark, data_dir)
    return conform.join_waste(
        _read_sales(source), cleaning.get_valid_waste_reports(source.feed(WASTE))
    )


def join_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join dated sales to the unallocated meter readings for the same warehouse and day."""
    source = DataFolder(spark, data_dir)
    return conform.join_energy(
        _read_sales(source), standardize_and_drop_undated(source.feed(ENERGY), ENERGY)
    )


def allocate_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate one fifth of the warehouse's meter reading to each dated sale."""
    return conform.allocate_energy(join_energy(spark, data_dir))


def conform_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shared transform: normalise dates, clean waste, join feeds and allocate energy."""
    return conform.conform(DataFolder(spark, data_dir).feeds())


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the feeds, zero-filling missing reports and casting to the table's types."""
    return facts.to_fact_rows(facts.filter_valid_rows(conform_feeds(spark, data_dir)))


def fact_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give dated sales date keys and consecutive, deterministic fact keys after the stored ones."""
    source = DataFolder(spark, data_dir)
    sort_cols = ["full_date", "location_id", "product_id", "units_sold", "revenue"]
    sales_df = (
        _read_sales(source)
        .withColumnRenamed("warehouse_id", "location_id")
        .select(*sort_cols)
    )
    existing_facts_df = source.table(FACT_DAILY)
    existing_dates_df = source.table(DIM_DATE)
    numbered_df, new_dates_df = run_concurrently(
        lambda: with_row_numbers(
            sales_df, sort_cols, "fact_id", get_max_key(existing_facts_df, "fact_id")
        ),
        lambda: materialize(dimensions.build_new_dates(sales_df, existing_dates_df)),
    )
    keyed_df = facts.with_date_id(
        numbered_df, union_by_name([existing_dates_df, new_dates_df])
    )
    return keyed_df.select("fact_id", "date_id", *sort_cols)


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up city and region for each warehouse id and name in sales, defaulting to Unknown."""
    source = DataFolder(spark, data_dir)
    warehouses_df = _read_warehouses(source)
    return joins.lookup_with_default(
        warehouses_df, source.sites(), "warehouse_name", UNKNOWN_LOCATION
    )


def lookup_known_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse ids and names in sales that have a match in the site lookup."""
    source = DataFolder(spark, data_dir)
    return joins.lookup_known_only(
        _read_warehouses(source), source.sites(), "warehouse_name"
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct id, name and category combinations of a load's warehouses and products."""
    members_df = join_sales_waste(spark, data_dir).selectExpr("""stack(2,
            'warehouse', warehouse_id, warehouse_name, NULL,
            'product',   product_id,   product_name,   category
        ) AS (kind, member_id, member_name, category)""")
    return members_df.distinct()


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and warehouse id of the earliest sale for each warehouse name."""
    sales_df = _read_sales(DataFolder(spark, data_dir))
    return picking.first_per_key(
        sales_df, ["warehouse_name"], ["full_date", "warehouse_id"]
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sales date with its year, month, quarter and weekday."""
    dates_df = dimensions.get_distinct_dates(_read_sales(DataFolder(spark, data_dir)))
    return dates_df.withColumns(calendar_columns())


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored facts to all attributes of the three dimensions."""
    star = DataFolder(spark, data_dir).star()
    return star.joined().select(
        *dict.fromkeys(name for df in star for name in df.columns)
    )


def sorted_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized extract sorted by date, warehouse and product, without writing it."""
    return sort_balanced(DataFolder(spark, data_dir).star().extract(), EXTRACT_ORDER)
