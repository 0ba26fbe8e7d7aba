"""Run each batch job on a scratch copy of a data folder and return the published result.

The data folder is never modified, so these functions serve as dry runs of the jobs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import total_or_zero
from footprint_mart.operators.facts import DATED_FACT_COLUMNS, with_full_date
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.sieve import join_sparse
from footprint_mart.plans import dimension_loads, jobs, landing, maintenance
from footprint_mart.plans.load import (
    BACKFILL,
    CSV_LOAD,
    FULL_REFRESH,
    QUARANTINE,
    UPSERT,
)
from footprint_mart.plans.replay import replay_quarantine
from footprint_mart.plans.staged import StagedLoad
from footprint_mart.plans.summaries import (
    profile_columns,
    facts_after_key,
    compute_warehouse_totals,
)
from footprint_mart.plans.warehouse import (
    import_warehouse,
    create_tables,
    create_empty_warehouse,
    shallow_clone,
)
from footprint_mart.runtime import materialize, scratch_dir, union_by_name
from footprint_mart.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    ETL_LOG,
    FACT_DAILY,
    MEASURES,
    SALES,
    WASTE,
)
from footprint_mart.sources.csv_files import Delivery, write_feeds
from footprint_mart.sources.database import get_configured_database, embedded_database
from footprint_mart.sources.lake import Lake
from footprint_mart.sources.store import scratch_store
from footprint_mart.sources.tables import DataFolder, read_star_schema


def _csv_delivery(data: DataFolder) -> Delivery:
    return write_feeds(data.feeds(), scratch_dir(data.spark, "delivery"))


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five tables, import existing rows, rerun table creation and profile the result."""
    warehouse = create_empty_warehouse(spark)
    import_warehouse(warehouse, DataFolder(spark, data_dir))
    return profile_columns(create_tables(warehouse).snapshot())


def csv_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds as CSV files, load them and return the new facts with their region."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    result = jobs.load_csv(warehouse, _csv_delivery(data), data.sites())
    snapshot = warehouse.snapshot()
    return (
        facts_after_key(snapshot, result.after_key)
        .join(snapshot.read(DIM_LOCATION.name), "location_id")
        .select(
            "fact_id", "full_date", "location_id", "product_id", "region", *MEASURES
        )
    )


def csv_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines into one lake collection per feed and return the stored documents."""
    lake = Lake(spark, scratch_dir(spark, "lake"))
    landing.land_lines(lake, DataFolder(spark, data_dir).csv_lines())
    return landing.read_landed_lines(lake)


def lake_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the facts from the lake's documents and return the fact table."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    jobs.load_lake(warehouse, data.lake_docs(), data.sites())
    return facts_after_key(warehouse.snapshot())


def staged_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, transform, load without publishing, retry the load and return the new facts."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    stages = StagedLoad(warehouse, scratch_dir(spark, "stages"), run_id="daily")
    stages.extract(_csv_delivery(data))
    stages.transform()
    stages.load(data.sites(), publish=False)
    result = stages.load(data.sites())
    return facts_after_key(warehouse.snapshot(), result.after_key)


def strict_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery month into an empty warehouse in strict mode and return the audit log."""
    data = DataFolder(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    strict_profile = replace(CSV_LOAD, strict=True)
    months, fact_counts = [], []
    for month, _ in jobs.load_by_delivery_month(
        warehouse, data.feeds(), data.sites(), strict_profile
    ):
        months.append(month)
        fact_counts.append(warehouse.read(FACT_DAILY.name).count())
    # The log starts empty and each run appends one row, so log_id is the run number.
    run_number = F.col("log_id").cast("int")
    return warehouse.read(ETL_LOG.name).select(
        F.element_at(F.lit(months).cast("array<date>"), run_number).alias(
            "delivery_month"
        ),
        "source",
        "status",
        F.col("records_processed").cast("bigint"),
        F.col("records_failed").cast("bigint"),
        "message",
        F.element_at(F.lit(fact_counts).cast("array<bigint>"), run_number).alias(
            "facts_after"
        ),
    )


def refresh_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh before it publishes, restart it, rerun it and return the totals per phase."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    phase_totals = []
    for phase, publish in (("stopped", False), ("restarted", True), ("repeated", True)):
        jobs.load_tables(
            warehouse,
            data.feeds(),
            data.sites(),
            FULL_REFRESH,
            run_id="refresh",
            publish=publish,
        )
        phase_totals.append(
            compute_warehouse_totals(warehouse.snapshot()).select(
                F.lit(phase).alias("phase"), "*"
            )
        )
    return union_by_name(phase_totals)


def load_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and count the quarantined rows by origin and reason."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    jobs.load_tables(warehouse, data.feeds(), data.sites(), CSV_LOAD)
    grouped = warehouse.read(QUARANTINE).groupBy("origin", "reason")
    return grouped.agg(F.count("*").alias("row_count"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, repair and reload the quarantined sales, and return the replayed facts."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    jobs.load_csv(warehouse, _csv_delivery(data), data.sites())
    result = replay_quarantine(warehouse, data.feeds(), data.sites())
    return facts_after_key(warehouse.snapshot(), result.after_key)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed rows and return every fact with its merge action."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    result = jobs.load_tables(warehouse, data.feeds(), data.sites(), UPSERT)
    star = read_star_schema(warehouse.snapshot())
    updated = result.changes.filter("action = 'updated'").select("fact_id", "action")
    is_new = f"fact_id > {result.after_key}"
    return with_full_date(
        join_sparse(star.facts, updated, ["fact_id"]), star.dates
    ).selectExpr(
        f"if({is_new}, NULL, fact_id) AS stored_fact_id",
        *DATED_FACT_COLUMNS,
        f"if({is_new}, 'inserted', coalesce(action, 'unchanged')) AS action",
    )


def fact_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the days covered by the feeds and return the resulting daily counts and totals."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data)
    before = read_star_schema(warehouse.snapshot())
    result = jobs.load_tables(warehouse, data.feeds(), data.sites(), BACKFILL)
    after = read_star_schema(warehouse.snapshot())

    counts_before = (
        with_full_date(before.facts, before.dates).groupBy("full_date").count()
    )
    daily_totals = (
        with_full_date(after.facts, after.dates)
        .groupBy("full_date")
        .agg(
            (F.max("fact_id") > result.after_key).alias("replaced"),
            F.count("*").alias("facts_after"),
            *map(total_or_zero, MEASURES),
        )
    )
    return join_on(daily_totals, counts_before, ["full_date"], match_nulls=True).select(
        "full_date",
        "replaced",
        F.zeroifnull("count").alias("facts_before"),
        "facts_after",
        *MEASURES,
    )


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new warehouses to the location dimension, with Unknown for unlisted sites."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data, [DIM_LOCATION])
    return dimension_loads.load_locations(warehouse, data.feed(SALES), data.sites())


def dim_location_listed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add only listed warehouses to the location dimension and report the excluded ids."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data, [DIM_LOCATION])
    return dimension_loads.load_listed_locations(
        warehouse, data.feed(SALES), data.sites()
    )


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new products to the product dimension."""
    data = DataFolder(spark, data_dir)
    warehouse = shallow_clone(data, [DIM_PRODUCT])
    return dimension_loads.load_products(warehouse, data.feed(SALES), data.feed(WASTE))


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sales dates to the date dimension."""
    data = DataFolder(spark, data_dir)
    return dimension_loads.load_dates(shallow_clone(data, [DIM_DATE]), data.feed(SALES))


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate facts from repeated runs and return the remaining facts."""
    warehouse = shallow_clone(DataFolder(spark, data_dir), [FACT_DAILY, DIM_DATE])
    return maintenance.deduplicate_facts(warehouse)


def fact_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the facts into monthly partitions and return a summary of each partition."""
    warehouse = shallow_clone(DataFolder(spark, data_dir), [FACT_DAILY, DIM_DATE])
    maintenance.compact_table(warehouse, FACT_DAILY.name)
    return maintenance.summarize_facts_by_month(warehouse.snapshot())


def product_category_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing product categories from the waste reports and return old and new values."""
    data = DataFolder(spark, data_dir)
    return maintenance.repair_categories(
        shallow_clone(data, [DIM_PRODUCT]), data.feed(WASTE)
    )


def region_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update locations from the site lookup and return CO2 and revenue by old and new region."""
    data = DataFolder(spark, data_dir)
    return maintenance.restate_regions(
        shallow_clone(data, [DIM_LOCATION, FACT_DAILY]), data.sites()
    )


def member_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse and product name history, which the dimensions do not track."""
    history = maintenance.build_name_history(DataFolder(spark, data_dir).feed(SALES))
    return scratch_store(spark).save("member_name_history", history)
