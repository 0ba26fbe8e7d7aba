"""Warehouse repair and compaction jobs. Each job replaces one table atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import total, total_or_zero
from footprint_mart.functions.text import category_is_missing
from footprint_mart.operators.cleaning import standardize_and_drop_undated
from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.operators.facts import with_month
from footprint_mart.operators.joins import join_on, join_group_aggregates
from footprint_mart.operators.picking import mode_per_key, max_row_per_key
from footprint_mart.runtime import materialize, scratch_scope, run_concurrently
from footprint_mart.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_DAILY,
    FACT_GRAIN,
    MEASURES,
    SALES,
)
from footprint_mart.sources.store import Periods, Snapshot, TableStore
from footprint_mart.sources.tables import read_facts_with_month


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest loaded fact per day, warehouse and product, with ``copies_removed``.

    Facts with a null key are never treated as duplicates.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in FACT_GRAIN)
    latest = max_row_per_key(
        facts.withColumn("alone", F.expr(f"if({has_null_key}, fact_id, NULL)")),
        [*FACT_GRAIN, "alone"],
        ["created_at", "fact_id", *MEASURES],
        (F.count("*") - 1).alias("copies_removed"),
    )
    return latest.select(*FACT_DAILY.columns, "copies_removed")


def deduplicate_facts(warehouse: TableStore) -> DataFrame:
    """Remove duplicate facts from repeated runs and return the rest, as in ``get_latest_facts``.

    If the table is partitioned, only days with duplicates are rewritten. The ``fact_repairs``
    table records which retained facts had duplicates removed.
    """
    run = warehouse.begin()
    with scratch_scope(warehouse.spark):
        latest = materialize(get_latest_facts(run.read(FACT_DAILY.name)))
        duplicate_counts = latest.filter("copies_removed > 0").select(
            "fact_id", "copies_removed", F.lit(run.run_id).alias("run_id")
        )
        repairs = run.append("fact_repairs", duplicate_counts)
        if run.is_partitioned(FACT_DAILY.name):
            days = Periods.of(latest.filter("copies_removed > 0"), "date_id")
            deduplicated = with_month(
                latest.filter(days.condition(latest.schema)), run.read(DIM_DATE.name)
            )
            run.replace_periods(FACT_DAILY.name, deduplicated, days)
        else:
            run.replace(FACT_DAILY.name, with_month(latest, run.read(DIM_DATE.name)))
    run.publish()
    facts_with_counts = join_on(
        run.read(FACT_DAILY.name), repairs.drop("run_id"), ["fact_id"]
    )
    return facts_with_counts.fillna(0, "copies_removed")


def compact_table(warehouse: TableStore, table: str) -> None:
    """Compact the small files left by repeated appends, preserving the table's partitioning.

    Facts are partitioned by month, with a separate partition for those with an unknown date.
    """
    run = warehouse.begin()
    existing = run.read(table)
    last_keys = dict(run.last_keys)
    df = (
        read_facts_with_month(run)
        if table == FACT_DAILY.name
        else existing.hint("rebalance")
    )
    old_count, new_count = run_concurrently(
        existing.count, lambda: run.replace(table, df).count()
    )
    if old_count != new_count:
        raise ConstraintError(
            f"the new layout of {table} has {new_count} rows instead of {old_count}"
        )
    run.last_keys.update(last_keys)
    run.publish()


def summarize_facts_by_month(snapshot: Snapshot) -> DataFrame:
    """Return the fact count, key range and measure totals for each month."""
    return (
        read_facts_with_month(snapshot)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("facts"),
            F.min("fact_id").alias("min_fact_id"),
            F.max("fact_id").alias("max_fact_id"),
            *map(total, MEASURES),
        )
    )


def repair_categories(warehouse: TableStore, waste: DataFrame) -> DataFrame:
    """Fill missing categories with the most frequent one per product name in the waste reports."""
    reported_categories = waste.filter(~category_is_missing()).selectExpr(
        "prod_name AS product_name", "category AS elected"
    )
    category_modes = mode_per_key(reported_categories, ["product_name"], "elected")
    run = warehouse.begin()
    is_repairable = category_is_missing() & F.isnotnull("elected")
    products = materialize(
        join_group_aggregates(
            run.read(DIM_PRODUCT.name), category_modes, ["product_name"]
        ).select(
            "product_id",
            "product_name",
            "subcategory",
            F.col("category").alias("old_category"),
            F.when(is_repairable, F.col("elected"))
            .otherwise(F.col("category"))
            .alias("category"),
            F.when(is_repairable, F.col("votes")).alias("votes"),
            is_repairable.alias("repaired"),
        )
    )
    run.replace(DIM_PRODUCT.name, products)
    run.publish()
    return products.drop("subcategory")


def restate_regions(warehouse: TableStore, sites: DataFrame) -> DataFrame:
    """Update cities and regions from the site lookup and return totals by old and new region.

    The same rows are appended to the ``region_moves`` table with the run id.
    """
    run = warehouse.begin()
    existing = run.read(DIM_LOCATION.name)
    lookup = sites.select("warehouse_name", F.struct("city", "region").alias("listed"))
    updates = {name: F.coalesce(f"listed.{name}", name) for name in ("city", "region")}
    restated = run.replace(
        DIM_LOCATION.name,
        join_on(existing, lookup, ["warehouse_name"]).withColumns(updates),
    )

    location_totals = (
        run.read(FACT_DAILY.name)
        .groupBy("location_id")
        .agg(F.count("*").alias("facts"), total("co2_kg"), total("revenue"))
    )
    region_moves = (
        existing.selectExpr("location_id", "region AS old_region")
        .join(restated.selectExpr("location_id", "region AS new_region"), "location_id")
        .join(location_totals, "location_id", "left")
        .groupBy("old_region", "new_region")
        .agg(
            F.count("*").alias("locations"),
            F.zeroifnull(F.sum("facts")).alias("facts"),
            total_or_zero("co2_kg"),
            total_or_zero("revenue"),
        )
    )
    region_moves = run.append(
        "region_moves", region_moves.withColumn("run_id", F.lit(run.run_id))
    )
    run.publish()
    return region_moves.drop("run_id")


def build_name_history(sales: DataFrame) -> DataFrame:
    """Build the name history of each warehouse and product id as contiguous SCD Type 2 periods.

    Each id is first reduced to its most frequent name per day, so each window partition has at
    most one row per calendar day regardless of sales volume.
    """
    members = standardize_and_drop_undated(sales, SALES).selectExpr(
        "full_date",
        "stack(2, 'warehouse', warehouse_id, warehouse_name, 'product', product_id, product_name)"
        " AS (kind, member_id, member_name)",
    )
    daily_names = mode_per_key(
        members.dropna(), ["kind", "member_id", "full_date"], "member_name"
    )
    window = Window.partitionBy("kind", "member_id").orderBy("full_date")
    name_changes = daily_names.withColumn(
        "previous", F.lag("member_name").over(window)
    ).filter("NOT member_name <=> previous")
    return name_changes.select(
        "kind",
        "member_id",
        F.row_number().over(window).alias("version"),
        "member_name",
        F.col("full_date").alias("valid_from"),
        F.lead("full_date").over(window).alias("valid_to"),
    )
