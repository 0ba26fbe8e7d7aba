"""Summaries of a warehouse snapshot, used to verify job results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import total_or_zero
from footprint_mart.operators.facts import DATED_FACT_COLUMNS, with_full_date
from footprint_mart.plans.load import LoadResult
from footprint_mart.runtime import union_by_name
from footprint_mart.schemas import (
    DIM_DATE,
    ETL_LOG,
    FACT_DAILY,
    MEASURES,
    SUCCESS,
    WAREHOUSE_TABLES,
)
from footprint_mart.sources.store import Snapshot
from footprint_mart.sources.tables import read_star_schema


def facts_after_key(snapshot: Snapshot, after_key: int | None = None) -> DataFrame:
    """Return the facts with their dates, limited to keys above ``after_key`` if given."""
    facts = snapshot.read(FACT_DAILY.name)
    if after_key is not None:
        facts = facts.filter(F.col("fact_id") > after_key)
    return with_full_date(facts, snapshot.read(DIM_DATE.name)).select(
        "fact_id", *DATED_FACT_COLUMNS
    )


def build_load_report(result: LoadResult, snapshot: Snapshot) -> DataFrame:
    """Return one row with a load's row counts and the measure totals of its stored facts."""
    feed_counts = result.extracted
    counts = {
        "sales_rows": feed_counts.sales_rows,
        "energy_rows": feed_counts.energy_rows,
        "waste_rows": feed_counts.waste_rows,
        "bad_lines": feed_counts.unreadable,
        "waste_removed": result.waste_removed,
        "merged_rows": result.merged_rows,
        "merged_rejected": result.merged_rejected,
        "facts_loaded": result.facts_loaded,
    }
    is_new = F.col("fact_id").between(
        result.after_key + 1, result.after_key + result.facts_loaded
    )
    return (
        snapshot.read(FACT_DAILY.name)
        .filter(is_new)
        .agg(
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in counts.items()
            ),
            *map(total_or_zero, MEASURES),
        )
    )


def compute_warehouse_totals(snapshot: Snapshot) -> DataFrame:
    """Return one row with table row counts, the successful run count, and total revenue and CO2."""

    def count_rows(df: DataFrame, name: str) -> Column:
        return df.agg(F.count("*")).scalar().alias(name)

    star = read_star_schema(snapshot)
    return star.facts.agg(
        F.count("*").alias("facts"), total_or_zero("revenue"), total_or_zero("co2_kg")
    ).select(
        "facts",
        count_rows(star.locations, "locations"),
        count_rows(star.products, "products"),
        count_rows(star.dates, "dates"),
        count_rows(
            snapshot.read(ETL_LOG.name).filter(F.col("status") == SUCCESS),
            "success_runs",
        ),
        "revenue",
        "co2_kg",
    )


def profile_columns(snapshot: Snapshot) -> DataFrame:
    """Return the position, row count and null count of each column in the five tables."""

    def profile_table(table_name: str) -> DataFrame:
        df = snapshot.read(table_name)
        column_stats_sql = ", ".join(
            f"struct('{column}' AS column_name, {position} AS position, count({column}) AS filled)"
            for position, column in enumerate(df.columns, 1)
        )
        return (
            df.selectExpr(
                "count(*) AS row_count", f"array({column_stats_sql}) AS columns"
            )
            .selectExpr("row_count", "inline(columns)")
            .selectExpr(
                f"'{table_name}' AS table_name",
                "column_name",
                "position",
                "row_count",
                "row_count - filled AS null_count",
            )
        )

    return union_by_name(profile_table(table.name) for table in WAREHOUSE_TABLES)
