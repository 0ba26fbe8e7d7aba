"""Cross-feed checks on the name-based joins: fan-out, unmatched rows and imputed values.

No check builds the row-level join. The feeds are counted per key in one shuffle and the counts
are multiplied, so a key repeated a million times on both sides produces only one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.operators.cleaning import (
    get_latest_daily_readings,
    standardize_and_drop_undated,
    filter_non_negative,
    standardize,
)
from footprint_mart.operators.conform import standardize_feeds, drop_invalid_waste
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.medians import compute_group_medians
from footprint_mart.runtime import materialize, union_by_name
from footprint_mart.schemas import (
    PRODUCT_DAY_KEY,
    PRODUCTS_PER_SITE,
    SALES,
    SITE_DAY_KEY,
    WASTE,
    Feeds,
)


def _matches_per_sales_key(feeds: Feeds) -> DataFrame:
    """Return each feed's row count and the ``fanout`` per sales key (day, warehouse, product)."""
    sales, energy, waste = drop_invalid_waste(standardize_feeds(feeds))
    sales_and_waste = [
        sales.selectExpr(*PRODUCT_DAY_KEY, "revenue", "true AS is_sale"),
        waste.select(*PRODUCT_DAY_KEY),
    ]
    key_counts = (
        union_by_name(sales_and_waste)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.expr("count(is_sale) AS sales_rows"),
            F.expr("count(*) - count(is_sale) AS waste_rows"),
            F.expr("zeroifnull(sum(revenue)) AS revenue"),
        )
        .filter("sales_rows > 0")
    )
    energy_counts = energy.groupBy(*SITE_DAY_KEY).agg(F.count("*").alias("energy_rows"))
    return (
        join_on(key_counts, materialize(energy_counts), SITE_DAY_KEY, match_nulls=True)
        .fillna(0, "energy_rows")
        .withColumn(
            "fanout", F.expr("greatest(waste_rows, 1) * greatest(energy_rows, 1)")
        )
        .withColumn("merged_rows", F.expr("sales_rows * fanout"))
    )


def find_join_fanout(feeds: Feeds) -> DataFrame:
    """Return the join keys whose sales a load would duplicate, and the resulting excess revenue."""
    return (
        _matches_per_sales_key(feeds)
        .filter("fanout > 1")
        .selectExpr(
            *PRODUCT_DAY_KEY,
            "sales_rows",
            "waste_rows",
            "energy_rows",
            "merged_rows",
            "revenue * (fanout - 1) AS extra_revenue",
        )
    )


def stage_row_counts(feeds: Feeds) -> DataFrame:
    """Return a single-row summary of the row counts at each stage of a load."""
    sales, energy, waste = (standardize(df, feed) for df, feed in feeds.described())
    undated_count = "count_if(full_date IS NULL) AS undated_rows"
    is_valid = "full_date IS NOT NULL AND waste_kg >= 0"
    category_aggs = [
        "count(*) AS waste_rows",
        undated_count,
        "count_if(full_date IS NOT NULL AND waste_kg < 0) AS waste_negative",
        "count_if(full_date IS NOT NULL AND waste_kg IS NULL) AS waste_missing",
        f"count_if({is_valid}) AS waste_kept",
        f"if(category IS NOT NULL AND bool_or({is_valid} AND co2_kg IS NOT NULL), "
        f"count_if({is_valid} AND co2_kg IS NULL), 0) AS co2_imputed",
    ]
    partial_counts = union_by_name(
        [
            waste.groupBy("category").agg(*map(F.expr, category_aggs)).drop("category"),
            _matches_per_sales_key(feeds).selectExpr(
                "merged_rows",
                "if(waste_rows = 0, merged_rows, 0) AS without_waste",
                "if(energy_rows = 0, merged_rows, 0) AS without_energy",
            ),
        ]
    )
    count_columns = ["sales_rows", "energy_rows", *partial_counts.columns]
    feed_counts = [
        sales.selectExpr("count(*) AS sales_rows", undated_count),
        energy.selectExpr("count(*) AS energy_rows", undated_count),
    ]
    return union_by_name([partial_counts, *feed_counts]).selectExpr(
        *(f"zeroifnull(sum({n})) AS {n}" for n in count_columns)
    )


def find_unmatched_rows(feeds: Feeds) -> DataFrame:
    """Return per-key totals of the waste and energy that a load drops because no sale matches."""
    sales, energy, waste = drop_invalid_waste(standardize_feeds(feeds))

    def aggregate_unmatched(
        feed_name: str, df: DataFrame, keys: Sequence[str], *measures: str
    ) -> DataFrame:
        unmatched = (
            union_by_name(
                [
                    df.select(*keys, *measures),
                    sales.selectExpr(*keys, "true AS is_sale"),
                ]
            )
            .groupBy(*keys)
            .agg(
                F.count("is_sale").alias("sales"),
                F.count("*").alias("row_count"),
                *(F.sum(measure).alias(measure) for measure in measures),
            )
            .filter("sales = 0")
            .drop("sales")
        )
        return unmatched.select(F.lit(feed_name).alias("feed"), "*")

    return union_by_name(
        [
            aggregate_unmatched("waste", waste, PRODUCT_DAY_KEY, "waste_kg", "co2_kg"),
            aggregate_unmatched("energy", energy, SITE_DAY_KEY, "energy_kwh"),
        ]
    )


def _find_coverage_gaps(
    feeds: Feeds, keys: Sequence[str], feed_names: Sequence[str]
) -> DataFrame:
    """Find date ranges missing from the named feeds between each key's first and last sale."""
    sources = dict.fromkeys(["sales", *feed_names])
    daily_coverage = (
        union_by_name(
            getattr(feeds, name).select(*keys, "full_date", F.lit(name).alias("feed"))
            for name in sources
        )
        .dropna()
        .groupBy(*keys, "full_date")
        .agg(*(F.bool_or(F.col("feed") == name).alias(name) for name in sources))
    )
    # Each key now has one row per day, so window partition size is bounded by the date range.
    date_window = Window.partitionBy(*keys).orderBy("full_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    day = F.col("full_date")
    sale_date = F.when(F.col("sales"), day)
    active_days = daily_coverage.withColumns(
        {
            "opened": F.min(sale_date).over(full_window),
            "closed": F.max(sale_date).over(full_window),
        }
    ).filter("full_date BETWEEN opened AND closed")

    # A gap ends the day before a covered day, or on the last sale date if that is not covered.
    gaps = []
    for name in feed_names:
        is_covered = F.col(name)
        start = F.coalesce(
            F.date_add(F.max(F.when(is_covered, day)).over(preceding_window), 1),
            "opened",
        )
        end = F.when(is_covered, F.date_sub(day, 1)).when(day == F.col("closed"), day)
        gaps.append(
            F.struct(
                F.lit(name).alias("feed"),
                start.alias("gap_start"),
                end.alias("gap_end"),
            )
        )
    candidate_gaps = active_days.withColumn("gaps", F.array(*gaps)).select(
        *keys, F.inline("gaps")
    )
    return candidate_gaps.filter("gap_start <= gap_end")


def coverage_gaps(feeds: Feeds) -> DataFrame:
    """Return the date ranges missing from each feed, by warehouse and product.

    Gaps are derived from the dates present, without building a day/warehouse/product cross join.
    """
    sales, energy, waste = standardize_feeds(feeds)
    feeds = Feeds(sales.filter("product_name IS NOT NULL"), energy, waste)
    gaps = [
        _find_coverage_gaps(
            feeds, ["warehouse_name", "product_name"], ["sales", "waste"]
        ),
        _find_coverage_gaps(feeds, ["warehouse_name"], ["energy"]),
    ]
    return union_by_name(gaps).selectExpr(
        "feed",
        "warehouse_name",
        "product_name",
        "gap_start",
        "gap_end",
        "datediff(gap_end, gap_start) + 1 AS gap_days",
    )


def check_energy_conservation(
    sales: DataFrame, energy: DataFrame, divisor: int = PRODUCTS_PER_SITE
) -> DataFrame:
    """Compare energy allocated by a fixed divisor with metered energy, per warehouse and month."""
    sales_counts = (
        standardize_and_drop_undated(sales, SALES)
        .groupBy(*SITE_DAY_KEY)
        .agg(F.count("*").alias("shares"))
    )
    shares = F.zeroifnull("shares")
    return (
        join_on(get_latest_daily_readings(energy), sales_counts, SITE_DAY_KEY)
        .groupBy("warehouse_name", period_start("month"))
        .agg(
            F.count("*").alias("metered_days"),
            F.count_if(shares == divisor).alias("balanced_days"),
            F.sum("energy_kwh").alias("metered_kwh"),
            F.sum(F.col("energy_kwh") * shares / divisor).alias("allocated_kwh"),
        )
        .withColumn("allocated_ratio", F.try_divide("allocated_kwh", "metered_kwh"))
    )


def co2_provenance(sales: DataFrame, waste: DataFrame) -> DataFrame:
    """Break down each warehouse's monthly CO2 into reported, imputed and defaulted to zero."""
    waste = standardize_and_drop_undated(waste, WASTE)
    medians = compute_group_medians(
        filter_non_negative(waste, "waste_kg"), ["category"], "co2_kg"
    )
    reports = join_on(waste, medians, ["category"]).selectExpr(
        *PRODUCT_DAY_KEY,
        "(waste_kg >= 0) IS TRUE AS is_kept",
        "if(waste_kg >= 0, co2_kg, NULL) AS given",
        "if(waste_kg >= 0 AND co2_kg IS NULL, median, NULL) AS fill",
    )
    key_totals = (
        union_by_name(
            [
                reports,
                standardize_and_drop_undated(sales, SALES).select(*PRODUCT_DAY_KEY),
            ]
        )
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.expr("count_if(is_kept IS NULL) AS sales"),
            F.expr("sum(int(is_kept)) AS kept"),
            F.expr("count(given) AS reported"),
            F.expr("sum(given) AS reported_kg"),
            F.expr("count(fill) AS imputed"),
            F.expr("sum(fill) AS imputed_kg"),
        )
    )
    origins = key_totals.filter("sales > 0").selectExpr(
        *SITE_DAY_KEY,
        "sales",
        """stack(5,
            'reported', reported,                  reported_kg,
            'imputed',  imputed,                   imputed_kg,
            'unfilled', kept - reported - imputed, 0D,
            'rejected', if(kept = 0, 1L, 0L),      0D,
            'no_waste', if(kept IS NULL, 1L, 0L),  0D
        ) AS (origin, rows_per_sale, kg_per_sale)""",
    )
    return (
        origins.filter("rows_per_sale > 0")
        .groupBy("warehouse_name", period_start("month"), "origin")
        .agg(
            F.expr("sum(sales * rows_per_sale) AS row_count"),
            F.expr("sum(sales * kg_per_sale) AS co2_kg"),
        )
    )
