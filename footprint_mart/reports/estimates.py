"""Approximate reports with known error bounds, built from bounded-size sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.functions.numbers import safe_ratio, total
from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.cleaning import fill_from_medians, get_valid_waste_reports
from footprint_mart.operators.facts import with_full_date
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.star import StarSchema
from footprint_mart.runtime import materialize, write_measured

# A quantile sketch with accuracy n has a relative rank error of at most 1/n.
MEDIAN_ACCURACY = 10_000
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Oversampling factor: the audit sample prefilters to about this multiple of its target size.
SHORTLIST_FACTOR = 4


def approx_median_fill(waste: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Impute missing CO2 with approximate category medians; return fill stats and imputed rows."""
    valid_df = get_valid_waste_reports(waste)
    fill_stats = materialize(
        valid_df.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.count("co2_kg").alias("known_rows"),
            F.count_if(F.isnull("co2_kg")).alias("missing_rows"),
            F.percentile_approx("co2_kg", 0.5, MEDIAN_ACCURACY).alias("fill_co2_kg"),
        )
    )
    medians = fill_stats.selectExpr("category", "fill_co2_kg AS median")
    return fill_stats, fill_from_medians(valid_df, medians, "category", "co2_kg")


def estimate_active_assortment(star: StarSchema) -> DataFrame:
    """Estimate distinct products and warehouse-product pairs by region-month, region and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the rollup levels.
    """
    facts = with_full_date(
        star.facts.filter("product_id IS NOT NULL"), star.dates, "inner"
    )
    hll_keys = {
        "products": F.col("product_id"),
        "listings": F.xxhash64("location_id", "product_id"),
    }
    sketches = (
        star.describe(facts, ["location_id"])
        .groupBy("region", period_start("month"))
        .agg(
            F.count("*").alias("facts"),
            *(
                F.hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(n)
                for n, key in hll_keys.items()
            ),
        )
    )
    level = first_matching_label(
        {
            "region_month": F.grouping("month_start") == 0,
            "region": F.grouping("region") == 0,
        },
        "all",
    )
    return (
        sketches.rollup("region", "month_start")
        .agg(
            level.alias("level"),
            F.sum("facts").alias("facts"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hll_keys
            ),
        )
        .select("level", "region", "month_start", "facts", *hll_keys)
    )


def waste_rate_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the p50, p90 and p99 of waste per unit sold for each category and month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    rate = F.col("waste_kg").cast("double") / F.col("units_sold")
    estimates = F.percentile_approx(rate, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        star.describe(star.facts, ["date_id", "product_id"])
        .filter("units_sold > 0 AND waste_kg > 0")
        .groupBy("category", period_start("month"))
        .agg(
            F.count("*").alias("facts"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_heavy_emitters(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the warehouses and products that each account for at least ``min_share`` of total CO2.

    Both are aggregated in one scan. Partial aggregation before the shuffle makes the exact result
    no more expensive than a sketch.
    """
    member_totals = materialize(
        facts.filter("co2_kg > 0")
        .selectExpr(
            "stack(2, 'warehouse', location_id, 'product', product_id) AS (kind, member_id)",
            "co2_kg",
        )
        .groupBy("kind", "member_id")
        .agg(total("co2_kg"))
    )
    grand_total = (
        member_totals.filter("kind = 'warehouse'").agg(total("co2_kg")).scalar()
    )
    return (
        member_totals.withColumn("total_co2_kg", grand_total)
        .filter(
            F.isnotnull("member_id")
            & (safe_ratio("co2_kg", "total_co2_kg") >= min_share)
        )
        .selectExpr(
            "kind", "member_id", "double(co2_kg) AS estimated_co2_kg", "total_co2_kg"
        )
    )


def audit_sample(star: StarSchema, per_stratum: int = 50, seed: int = 0) -> DataFrame:
    """Return a reproducible, weighted random sample of facts, stratified by region and category.

    Each fact's ``lot`` is a hash of its key, and the rows with the lowest values are sampled. Only
    candidates below a threshold based on stratum size need sorting. If there are too few, sampling
    falls back to all facts, with the limit applied in each task before the shuffle.
    """
    stratum_keys = ["region", "category"]
    facts = star.describe(star.facts, ["location_id", "product_id"]).selectExpr(
        "fact_id",
        *stratum_keys,
        "co2_kg",
        f"xxhash64({seed}, fact_id) / pow(2, 64) + 0.5 AS lot",
    )
    quota = f"least(stratum_facts, {per_stratum})"
    stratum_sizes, target_count = write_measured(
        facts.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_facts")),
        f"sum({quota})",
    )
    facts = join_on(facts, stratum_sizes, stratum_keys, "inner", match_nulls=True)

    def sample_strata(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*stratum_keys).orderBy("lot", "fact_id")
        )
        sampled = df.withColumn("place", row_number).filter(
            F.col("place") <= per_stratum
        )
        return sampled.drop("lot", "place").withColumn(
            "weight", F.expr(f"stratum_facts / {quota}")
        )

    candidates = facts.filter(
        F.expr("lot * stratum_facts") <= per_stratum * SHORTLIST_FACTOR
    )
    sample, sample_count = write_measured(sample_strata(candidates), "count(*)")
    return sample if sample_count == target_count else sample_strata(facts)
