"""Warehouse benchmarking models: energy baselines, waste fixed effects and clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import safe_ratio, total
from footprint_mart.operators.cleaning import (
    get_latest_daily_readings,
    standardize_and_drop_undated,
)
from footprint_mart.runtime import materialize, union_by_name, run_concurrently
from footprint_mart.schemas import SALES, SITE_DAY_KEY


def fit_energy_baselines(
    sales: DataFrame, energy: DataFrame, min_days: int = 10
) -> DataFrame:
    """Fit a least-squares regression of daily energy on units sold for each warehouse."""
    sales_by_site_day = standardize_and_drop_undated(sales, SALES).groupBy(
        *SITE_DAY_KEY
    )
    daily_units = sales_by_site_day.agg(F.expr("zeroifnull(sum(units_sold)) AS units"))
    return (
        daily_units.join(get_latest_daily_readings(energy), list(SITE_DAY_KEY))
        .groupBy("warehouse_name")
        .agg(
            F.count("*").alias("days"),
            F.regr_intercept("energy_kwh", "units").alias("idle_kwh"),
            F.regr_slope("energy_kwh", "units").alias("kwh_per_unit"),
            F.when(
                F.min("energy_kwh") < F.max("energy_kwh"),
                F.regr_r2("energy_kwh", "units"),
            ).alias("r_squared"),
            (F.min("units") < F.max("units")).alias("units_vary"),
        )
        .filter((F.col("days") >= min_days) & F.col("units_vary"))
        .drop("units_vary")
    )


def fit_waste_effects(facts: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Decompose log waste per unit into warehouse and product fixed effects.

    Uses backfitting: each effect is fitted in turn to the residuals of the other. The facts are
    scanned once and aggregated by warehouse and product; every iteration reuses those aggregates.
    """
    keyed_facts = facts.dropna(subset=["location_id", "product_id"])
    valid_facts = keyed_facts.filter("units_sold > 0 AND waste_kg > 0")
    site_product_stats = materialize(
        valid_facts.groupBy("location_id", "product_id").agg(
            F.expr("count(*) AS facts"),
            F.expr("sum(ln(double(waste_kg) / units_sold)) AS log_sum"),
        )
    )
    global_mean = site_product_stats.selectExpr(
        "zeroifnull(sum(log_sum) / sum(facts))"
    ).first()[0]

    def fit_effects(key: str, other_effects: DataFrame | None) -> DataFrame:
        if other_effects is None:
            with_effects = site_product_stats.withColumn("effect", F.lit(0.0))
        else:
            with_effects = site_product_stats.join(
                other_effects.drop("facts"), other_effects.columns[0]
            )
        effect = (
            F.expr("sum(log_sum - facts * effect) / sum(facts)") - global_mean
        ).alias("effect")
        return materialize(
            with_effects.groupBy(key).agg(F.sum("facts").alias("facts"), effect)
        )

    site_effects = None
    for _ in range(num_iterations):
        product_effects = fit_effects("product_id", site_effects)
        site_effects = fit_effects("location_id", product_effects)
    return union_by_name(
        effects.toDF("member_id", "facts", "effect").selectExpr(
            f"'{kind}' AS kind", "member_id", "facts", "exp(effect) AS waste_index"
        )
        for kind, effects in (("warehouse", site_effects), ("product", product_effects))
    )


def cluster_warehouses(
    facts: DataFrame, num_clusters: int = 4, num_starts: int = 4
) -> DataFrame:
    """Cluster warehouses on log-transformed, standardised volume, waste and energy features.

    K-means can converge to a poor local optimum, so fit several seeds and keep the lowest-cost model.
    """
    features = {
        "units_per_fact": safe_ratio("units_sold", "facts"),
        "waste_per_unit": safe_ratio("waste_kg", "units_sold"),
        "kwh_per_unit": safe_ratio("energy_kwh", "units_sold"),
    }
    site_features = materialize(
        facts.filter("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("facts"),
            *map(total, ("units_sold", "waste_kg", "energy_kwh")),
        )
        .filter("units_sold > 0 AND waste_kg > 0 AND energy_kwh > 0")
        .select(
            "location_id", *(feature.alias(name) for name, feature in features.items())
        )
    )
    num_sites, *feature_stats = site_features.selectExpr(
        "count(*)",
        *(
            f"(avg(ln({n})), stddev_pop(ln({n})), min(ln({n})) < max(ln({n})))"
            for n in features
        ),
    ).first()
    if not num_sites:
        return site_features.withColumn("segment", F.lit(0))
    z_scores = [
        (F.ln(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]
    train_df = site_features.withColumn("features", array_to_vector(F.array(*z_scores)))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="segment")
        for seed in range(num_starts)
    ]
    models = run_concurrently(
        *(partial(estimator.fit, train_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(train_df).drop("features")
