"""Test that estimates stay within their error bounds on groups far larger than their sketches."""

from __future__ import annotations

import numpy as np
import pytest

from footprint_mart.operators.star import StarSchema
from footprint_mart.reports import estimates
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def star(spark) -> StarSchema:
    """Build a star schema of 120,000 facts over two months, with null regions and categories."""
    return StarSchema(
        spark.range(120_000).selectExpr(
            "id AS fact_id",
            "pmod(hash(id, 1), 2) AS date_id",
            "pmod(hash(id, 2), 4) AS location_id",
            "bigint(pmod(hash(id, 3), 40000)) AS product_id",
            "pmod(hash(id, 4), 50) AS units_sold",
            "CAST(exp(pmod(hash(id, 5), 90000) / 10000) AS DECIMAL(10, 4)) AS waste_kg",
            "CAST(1 AS DECIMAL(10, 4)) AS co2_kg",
        ),
        spark.range(2).selectExpr(
            "id AS date_id", "make_date(2024, int(id) + 1, 1) AS full_date"
        ),
        spark.range(4).selectExpr(
            "id AS location_id", "if(id = 0, NULL, 'West') AS region"
        ),
        spark.range(40_000).selectExpr(
            "id AS product_id",
            "CASE WHEN id < 5 THEN 'Rare' WHEN id < 9000 THEN 'A' END AS category",
        ),
    )


def assert_is_quantile(
    values, estimate: float, quantile: float, rank_error: float
) -> None:
    assert np.mean(values <= estimate) >= quantile - rank_error
    assert np.mean(values >= estimate) >= 1 - quantile - rank_error


def test_approx_median_is_within_rank_error_and_imputes_only_nulls(spark):
    waste_df = spark.range(200_000).selectExpr(
        "'20240101' AS trans_date",
        "CASE WHEN id < 5 THEN 'Rare' WHEN id = 50 THEN 'Unmeasured' ELSE 'A' END AS category",
        "double(id) AS waste_kg",
        "if(id % 50 = 0, NULL, exp(hash(id) / 1e9)) AS co2_kg",
    )
    medians_df, imputed_df = estimates.approx_median_fill(waste_df)
    waste_pdf = waste_df.toPandas()
    median_by_category = dict(
        collect_sorted_rows(medians_df, "category", "fill_co2_kg")
    )
    assert median_by_category.pop("Unmeasured") is None
    for category, median in median_by_category.items():
        assert_is_quantile(
            waste_pdf.co2_kg[waste_pdf.category == category].dropna(),
            median,
            0.5,
            0.001,
        )
    actual = (
        imputed_df.select("waste_kg", "co2_kg")
        .toPandas()
        .sort_values("waste_kg")
        .co2_kg
    )
    np.testing.assert_array_equal(
        actual, waste_pdf.co2_kg.fillna(waste_pdf.category.map(median_by_category))
    )


def test_distinct_counts_are_within_five_percent(star):
    facts = star.joined().toPandas().fillna({"region": "none"})
    rows = estimates.estimate_active_assortment(star).collect()
    assert len(rows) == 4 + 2 + 1
    for row in rows:
        group = facts
        if row.level != "all":
            group = group[group.region == (row.region or "none")]
        if row.level == "region_month":
            group = group[group.full_date == row.month_start]
        listings = len(group[["location_id", "product_id"]].drop_duplicates())
        assert row.products == pytest.approx(group.product_id.nunique(), rel=0.05)
        assert row.listings == pytest.approx(listings, rel=0.05)


def test_waste_rate_quantiles_are_within_half_percent_rank_error(star):
    facts = star.joined().where("units_sold > 0").toPandas()
    facts["rate"] = facts.waste_kg.astype(float) / facts.units_sold
    rates = facts.groupby(["category", "full_date"]).rate
    rows = estimates.waste_rate_quantiles(star).collect()
    assert len(rows) == rates.ngroups
    for row in rows:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            group = rates.get_group((row.category, row.month_start))
            assert_is_quantile(group, estimate, quantile, 0.005)


def test_audit_sample_is_deterministic_and_uniform_with_weights_summing_to_row_count(
    star,
):
    sample = collect_sorted_rows(estimates.audit_sample(star))
    reordered = star._replace(facts=star.facts.orderBy("waste_kg"))
    assert collect_sorted_rows(estimates.audit_sample(reordered)) == sample
    assert collect_sorted_rows(estimates.audit_sample(star, seed=1)) != sample

    keys = [row[0] for row in sample]
    assert len(set(keys)) == len(keys)
    assert sum(row[-1] for row in sample) == pytest.approx(120_000)
    bin_counts, _ = np.histogram(keys, bins=4, range=(0, 120_000))
    assert bin_counts.min() > len(keys) / 6


def test_undersized_candidate_set_does_not_change_audit_sample(star, monkeypatch):
    sample = collect_sorted_rows(estimates.audit_sample(star))
    monkeypatch.setattr(estimates, "SHORTLIST_FACTOR", 0.5)
    assert collect_sorted_rows(estimates.audit_sample(star)) == sample
