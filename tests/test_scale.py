"""Tests for query plan scalability, which result checks on small inputs cannot verify."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from footprint_mart.operators import joins
from footprint_mart.operators.conform import join_energy, join_feeds
from footprint_mart.operators.joins import join_group_aggregates
from footprint_mart.operators.ordering import sort_balanced
from footprint_mart.reports import dashboard, estimates, rankings
from footprint_mart.schemas import Feeds
from tests.building import make_df, settings
from tests.comparing import collect_sorted_rows

# Disable broadcasts and lower AQE thresholds so a few thousand rows are planned like terabytes.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df) -> str:
        df.collect()
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1_000}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def hub_heavy(spark):
    """Return a skewed DataFrame in which a third of the rows share one (warehouse, date) key."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        "DATE '2024-01-01' AS full_date",
        "if(id % 3 = 0, 'Hub', string(id)) AS warehouse_name",
        "md5(string(id)) AS product_name",
    )


def test_energy_join_splits_skewed_partition(spark, hub_heavy, final_plan):
    energy_df = spark.range(500).selectExpr(
        "DATE '2024-01-01' AS full_date",
        "string(id) AS warehouse_name",
        "1D AS energy_kwh",
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert "skew=true" in final_plan(join_energy(hub_heavy, energy_df))


@pytest.mark.parametrize("match_nulls", [False, True])
def test_skew_join_matches_regular_join(spark, monkeypatch, match_nulls):
    key_counts = {
        "both": (40, 50),
        "left": (300, 0),
        "right": (0, 300),
        "wide": (2, 400),
    }
    key_counts |= {"tall": (300, 1), "few": (2, 2), "alone": (1, 0), None: (30, 30)}
    rows_by_side = [
        [(key, n) for key in key_counts for n in range(key_counts[key][side])]
        for side in (0, 1)
    ]
    left_df, right_df = (
        make_df(spark, f"key string, n{n} int", rows)
        for n, rows in enumerate(rows_by_side)
    )
    expected = collect_sorted_rows(
        joins.join_on(left_df, right_df, ["key"], match_nulls=match_nulls)
    )
    monkeypatch.setattr(joins, "TILE_ROWS", 100)
    assert (
        collect_sorted_rows(
            joins.skew_join(left_df, right_df, ["key"], match_nulls=match_nulls)
        )
        == expected
    )


@pytest.mark.parametrize("repeated", ["waste", "energy"])
def test_many_to_many_hot_key_is_spread_across_partitions(spark, repeated):
    def make_feed(hot_key_count: int):
        return spark.range(-hot_key_count, 1_000).selectExpr(
            "DATE '2024-01-01' AS full_date",
            *(
                f"string(greatest(id, -1)) AS {dimension}_name"
                for dimension in ("warehouse", "product")
            ),
            *(
                f"1 AS {name}"
                for name in ("warehouse_id", "product_id", "units_sold", "revenue")
            ),
            *(
                f"1D AS {name}"
                for name in ("category", "waste_kg", "co2_kg", "energy_kwh")
            ),
        )

    feeds = Feeds(make_feed(5_000), make_feed(1), make_feed(1))._replace(
        **{repeated: make_feed(5_000)}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        partition_counts_df = (
            join_feeds(feeds).groupBy(F.spark_partition_id()).agg(F.count("energy_kwh"))
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert (
        sum(partition_sizes) == 5_000**2 + 1_000
        and max(partition_sizes) < sum(partition_sizes) / 10
    )


def test_group_aggregate_join_splits_skewed_partition(spark, hub_heavy, final_plan):
    counts_df = hub_heavy.groupBy("warehouse_name").count()
    with settings(spark, NO_BROADCAST_CONF):
        assert "skew=true" not in final_plan(
            hub_heavy.join(counts_df, "warehouse_name")
        )
        assert "skew=true" in final_plan(
            join_group_aggregates(hub_heavy, counts_df, ["warehouse_name"])
        )


def test_balanced_sort_spreads_hot_key_across_partitions(spark, hub_heavy):
    with settings(spark, NO_BROADCAST_CONF):
        partition_ids_df = sort_balanced(hub_heavy, ["warehouse_name"]).select(
            F.spark_partition_id()
        )
        assert partition_ids_df.toPandas().value_counts().max() < 30_000 / 10


def test_dashboard_view_prunes_unused_fact_columns(odd, final_plan):
    plan = final_plan(dashboard.co2_trend_by_region(odd.star()))
    (scan,) = [line for line in plan.splitlines() if "fact_daily" in line]
    assert "IsNotNull(location_id)" in scan
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert columns == ["date_id", "location_id", "product_id", "co2_kg"]


def test_dimension_joins_respect_broadcast_threshold(spark, odd, final_plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in final_plan(odd.star().extract())


@pytest.mark.parametrize(
    "report", [rankings.top_emitting_products, estimates.audit_sample]
)
def test_window_group_limit_applies_before_shuffle(
    odd, final_plan, report, monkeypatch
):
    # Disable the candidate prefilter so the audit sample has to draw from all facts.
    monkeypatch.setattr(estimates, "SHORTLIST_FACTOR", 0)
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(report(odd.star())))
