"""Tests for distributed operators against brute-force reference results."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from footprint_mart.operators.components import find_connected_components
from footprint_mart.operators.constraints import (
    find_key_violations,
    count_table_violations,
)
from footprint_mart.operators.facts import with_date_id
from footprint_mart.operators.joins import lookup_with_default
from footprint_mart.operators.medians import (
    compute_group_medians,
    compute_median_bounds,
)
from footprint_mart.operators.ordering import with_row_numbers, with_running_totals
from footprint_mart.operators.picking import (
    mode_per_key,
    first_per_key,
    max_row_per_key,
)
from footprint_mart.operators.star import StarSchema
from footprint_mart.schemas import DIM_DATE
from tests.building import make_df, settings
from tests.comparing import assert_same_rows, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
DAY = date(2024, 1, 1)


def test_group_medians_are_exact_across_distributions(spark):
    rng = random.Random(2)
    groups = {
        "even": [1.0, 2.0, 4.0, 9.0],
        "single": [-3.5],
        "constant": [7.0] * 50,
        "around zero": [-1.0, -0.0, 0.0, 5e-324, -5e-324, 2.0],
        "two heaps": [1.0] * 20 + [1e9] * 20,
        "with holes": [None, math.nan, math.inf, 1.0, 2.0],
        "wide": [
            rng.uniform(-1, 1) * 10 ** rng.randrange(-300, 300) for _ in range(500)
        ],
        "narrow": [-1e9 + rng.random() for _ in range(1_000)],
        None: [5.0, 6.0, 8.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, "key string, x double", [*rows, ("no values", None)])
    assert dict(compute_group_medians(df, ["key"], "x").collect()) == {
        key: statistics.median(v for v in values if v is not None and math.isfinite(v))
        for key, values in groups.items()
    }


@pytest.mark.parametrize("sortable_rows", [1, 10_000])
def test_weighted_median_bounds_are_exact_regardless_of_sort_threshold(
    spark, sortable_rows
):
    rng = random.Random(3)
    rows = [
        (
            key,
            1000.1 + rng.random() * 10 ** -rng.choice([1, 6, 11, 11, 11]),
            rng.randrange(1, 4),
        )
        for key in range(20)
        for _ in range(rng.randrange(1, 60))
    ]
    expected = []
    for key in range(20):
        group_rows = [row for row in rows if row[0] == key]
        values = [value for _, value, weight in group_rows for _ in range(weight)]
        median_bounds = statistics.median_low(values), statistics.median_high(values)
        expected.append((key, len(group_rows), *median_bounds))
    df = make_df(spark, "key int, x double, weight int", rows)
    result_df = compute_median_bounds(df, ["key"], "x", F.col("weight"), sortable_rows)
    assert sorted(result_df.collect()) == expected


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    rng = random.Random(4)
    values = [rng.choice([None, 7, 7, rng.randrange(100)]) for _ in range(2_000)]
    df = make_df(spark, "x int", zip(values)).repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        numbered_rows = collect_sorted_rows(
            with_row_numbers(df, ["x"], "key", after=2**40), "key", "x"
        )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert numbered_rows == list(enumerate(sorted_values, 2**40 + 1))


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, "a", "b", "b"]), n, rng.randrange(9)) for n in range(900)
    ]
    df = make_df(spark, "team string, n int, amount int", rows).repartition(3)
    with settings(spark, NO_COALESCE_CONF):
        totals = collect_sorted_rows(
            with_running_totals(df, ["n"], {"so_far": F.col("amount")}, ["team"])
        )
    expected = []
    for team in (None, "a", "b"):
        group_rows = [row for row in rows if row[0] == team]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(r[2] for r in group_rows))
        ]
    assert_same_rows(totals, expected)


def test_connected_components_handle_long_chains_hubs_and_self_loops(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(400, 500)),
        (5_000, 5_000),
    ]
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(150)
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    result_df = find_connected_components(
        make_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_per_key_selection_handles_nulls_and_ties(spark):
    rows = [(1, None, "z"), (1, 2, None), (1, 2, "b"), (1, 3, "a"), (1, 3, None)]
    df = make_df(spark, "key int, n int, text string", rows)
    assert collect_sorted_rows(first_per_key(df, ["key"], ["n", "text"])) == [
        (1, 2, "b")
    ]
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["n", "text"])) == [
        (1, 3, "a")
    ]
    assert collect_sorted_rows(mode_per_key(df, ["key"], "text")) == [(1, "a", 1)]


def test_lookup_defaults_unmatched_keys_and_preserves_matched_nulls(spark):
    names_df = make_df(spark, "name string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "name string, city string", [("a", None)])
    result_df = lookup_with_default(names_df, lookup_df, "name", "?")
    assert collect_sorted_rows(result_df) == [(None, "?"), ("a", None), ("b", "?")]


def test_with_date_id_raises_for_date_missing_from_dimension(spark):
    dates_df = make_df(spark, "full_date date", [(DAY,)])
    with pytest.raises(Exception, match="dim_date has no row for 2024-01-01"):
        with_date_id(dates_df, make_df(spark, DIM_DATE.schema, [])).collect()


def test_key_violations_report_null_duplicate_and_orphaned_keys(spark):
    star = StarSchema(
        make_df(
            spark,
            "fact_id bigint, date_id bigint, location_id bigint, product_id bigint",
            [(1, 1, 1, None), (2, 1, 9, 1), (2, 2, 1, 1)],
        ),
        make_df(spark, "date_id bigint, full_date date", [(1, DAY), (2, DAY)]),
        make_df(spark, "location_id bigint", [(1,)]),
        make_df(spark, "product_id bigint", [(1,), (None,)]),
    )
    assert collect_sorted_rows(find_key_violations(star), "column_name", "rule") == [
        ("fact_id", "unique"),
        ("full_date", "unique"),
        ("location_id", "foreign_key"),
        ("product_id", "not_null"),
    ]


def test_counts_violating_rows_per_column_constraint(spark):
    df = make_df(
        spark,
        "date_id bigint, full_date date, year bigint, month int, quarter int, day_of_week string",
        [(1, DAY, 2**31, 1, 1, "x" * 21), (1, None, 1, 1, 1, "x" * 20), (None,) * 6],
    )
    violation_counts = collect_sorted_rows(count_table_violations(df, DIM_DATE))
    assert {(row[0], row[4]) for row in violation_counts} == {("dim_date", 3)}
    assert [row[1:4] for row in violation_counts if row[3]] == [
        ("date_id", "not_null", 1),
        ("date_id", "unique", 2),
        ("day_of_week", "max_length", 1),
        ("full_date", "not_null", 2),
        ("year", "in_range", 1),
    ]
