"""Tests that jobs avoid unnecessary shuffles and writes."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from footprint_mart.operators import joins
from footprint_mart.operators.cleaning import side_by_side
from footprint_mart.operators.conform import standardize_feeds, join_feeds
from footprint_mart.plans import jobs, load, replay
from footprint_mart.plans.extract import extract
from footprint_mart.schemas import ENERGY, SALES, WASTE, Feeds
from footprint_mart.sources.csv_files import read_delivery, write_feeds
from footprint_mart.streaming.matching import MATCHES_TABLE, WasteMatcher
from tests.building import spy_on, make_df
from tests.comparing import collect_sorted_rows
from tests.small_delivery import write_feed_files


def make_feeds(spark, *extra_sales: tuple) -> Feeds:
    """Build 100 sales, each with its own warehouse, product and reports, plus any extra sales."""
    sales = [("2024-01-01", n, f"W{n}", n, f"P{n}", 1, 2.0) for n in range(100)]
    energy = [("1/1/2024", f"W{n}", "Tacoma", 5.0, 0.0, None) for n in range(100)]
    waste = [
        ("20240101", f"W{n}", f"P{n}", "Kitchen", 3.0, float(n) or None)
        for n in range(100)
    ]
    tables = (SALES, [*sales, *extra_sales]), (ENERGY, energy), (WASTE, waste)
    return Feeds(*(make_df(spark, feed.schema, rows) for feed, rows in tables))


def test_quarantine_replay_joins_only_repair_candidates(
    spark, warehouse, sites, monkeypatch
):
    feeds = make_feeds(spark, ("2024-01-01", None, "W0", 0, None, 9, 2.0))
    jobs.load_tables(warehouse, feeds, sites, load.CSV_LOAD)
    joined_counts = spy_on(
        monkeypatch,
        load,
        "join_and_fill",
        lambda input_feeds: input_feeds.sales.count(),
    )
    changes_df = replay.replay_quarantine(warehouse, feeds, sites).changes
    # Missing CO2 is still imputed with the median of all reports.
    assert collect_sorted_rows(
        changes_df, "location_id", "product_id", "units_sold", "co2_kg"
    ) == [(0, 0, 9, 50)]
    # The first join gets the invalid sale and the sale with the same name; the second, only the repaired sale.
    assert joined_counts == [2, 1]


def test_upsert_compares_only_rows_with_duplicate_keys(
    spark, warehouse, sites, monkeypatch
):
    resent_sale = ("2024-01-01", 1, "W1", 1, "P1", 9, 2.0)
    renamed_sale = ("2024-01-01", 2, "Annex", 2, "P2", 9, 2.0)
    version_counts = spy_on(
        monkeypatch, load, "latest_versions", lambda df, *_: df.count()
    )
    grain_dedup_counts = spy_on(
        monkeypatch, load, "first_per_key", lambda df, *_: df.count()
    )
    jobs.load_tables(
        warehouse, make_feeds(spark, resent_sale, renamed_sale), sites, load.UPSERT
    )
    facts = collect_sorted_rows(
        warehouse.read("fact_daily"), "location_id", "units_sold"
    )
    assert sorted(facts) == [(n, 9 if n in (1, 2) else 1) for n in range(100)]
    assert sorted(version_counts) == [0, 0, 2] and grain_dedup_counts == [2]


def test_matched_sales_are_not_joined_again(spark, warehouse, tmp_path, monkeypatch):
    on_time = datetime(2024, 1, 2)
    late = datetime(2024, 3, 1)
    sales = [("2024-01-01", 1, "W", n, f"P{n}", 1, 2.0, on_time) for n in range(50)]
    # P0 has no report, and the report for P1 arrives too late to match.
    arrival_times = {n: late if n == 1 else on_time for n in range(1, 50)}
    waste = [
        ("20240101", "W", f"P{n}", "Kitchen", 3.0, 4.0, ts)
        for n, ts in arrival_times.items()
    ]
    streams = []
    for feed, rows in ((SALES, sales), (WASTE, waste)):
        source_dir = str(tmp_path / feed.name)
        make_df(spark, feed.archive_schema, rows).write.parquet(source_dir)
        streams.append(spark.readStream.schema(feed.archive_schema).parquet(source_dir))
    rejoined_counts = spy_on(
        monkeypatch, WasteMatcher, "_alone", lambda _, df, __: df.count()
    )
    WasteMatcher(warehouse).run(*streams)
    matches_df = warehouse.read(MATCHES_TABLE)
    assert collect_sorted_rows(
        matches_df.filter("waste_kg IS NULL"), "product_name"
    ) == [("P0",), ("P1",)]
    assert matches_df.count() == 50 and rejoined_counts == [2]


def test_join_feeds_uses_a_single_shuffle(spark, capsys):
    join_feeds(standardize_feeds(make_feeds(spark))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort ") == 1


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize(("slice_rows", "copies"), [(10_000, 0), (100, 0), (100, 500)])
def test_nested_key_join_matches_sequential_joins(
    spark, monkeypatch, match_nulls, slice_rows, copies
):
    keys = [
        (site, item) for site in ("hub", "a", "b", "c", None) for item in (1, 2, None)
    ]
    keys += [("hub", item) for item in range(400)]
    left_rows = [(*key, n) for n, key in enumerate(keys + [("a", 1)] * copies)]
    item_rows = [(*key, n or None) for i, key in enumerate(keys) for n in range(i % 4)]
    site_rows = [
        ("hub", 1),
        ("hub", 1),
        ("a", None),
        ("a", 2),
        (None, 3),
        ("unsold", 4),
    ]
    left_df = make_df(spark, "site string, item int, n int", left_rows)
    item_join = make_df(spark, "site string, item int, x int", item_rows), [
        "site",
        "item",
    ]
    site_join = make_df(spark, "site string, y int", site_rows), ["site"]
    expected_df = left_df
    for join_args in (item_join, site_join):
        expected_df = joins.join_on(expected_df, *join_args, match_nulls=match_nulls)
    monkeypatch.setattr(joins, "SLICE_ROWS", slice_rows)
    fallback_calls = spy_on(monkeypatch, joins, "_join_in_turn", lambda *_: True)
    joined_df = joins.join_nested_keys(
        left_df, item_join, site_join, match_nulls=match_nulls
    )
    assert joined_df.columns == expected_df.columns and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(expected_df)
    assert bool(fallback_calls) == bool(copies)


def test_fact_ids_for_known_sites_are_assigned_from_materialized_rows(
    warehouse, sites, tmp_path, monkeypatch
):
    row_counts = spy_on(
        monkeypatch, load, "number_saved_rows", lambda df, *_: df.count()
    )
    jobs.load_csv(warehouse, write_feed_files(tmp_path), sites, load.STAGED_LOAD)
    assert collect_sorted_rows(warehouse.read("fact_daily"), "fact_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert row_counts == [4]


def test_tables_are_written_with_zstd(spark, warehouse, tmp_path):
    assert warehouse.save("numbers", spark.range(100, numPartitions=1)).count() == 100
    (part_file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_extracted_rows_are_not_partitioned_by_section(spark):
    extracted = extract(
        side_by_side(make_feeds(spark, ("soon", 1, "W", 1, "P", 1, 2.0)))
    )
    assert [df.count() for df in extracted.feeds()] == [100, 100, 100]
    assert collect_sorted_rows(extracted.rejected(), "origin", "reason") == [
        ("sales", "undated")
    ]
    assert not any("section=" in path for path in extracted.rows.inputFiles())


def test_written_feeds_are_gzipped_and_round_trip(spark, tmp_path):
    df = read_delivery(spark, write_feeds(make_feeds(spark), str(tmp_path)))
    counts = collect_sorted_rows(df.groupBy("feed", "reason").count())
    assert counts == [("energy", None, 100), ("sales", None, 100), ("waste", None, 100)]
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".gz"}
