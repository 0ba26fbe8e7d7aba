"""Tests that streams produce the same tables despite restarts, replays and out-of-order input."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footprint_mart.catalog import get_expected_sql
from footprint_mart.operators.facts import DATED_FACT_COLUMNS
from footprint_mart.plans.summaries import facts_after_key
from footprint_mart.schemas import ENERGY, SALES, WASTE, Feeds
from footprint_mart.sources.store import Run, scratch_store
from footprint_mart.streaming import current_tables, loads, queries
from footprint_mart.streaming.matching import (
    MATCHES_TABLE,
    RECENT_REPORTS,
    RECENT_SALES,
    WasteMatcher,
)
from footprint_mart.streaming.running_medians import MEDIANS_TABLE, update_medians
from footprint_mart.streaming.silence import InactivityDetector
from tests.building import make_df, write_files
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.small_delivery import FACTS, SALES_CSV, WASTE_CSV, write_feed_files

START = datetime(2024, 3, 5, 2, 30)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends a batch to a source directory and returns a stream over it."""

    def append_batch(source_dir: str, df):
        df.write.parquet(str(tmp_path / source_dir), "append")
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / source_dir))

    return append_batch


@pytest.fixture
def despite_crashes(monkeypatch):
    """Run a job three times: crash just before publishing, crash just after, then complete."""
    publish = Run.publish

    def run_with_crashes(job) -> None:
        for crash_after_publish in (False, True):

            def failing_publish(
                pending_run: Run, crash_after_publish: bool = crash_after_publish
            ) -> None:
                if crash_after_publish:
                    publish(pending_run)
                raise SystemError("the machine was lost")

            with monkeypatch.context() as patch:
                patch.setattr(Run, "publish", failing_publish)
                with pytest.raises(
                    StreamingQueryException, match="the machine was lost"
                ):
                    job()
        job()

    return run_with_crashes


def scattered(df, bucket: int):
    """Return one of two hash buckets that ignore time order and can separate duplicate rows."""
    return df.filter(F.pmod(F.hash(F.monotonically_increasing_id()), 2) == bucket)


def count_rows_written(store) -> int:
    files = Path(store.root.removeprefix("file:")).rglob("*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in files)


def test_incremental_load_with_replays_matches_full_load(
    warehouse, sites, tmp_path, despite_crashes
):
    header, *lines = SALES_CSV.splitlines(keepends=True)
    input_dir = write_feed_files(tmp_path, sales="".join([header, *lines[:3]]))
    job = loads.IncrementalLoad(warehouse, sites)
    job.run(input_dir)
    write_files(
        tmp_path, {"sales/b.csv": "".join([header, *lines[3:], "soon,1,N,1,K,1,1\n"])}
    )
    despite_crashes(lambda: job.run(input_dir))

    facts_df = facts_after_key(warehouse.snapshot())
    assert collect_sorted_rows(facts_df, *DATED_FACT_COLUMNS) == FACTS
    assert collect_sorted_rows(facts_df, "fact_id") == [(key,) for key in range(1, 8)]
    successful_runs_df = warehouse.read("etl_log").filter("status = 'SUCCESS'")
    assert collect_sorted_rows(
        successful_runs_df, "records_processed", "records_failed"
    ) == [(3, 1), (4, 0)]
    assert collect_sorted_rows(warehouse.read("quarantine"), "reason") == [("undated",)]


def test_each_report_is_parsed_counted_and_quarantined_once(warehouse, sites, tmp_path):
    job = loads.IncrementalLoad(warehouse, sites)
    input_dir = write_feed_files(tmp_path)
    job.run(input_dir)
    # Synthetic input: two malformed reports, an unmatched negative report, and a duplicate sale.
    late_reports = [
        "soon,North,Lamp,Lighting,1,1",
        "20260105,North",
        "20260105,Pier,Lamp,Lighting,-1,1",
    ]
    resent_csv = "\n".join(SALES_CSV.splitlines()[:3])
    waste_csv = "\n".join([WASTE_CSV.splitlines()[0], *late_reports])
    corrupted_files = {
        "waste/a.csv": "would be\nrejected",
        "energy/a.csv": "would be\nrejected",
    }
    write_files(
        tmp_path,
        {"waste/b[1].csv": waste_csv, "sales/b.csv": resent_csv, **corrupted_files},
    )
    assert [result.facts_loaded for result in job.run(input_dir)] == [2]
    assert job.run(input_dir) == []

    facts = collect_sorted_rows(
        facts_after_key(warehouse.snapshot()), *DATED_FACT_COLUMNS
    )
    assert facts == sorted(FACTS + FACTS[:2])
    assert collect_sorted_rows(
        warehouse.read("etl_log"), "log_id", "records_failed"
    ) == [(1, 1), (2, 1)]
    assert collect_sorted_rows(warehouse.read("quarantine"), "reason") == [
        ("field_count",),
        ("undated",),
    ]


def test_update_medians_is_exact_and_returns_changed_categories(spark):
    run, seen = scratch_store(spark).begin(), {"a": [], "b": []}
    batches = [
        ({"a": [1.0, 900.0], "b": [5 + n / 1e6 for n in range(50)]}, ["a", "b"]),
        ({"a": [-3.0, 0.0, 0.0], "b": [1.0, 9.0]}, ["a"]),
        ({"b": [5.0000251] * 3}, ["b"]),
    ]
    for batch, changed_categories in batches:
        rows = [(name, value) for name, values in batch.items() for value in values]
        batch_df = make_df(
            spark, "category string, co2_kg double", [*rows, (None, 1.0), ("a", None)]
        )
        assert collect_sorted_rows(update_medians(run, batch_df)) == [
            *zip(changed_categories)
        ]
        seen = {name: values + batch.get(name, []) for name, values in seen.items()}
        assert collect_sorted_rows(run.read(MEDIANS_TABLE)) == [
            (name, median(seen[name])) for name in seen
        ]


def test_write_volume_is_independent_of_history_when_medians_are_unchanged(
    spark, arrive
):
    def count_incremental_writes(weeks: int) -> int:
        def restate(days: list[datetime]) -> int:
            sales = [(f"{day:%Y-%m-%d}", 1, "N", 1, "K", 1, 1.0) for day in days]
            co2_reports = [
                (d, kg) for d in days for kg in (None, 99.0, 99.0 - d.day, 99.0 + d.day)
            ]
            waste = [
                (f"{day:%Y%m%d}", "N", "K", "Kitchen", 1.0, kg)
                for day, kg in co2_reports
            ]
            rows_by_feed = {SALES: sales, ENERGY: [], WASTE: waste}
            streams = [
                arrive(f"{f.name}{weeks}", make_df(spark, f.schema, rows_by_feed[f]))
                for f in rows_by_feed
            ]
            loads.restate_facts(Feeds(*streams), store)
            return count_rows_written(store)

        store = scratch_store(spark)
        baseline_count = restate(
            [START - timedelta(weeks=offset + 1) for offset in range(weeks)]
        )
        return restate([START]) - baseline_count

    assert count_incremental_writes(weeks=20) == count_incremental_writes(weeks=1)


def test_facts_are_restated_regardless_of_arrival_order(spark, odd, arrive):
    store, snapshots = scratch_store(spark), []
    for bucket in (0, 1):
        streams = [
            arrive(f.name, scattered(df, bucket)) for df, f in odd.feeds().described()
        ]
        loads.restate_facts(Feeds(*streams), store)
        snapshots.append(set(collect_sorted_rows(loads.read_restated_facts(store))))
    assert snapshots[0] - snapshots[1], "no early fact was revised"
    expected_sql = get_expected_sql(queries.stream_late_data_restatement)
    assert_matches_sql(loads.read_restated_facts(store), expected_sql, odd.path)


def test_report_from_later_month_restates_earlier_imputed_fact(spark, arrive):
    def restate(sales, waste):
        rows_by_feed = {SALES: sales, ENERGY: [], WASTE: waste}
        streams = [
            arrive(f.name, make_df(spark, f.schema, rows))
            for f, rows in rows_by_feed.items()
        ]
        loads.restate_facts(Feeds(*streams), store)
        return collect_sorted_rows(loads.read_restated_facts(store), "co2_kg")

    store = scratch_store(spark)
    sale = ("2024-01-01", 1, "N", 1, "K", 1, 1.0)
    null_co2_report = ("20240101", "N", "K", "Kitchen", 1.0, None)
    assert restate(
        [sale], [null_co2_report, ("20240101", "S", "K", "Kitchen", 1.0, 2.0)]
    ) == [(2,)]
    assert restate([], [("20240301", "S", "K", "Kitchen", 1.0, 6.0)]) == [(4,)]


@pytest.mark.parametrize(
    ("job", "feed", "table", "columns", "query"),
    [
        (
            current_tables.deduplicate_sales,
            SALES,
            current_tables.DISTINCT_SALES,
            SALES.columns,
            queries.stream_resend_dedup,
        ),
        (
            current_tables.upsert_readings,
            ENERGY,
            current_tables.CURRENT_READINGS,
            [
                "warehouse_name",
                "full_date",
                "energy_kwh",
                "solar_pct",
                "received_at",
                "versions",
            ],
            queries.stream_latest_energy_upsert,
        ),
        (
            current_tables.watch_waste_quality,
            WASTE,
            current_tables.WASTE_QUALITY,
            ["*"],
            queries.stream_waste_quality_alerts,
        ),
    ],
    ids=["distinct sales", "current readings", "waste quality"],
)
def test_current_tables_tolerate_crashes_and_out_of_order_input(
    spark, odd, arrive, despite_crashes, job, feed, table, columns, query
):
    store = scratch_store(spark)
    job(arrive("inbox", scattered(odd.feed(feed), 0)), store)
    stream_df = arrive("inbox", scattered(odd.feed(feed), 1))
    despite_crashes(lambda: job(stream_df, store))
    assert_matches_sql(
        store.read(table).select(*columns), get_expected_sql(query), odd.path
    )


def test_dashboard_totals_count_a_replayed_batch_once(
    spark, odd, arrive, despite_crashes
):
    store, star = scratch_store(spark), odd.star()
    streaming_star = star._replace(facts=arrive("facts", scattered(star.facts, 0)))
    current_tables.maintain_dashboard_totals(streaming_star, store)
    arrive("facts", scattered(star.facts, 1))
    despite_crashes(
        lambda: current_tables.maintain_dashboard_totals(streaming_star, store)
    )
    totals_df = store.read(current_tables.DASHBOARD_TOTALS)
    assert_matches_sql(
        totals_df, get_expected_sql(queries.stream_dashboard_totals), odd.path
    )


def test_matcher_emits_matches_incrementally_and_evicts_expired_state(spark, arrive):
    def run_batch(
        sale_lags: dict[str, timedelta], report_lags: dict[str, timedelta]
    ) -> list[tuple]:
        sales = [
            ("2024-03-01", 1, "N", 1, p, 1, 1.0, START + lag)
            for p, lag in sale_lags.items()
        ]
        waste = [
            ("20240301", "N", p, "C", 2.0, 3.0, START + lag)
            for p, lag in report_lags.items()
        ]
        matcher.run(
            arrive("sales", make_df(spark, SALES.archive_schema, sales)),
            arrive("waste", make_df(spark, WASTE.archive_schema, waste)),
        )
        return collect_sorted_rows(
            matcher.store.read(MATCHES_TABLE), "product_name", "waste_kg"
        )

    matcher = WasteMatcher(scratch_store(spark))
    sale_lags = dict.fromkeys(["early", "in time", "too late"], timedelta(0))
    assert run_batch(sale_lags, {"early": timedelta(-7)}) == [("early", 2.0)]
    matched = [("early", 2.0), ("in time", 2.0)]
    baseline_count = count_rows_written(matcher.store)
    assert (
        run_batch({}, {"in time": timedelta(7), "too late": timedelta(7, 0, 1)})
        == matched
    )
    assert count_rows_written(matcher.store) - baseline_count == len(
        ["in time", "too late", "pair", "clocks"]
    )
    assert run_batch({"last": timedelta(40)}, {"other": timedelta(40)}) == [
        *matched,
        ("too late", None),
    ]
    assert collect_sorted_rows(matcher.store.read(RECENT_SALES), "product_name") == [
        ("last",)
    ]
    assert collect_sorted_rows(matcher.store.read(RECENT_REPORTS), "product_name") == [
        ("other",)
    ]
    for _ in range(2):
        matcher.close()
    unmatched_df = matcher.store.read(MATCHES_TABLE).filter("waste_kg IS NULL")
    assert collect_sorted_rows(unmatched_df, "product_name") == [
        ("last",),
        ("too late",),
    ]


def test_open_inactivity_period_closes_when_events_resume(spark, arrive):
    def run_batch(*events: tuple[str | None, int]) -> list[tuple]:
        rows = [
            (None, name, *[None] * 4, START + timedelta(hours=hour))
            for name, hour in events
        ]
        detector.run(arrive("energy", make_df(spark, ENERGY.archive_schema, rows)))
        return [
            (name, end is None, hours)
            for name, _, end, hours in collect_sorted_rows(detector.silences())
        ]

    detector = InactivityDetector(scratch_store(spark))
    assert run_batch(("A", 0), ("B", 0), ("B", 48)) == []
    assert run_batch((None, 49)) == [("A", True, 49)]
    assert run_batch(("A", 150), ("A", 150)) == [("A", False, 150), ("B", True, 102)]
