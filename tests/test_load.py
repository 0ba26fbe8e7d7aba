"""Tests for load output, atomicity on failure, retries and idempotency."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from footprint_mart.operators import dimensions
from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.operators.facts import DATED_FACT_COLUMNS
from footprint_mart.plans import dimension_loads, load
from footprint_mart.plans.jobs import load_csv, load_lake, load_tables
from footprint_mart.plans.load import (
    BACKFILL,
    CSV_LOAD,
    FULL_REFRESH,
    STAGED_LOAD,
    UPSERT,
)
from footprint_mart.plans.maintenance import compact_table
from footprint_mart.plans.replay import replay_quarantine
from footprint_mart.plans.staged import StagedLoad
from footprint_mart.plans.summaries import facts_after_key
from footprint_mart.plans.warehouse import (
    import_warehouse,
    create_tables,
    log_run,
    shallow_clone,
)
from footprint_mart.quality.stored import reconcile_feeds
from footprint_mart.schemas import (
    ENERGY,
    FEEDS,
    SALES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    WASTE,
    Feeds,
)
from footprint_mart.sources.lake import Lake
from footprint_mart.sources.store import TableStore
from footprint_mart.sources.tables import DataFolder
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.small_delivery import (
    DECEMBER,
    ENERGY_CSV,
    FACTS,
    JANUARY,
    KNOWN_SITE_FACTS,
    NEGATIVE_WASTE,
    SALES_CSV,
    WASTE_CSV,
    write_feed_files,
)

LOG_COLUMNS = (
    "log_id",
    "source",
    "records_processed",
    "records_failed",
    "status",
    "message",
)


def collect_facts(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        facts_after_key(warehouse.snapshot()), *DATED_FACT_COLUMNS
    )


def collect_fact_ids(warehouse) -> list[int]:
    return [
        fact_id
        for (fact_id,) in collect_sorted_rows(warehouse.read("fact_daily"), "fact_id")
    ]


def collect_star_tables(warehouse) -> list[list[tuple]]:
    return [collect_sorted_rows(warehouse.read(table.name)) for table in STAR_TABLES]


def test_create_tables_creates_empty_typed_tables_and_is_idempotent(warehouse, odd):
    for table in WAREHOUSE_TABLES:
        assert warehouse.read(table.name).schema == table.schema
        assert warehouse.read(table.name).isEmpty()
    for _ in range(2):
        import_warehouse(warehouse, odd)
        create_tables(warehouse)
    for table in WAREHOUSE_TABLES:
        assert collect_sorted_rows(warehouse.read(table.name)) == collect_sorted_rows(
            odd.table(table)
        )


def test_load_populates_star_tables_and_etl_log(warehouse, sites, tmp_path):
    load_csv(warehouse, write_feed_files(tmp_path), sites)
    assert collect_facts(warehouse) == FACTS
    assert collect_star_tables(warehouse)[1:] == [
        [(1, DECEMBER, 2025, 12, 4, "Wednesday"), (2, JANUARY, 2026, 1, 1, "Friday")],
        [(1, "North", "Tacoma", "US", "West"), (2, "Pier", "Unknown", "US", "Unknown")],
        [(1, "Kettle", None, None), (2, "Lamp", "Lighting", None)],
    ]
    log_df = warehouse.read("etl_log")
    assert collect_sorted_rows(log_df, *LOG_COLUMNS) == [
        (1, "all_sources", 7, 1, "SUCCESS", "Loaded 7 fact records")
    ]
    assert (
        collect_sorted_rows(warehouse.read("fact_daily"), "created_at")
        == collect_sorted_rows(log_df, "run_time") * 7
    )


def test_append_is_idempotent_per_run_id_and_full_refresh_overwrites_facts(
    warehouse, sites, tmp_path
):
    folder = write_feed_files(tmp_path)
    load_csv(warehouse, folder, sites, run_id="monday")
    dimension_rows = collect_star_tables(warehouse)[1:]
    assert load_csv(warehouse, folder, sites, run_id="monday") is None
    load_csv(warehouse, folder, sites, run_id="tuesday")
    assert collect_fact_ids(warehouse) == list(range(1, 15))

    load_csv(warehouse, folder, sites, FULL_REFRESH)
    assert collect_fact_ids(warehouse) == list(range(1, 8))
    assert collect_star_tables(warehouse)[1:] == dimension_rows
    assert collect_sorted_rows(warehouse.read("etl_log"), "log_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(("trusted", "co2"), [(True, 8), (False, 0)])
def test_waste_rows_missing_weight_are_kept_only_in_trusted_feed_without_negatives(
    warehouse, sites, tmp_path, trusted, co2
):
    folder = write_feed_files(tmp_path, waste=WASTE_CSV.replace(NEGATIVE_WASTE, ""))
    load_csv(warehouse, folder, sites, replace(CSV_LOAD, trust_clean_waste=trusted))
    assert [fact[5] for fact in collect_facts(warehouse) if fact[1:3] == (1, 2)] == [
        co2,
        co2,
    ]


def test_optional_corrections_preserve_energy_total_and_fill_category(
    warehouse, sites, tmp_path
):
    corrected_config = replace(
        CSV_LOAD, energy_divisor=None, prefer_known_category=True
    )
    load_csv(warehouse, write_feed_files(tmp_path), sites, corrected_config)
    assert sum(fact[6] for fact in collect_facts(warehouse)) == Decimal("350.01")
    assert collect_sorted_rows(warehouse.read("dim_product"), "category") == [
        ("Kitchen",),
        ("Lighting",),
    ]


def test_duplicate_energy_reading_fans_out_sales_rows(warehouse, sites, tmp_path):
    csv_with_duplicate = ENERGY_CSV + ENERGY_CSV.splitlines()[1]
    load_csv(warehouse, write_feed_files(tmp_path, energy=csv_with_duplicate), sites)
    facts = collect_facts(warehouse)
    assert (len(facts), sum(fact[4] for fact in facts)) == (9, 990)


# Synthetic rows that each violate one validation rule.
BAD_SALES = {
    "undated": "2026-02-31,1,North,1,Kettle,1,1\n",
    "bad_number": "2026-01-05,1,North,1,Kettle,many,1\n",
    "field_count": "2026-01-05,1,North\n",
    "missing_units_sold": "2026-01-05,1,North,1,Kettle,,1\n",
    "warehouse_name_too_long": f"2026-01-05,9,North{'h' * 96},1,Kettle,1,1\n",
    "revenue_out_of_range": "2026-01-05,1,North,1,Kettle,1,10000000000\n",
}


def test_invalid_rows_are_quarantined_with_reason(warehouse, sites, tmp_path):
    folder = write_feed_files(tmp_path, sales=SALES_CSV + "".join(BAD_SALES.values()))
    load_csv(warehouse, folder, sites, run_id="monday")
    assert collect_facts(warehouse) == FACTS
    quarantined = collect_sorted_rows(
        warehouse.read("quarantine"), "reason", "run_id", "record"
    )
    assert [row[:2] for row in quarantined] == [
        (reason, "monday") for reason in sorted(BAD_SALES)
    ]
    assert all("North" in row[2] for row in quarantined)


@pytest.mark.parametrize(
    "reason", ["undated", "missing_units_sold", "unlisted_warehouse"]
)
def test_strict_mode_failure_writes_only_failed_log_row(
    warehouse, sites, tmp_path, reason
):
    folder = write_feed_files(tmp_path, sales=SALES_CSV + BAD_SALES.get(reason, ""))
    strict_config = replace(
        CSV_LOAD, strict=True, listed_sites_only=reason == "unlisted_warehouse"
    )
    with pytest.raises(ConstraintError, match=reason):
        load_csv(warehouse, folder, sites, strict_config)
    assert collect_star_tables(warehouse) == [[]] * 4
    ((*log_fields, message),) = collect_sorted_rows(
        warehouse.read("etl_log"), *LOG_COLUMNS
    )
    assert log_fields == [1, "all_sources", 0, 0, "FAILED"] and reason in message


def test_full_refresh_keeps_existing_facts_on_foreign_key_violation(
    odd, sites, tmp_path, monkeypatch
):
    warehouse = shallow_clone(odd)
    tables_before = collect_star_tables(warehouse)
    folder = write_feed_files(tmp_path, sales=SALES_CSV.replace(",2,Lamp", ",99,Lamp"))
    original_products = dimensions.products
    with monkeypatch.context() as patch:
        patch.setattr(
            dimensions, "products", lambda df, **_: original_products(df).limit(0)
        )
        with pytest.raises(ConstraintError, match="foreign_key"):
            load_csv(warehouse, folder, sites, FULL_REFRESH, run_id="refresh")
    assert collect_star_tables(warehouse) == tables_before

    assert (
        load_csv(warehouse, folder, sites, FULL_REFRESH, run_id="refresh").facts_loaded
        == 7
    )
    log_rows = collect_sorted_rows(warehouse.read("etl_log"), "log_id", "status")
    assert log_rows[-2:] == [(501, "FAILED"), (502, "SUCCESS")]


def test_missing_input_folder_is_logged_as_failed(warehouse, sites, tmp_path):
    with pytest.raises(Exception, match="nowhere"):
        load_csv(warehouse, str(tmp_path / "nowhere"), sites)
    with pytest.raises(Exception, match="nowhere"):
        StagedLoad(warehouse, str(tmp_path), "monday").extract(
            str(tmp_path / "nowhere")
        )
    assert collect_sorted_rows(warehouse.read("etl_log"), "status") == [("FAILED",)] * 2


def test_load_raises_if_warehouse_tables_are_missing(spark, sites, tmp_path):
    with pytest.raises(LookupError, match="create them first"):
        load_csv(
            TableStore(spark, str(tmp_path / "typo")), write_feed_files(tmp_path), sites
        )


def test_etl_log_keeps_its_original_schema(spark, warehouse, tmp_path):
    with pytest.raises(ConstraintError, match="wide counts"):
        log_run(
            warehouse.begin(), datetime(2026, 1, 1), "nightly", "SUCCESS", "", 2**31
        )
    warehouse = create_tables(
        TableStore(spark, str(tmp_path / "wide")), wide_counts=True
    )
    assert dict(warehouse.read("etl_log").dtypes)["records_processed"] == "bigint"
    for count in (7, 2**40, 8):
        txn = warehouse.begin()
        log_run(txn, datetime(2026, 1, 1), "nightly", "SUCCESS", "", count)
        txn.publish()
    assert collect_sorted_rows(warehouse.read("etl_log"), "records_processed") == [
        (7,),
        (8,),
        (2**40,),
    ]


def test_staged_load_retry_skips_completed_stages(warehouse, sites, tmp_path):
    staged_load = StagedLoad(
        warehouse, str(tmp_path / "stages"), "scheduled 2026-01-03T00:00"
    )
    staged_load.extract(write_feed_files(tmp_path))
    staged_load.transform()
    staged_load.load(sites, publish=False)
    assert collect_star_tables(warehouse) == [[]] * 4

    staged_load.extract(str(tmp_path / "nowhere"))
    staged_load.transform()
    assert staged_load.handover.latest_version() == 2
    staged_load.load(sites)
    assert staged_load.load(sites) is None
    assert collect_facts(warehouse) == KNOWN_SITE_FACTS
    assert (
        collect_sorted_rows(warehouse.read("quarantine"), "reason")
        == [("unlisted_warehouse",)] * 3
    )
    assert collect_sorted_rows(warehouse.read("etl_log"), *LOG_COLUMNS) == [
        (1, STAGED_LOAD.source, 4, 1, "SUCCESS", "Loaded 4 records")
    ]


def test_lake_refresh_resets_fact_ids_and_quarantines_invalid_documents(odd):
    warehouse = shallow_clone(odd)
    result = load_lake(warehouse, odd.lake_docs(), odd.sites())
    assert collect_fact_ids(warehouse) == list(range(1, result.facts_loaded + 1))
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(warehouse.read("quarantine"), "reason")
    }
    assert {
        "bad_json",
        "bad_value",
        "unknown_feed",
        "undated",
        "unlisted_warehouse",
    } <= reasons


def test_upsert_is_idempotent(odd):
    warehouse = shallow_clone(odd)
    load_tables(warehouse, odd.feeds(), odd.sites(), UPSERT)
    tables_before = collect_star_tables(warehouse)
    compact_table(warehouse, "fact_daily")
    rerun_result = load_tables(warehouse, odd.feeds(), odd.sites(), UPSERT)
    assert collect_star_tables(warehouse) == tables_before
    assert set(collect_sorted_rows(rerun_result.changes, "action")) == {("updated",)}
    assert len(set(collect_fact_ids(warehouse))) == len(tables_before[0])


def test_backfill_is_idempotent_and_leaves_other_partitions_untouched(odd):
    warehouse = shallow_clone(odd)
    load_tables(warehouse, odd.feeds(), odd.sites(), BACKFILL)
    facts_before = collect_facts(warehouse)
    files_before = set(warehouse.read("fact_daily").inputFiles())
    rerun_result = load_tables(warehouse, odd.feeds(), odd.sites(), BACKFILL)
    assert collect_facts(warehouse) == facts_before
    assert len(set(collect_fact_ids(warehouse))) == len(facts_before)
    facts_df = warehouse.read("fact_daily")
    dates_df = warehouse.read("dim_date")
    assert (
        files_before
        >= set(facts_df.inputFiles()) - set(rerun_result.changes.inputFiles())
        != set()
    )
    assert set(
        collect_sorted_rows(reconcile_feeds(odd.feeds(), facts_df, dates_df), "outcome")
    ) == {("match",)}


def test_dimension_loads_are_idempotent(odd):
    warehouse = shallow_clone(odd)
    sales_df = odd.feed(SALES)
    locations_df = dimension_loads.load_listed_locations(
        warehouse, sales_df, odd.sites()
    )
    written_df = locations_df.filter("status != 'left_out'").drop("status")
    assert collect_sorted_rows(warehouse.read("dim_location")) == collect_sorted_rows(
        written_df
    )
    for job in (
        lambda: dimension_loads.load_locations(warehouse, sales_df, odd.sites()),
        lambda: dimension_loads.load_products(warehouse, sales_df, odd.feed(WASTE)),
        lambda: dimension_loads.load_dates(warehouse, sales_df),
    ):
        first_run_rows = collect_sorted_rows(job())
        assert any(is_new for *_, is_new in first_run_rows)
        assert collect_sorted_rows(job()) == [
            (*member, False) for *member, _ in first_run_rows
        ]


def test_unclosed_quote_quarantines_only_the_malformed_line(warehouse, sites, tmp_path):
    lines = [f"2026-01-05,1,North,{n},Product {n},1,1" for n in range(1_000)]
    # Deliberately corrupt one line with an unclosed quote.
    lines[10] = lines[10].replace("North", '"North')
    sales_csv = "\n".join([",".join(SALES.columns), *lines])
    result = load_csv(warehouse, write_feed_files(tmp_path, sales=sales_csv), sites)
    assert (result.extracted.sales_rows, result.facts_loaded, result.quarantined) == (
        999,
        999,
        1,
    )
    assert collect_fact_ids(warehouse) == list(range(1, 1_000))
    assert collect_sorted_rows(warehouse.read("quarantine"), "reason", "record") == [
        ("bad_quote", lines[10])
    ]


def test_facts_with_duplicate_ids_are_not_published(
    warehouse, sites, tmp_path, monkeypatch
):
    def assign_constant_fact_id(df, *_):
        return df.selectExpr("*", "1L AS fact_id")

    monkeypatch.setattr(load, "number_saved_rows", assign_constant_fact_id)
    with pytest.raises(ConstraintError, match="are not 1 to 7"):
        load_csv(warehouse, write_feed_files(tmp_path), sites)
    assert collect_fact_ids(warehouse) == []


def test_lake_and_lake_dump_load_identical_facts(spark, data_root, tmp_path):
    data = DataFolder(spark, str(data_root / "sf0.001"))
    for feed in FEEDS:
        bodies_df = data.lake_docs().filter(f"feed = '{feed.name}'").select("body")
        bodies_df.write.text(str(tmp_path / feed.name))
    from_lake = shallow_clone(data)
    from_dump = shallow_clone(data)
    load_lake(from_lake, Lake(spark, str(tmp_path)), data.sites())
    load_lake(from_dump, data.lake_docs(), data.sites())
    assert collect_facts(from_lake) == collect_facts(from_dump) != []


def test_quarantine_replay_loads_each_repairable_sale_once(spark, warehouse, sites):
    dimension_values = [
        *[(1, "North", 1, "Kettle"), (1, "North", 2, "Lamp"), (1, "north", 3, "Lamp")],
        # Repairable: two duplicates whose warehouse name maps to one ID, and a sale whose
        # names can both be looked up by ID.
        *[(None, "North", 1, "Kettle")] * 2,
        (1, None, 1, "K" * 201),
        # Not repairable: Lamp maps to two IDs, and the last row has no product ID or name.
        *[(1, "North", None, "Lamp"), (1, "North", None, None)],
    ]
    feeds = Feeds(
        make_df(
            spark,
            SALES.schema,
            [("2026-01-02", *values, 1, 5.0) for values in dimension_values],
        ),
        make_df(
            spark, ENERGY.schema, [("2/1/2026", "North", None, 10.0, None, None)] * 2
        ),
        make_df(
            spark, WASTE.schema, [("20260102", "North", "Kettle", "Kitchen", 4.0, 3.0)]
        ),
    )
    load_tables(warehouse, feeds, sites, CSV_LOAD)
    facts_before = collect_sorted_rows(warehouse.read("fact_daily"))

    assert (
        replay_quarantine(warehouse, feeds, sites, of_run="another").facts_loaded == 0
    )
    result = replay_quarantine(warehouse, feeds, sites)
    replayed = collect_sorted_rows(
        facts_after_key(warehouse.snapshot(), result.after_key)
    )
    assert replayed == [
        (fact_id, JANUARY, 1, 1, 1, 5, 3, 2, 4) for fact_id in range(6, 12)
    ]
    assert replay_quarantine(warehouse, feeds, sites).facts_loaded == 0
    assert collect_sorted_rows(warehouse.read("fact_daily"))[:-6] == facts_before
    assert (
        collect_sorted_rows(warehouse.read("quarantine"), "reason")
        == [("missing_product_id",)] * 4
    )
