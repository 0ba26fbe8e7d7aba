"""Tests for the tables and files written by repair, compaction and export jobs."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.plans import maintenance
from footprint_mart.plans.warehouse import import_warehouse, shallow_clone
from footprint_mart.quality.feeds import quarantine_waste
from footprint_mart.schemas import DIM_DATE, DIM_LOCATION, FACT_DAILY, WASTE
from footprint_mart.sources.store import Periods, scratch_store
from footprint_mart.sources.tables import DataFolder
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def test_deduplication_reconciles_row_counts_and_is_idempotent(odd):
    warehouse = shallow_clone(odd)
    deduped_rows = collect_sorted_rows(maintenance.deduplicate_facts(warehouse))
    removed_count = sum(row[-1] for row in deduped_rows)
    assert (
        removed_count > 0
        and len(deduped_rows) + removed_count == odd.table(FACT_DAILY).count()
    )
    assert collect_sorted_rows(warehouse.read("fact_daily")) == [
        row[:-1] for row in deduped_rows
    ]
    assert collect_sorted_rows(maintenance.deduplicate_facts(warehouse)) == [
        (*row[:-1], 0) for row in deduped_rows
    ]


def corrupt_other_months(warehouse, month: str) -> None:
    """Corrupt all fact files outside the given month partition so that an unpruned scan fails."""
    files = Path(warehouse.root.removeprefix("file:")).glob("fact_daily/**/*.parquet")
    other_month_files = [
        path for path in files if f"month_start={month}" not in path.parts
    ]
    assert other_month_files
    for path in other_month_files:
        path.write_text("not Parquet")


def test_compaction_preserves_facts_and_enables_month_partition_pruning(spark, odd):
    dimension_filter_sql = (
        "SELECT fact_id FROM fact_daily JOIN dim_date USING (date_id) "
    )
    dimension_filter_sql += "WHERE full_date BETWEEN '2024-01-01' AND '2024-01-31'"
    partition_filter_sql = (
        "SELECT fact_id FROM fact_daily WHERE month_start = '2024-01-01'"
    )
    warehouse = shallow_clone(odd)
    maintenance.compact_table(warehouse, "fact_daily")
    assert collect_sorted_rows(warehouse.read("fact_daily")) == collect_sorted_rows(
        odd.table(FACT_DAILY)
    )

    corrupt_other_months(warehouse, "2024-01-01")
    for query in (partition_filter_sql, dimension_filter_sql):
        actual = collect_sorted_rows(DataFolder(spark, warehouse.root).sql(query))
        assert actual == collect_sorted_rows(odd.sql(dimension_filter_sql)) != []


def test_deduplication_preserves_layout_and_skips_partitions_without_duplicates(
    warehouse, odd
):
    import_warehouse(warehouse, odd)
    files_before = set(warehouse.read("fact_daily").inputFiles())
    deduped_rows = collect_sorted_rows(maintenance.deduplicate_facts(warehouse))
    assert deduped_rows == collect_sorted_rows(
        maintenance.get_latest_facts(odd.table(FACT_DAILY))
    )
    files_after = set(warehouse.read("fact_daily").inputFiles())
    assert files_after & files_before and files_after - files_before
    assert {Path(path).parts[-3:-1] for path in files_after} == {
        Path(path).parts[-3:-1] for path in files_before
    }


def test_fact_read_uses_single_scan_after_many_partition_overwrites(
    spark, warehouse, odd, capsys
):
    fact_df = make_df(
        spark, FACT_DAILY.schema, collect_sorted_rows(odd.table(FACT_DAILY))[:1]
    )
    for batch_id in range(30):
        partition_values = {
            "date_id": F.lit(batch_id % 20),
            "month_start": F.lit(date(2024, 1, 1)),
        }
        txn = warehouse.begin()
        batch_df = fact_df.withColumns({"fact_id": F.lit(batch_id), **partition_values})
        txn.replace_periods(
            "fact_daily", batch_df, Periods("date_id", (str(batch_id % 20),))
        )
        txn.publish()
    result_df = warehouse.read("fact_daily")
    assert collect_sorted_rows(result_df, "fact_id") == [
        (batch_id,) for batch_id in range(10, 30)
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "DataFilters: []" in plan


def test_compaction_is_not_published_on_row_count_mismatch(odd):
    warehouse = shallow_clone(odd)
    warehouse.save("dim_date", odd.table(DIM_DATE).union(odd.table(DIM_DATE)))
    version = warehouse.latest_version()
    with pytest.raises(ConstraintError, match="rows instead of"):
        maintenance.compact_table(warehouse, "fact_daily")
    assert warehouse.latest_version() == version


def test_category_and_region_repairs_update_dimensions(odd):
    warehouse = shallow_clone(odd)
    maintenance.repair_categories(warehouse, odd.feed(WASTE))
    assert collect_sorted_rows(warehouse.read("dim_product"))[:3] == [
        (1, "Kettle", "Kitchen", None),
        (2, '12" Lamp', "Lighting", "Desk"),
        (3, "null", "Paint, Glue", None),
    ]
    maintenance.restate_regions(warehouse, odd.sites())
    updated = collect_sorted_rows(warehouse.read("dim_location"))
    original = collect_sorted_rows(odd.table(DIM_LOCATION))
    assert [row[:2] for row in updated] == [row[:2] for row in original]
    assert (
        updated[0] == (1, "North", "City 0", "US", "West") and updated[2] == original[2]
    )


def test_usable_and_quarantined_waste_counts_sum_to_input_count(spark, odd):
    store = scratch_store(spark)
    counts_by_reason = quarantine_waste(odd.feed(WASTE), store)
    assert counts_by_reason == dict(
        store.read("quarantined_waste").groupBy("reason").count().collect()
    )
    usable_count = store.read("usable_waste").filter("waste_kg >= 0").count()
    assert usable_count + sum(counts_by_reason.values()) == odd.feed(WASTE).count()


def test_compaction_merges_appended_files_and_preserves_partitioning(spark):
    store = scratch_store(spark)
    for _ in range(3):
        txn = store.begin()
        txn.append("t", spark.range(2).selectExpr("id AS week", "7 AS n"), "week")
        txn.publish()
    maintenance.compact_table(store, "t")
    assert (
        collect_sorted_rows(store.snapshot().read("t", Periods("week", ("0",))))
        == [(0, 7)] * 3
    )
    partition_dirs = [Path(path).parent.name for path in store.read("t").inputFiles()]
    assert sorted(partition_dirs) == ["week=0", "week=1"]
