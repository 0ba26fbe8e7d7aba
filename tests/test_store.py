"""Tests for table publishing and for the intermediate tables that jobs materialize."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from footprint_mart.runtime import (
    materialize,
    scratch_dir,
    scratch_scope,
    run_concurrently,
)
from footprint_mart.sources.store import Periods, TableStore, materialize_with_periods
from tests.building import make_df
from tests.comparing import collect_sorted_rows

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "my store"))


def test_changes_become_visible_atomically_on_publish(spark, store):
    store.save("a", spark.range(1))
    old_snapshot = store.snapshot()
    run = store.begin("second")
    run.append("a", spark.range(1, 2))
    run.replace("b", spark.range(3))
    assert run.read("a").count() == 2
    assert store.read("a").count() == 1 and "b" not in store.snapshot()

    run.publish()
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)
    assert old_snapshot.read("a").count() == 1
    assert store.begin("second").is_published


def test_second_concurrent_publish_is_rejected(spark, store):
    first_run = store.begin()
    second_run = store.begin()
    first_run.append("a", spark.range(1))
    second_run.append("a", spark.range(5))
    first_run.publish()
    with pytest.raises(FileExistsError):
        second_run.publish()
    assert store.read("a").count() == 1
    assert len(store.snapshot().unused_folders()) == 1


def test_latest_version_increments_with_each_publish(store):
    for version in range(20):
        assert store.latest_version() == version
        store.begin().publish()


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="has no table facts"):
        store.read("facts")


def test_replace_periods_overwrites_only_matching_partitions(spark, store):
    def overwrite_partitions(*rows):
        materialized_df, periods = materialize_with_periods(
            make_df(spark, "day date, n int", rows), "day"
        )
        run = store.begin()
        run.replace_periods("t", materialized_df, periods)
        run.publish()

    overwrite_partitions((MONDAY, 1), (TUESDAY, 2), (None, 3))
    overwrite_partitions((TUESDAY, 4))
    assert collect_sorted_rows(store.read("t")) == [
        (None, 3),
        (MONDAY, 1),
        (TUESDAY, 4),
    ]
    overwrite_partitions((None, 5), (TUESDAY, 6))
    assert collect_sorted_rows(store.read("t")) == [
        (None, 5),
        (MONDAY, 1),
        (TUESDAY, 6),
    ]

    monday_df = store.snapshot().read("t", Periods("day", (str(MONDAY),)))
    assert collect_sorted_rows(monday_df) == [(MONDAY, 1)]
    assert len(store.snapshot().unused_folders()) == 3


def test_replace_periods_rejects_unpartitioned_table(spark, store):
    store.save("t", spark.range(2))
    with pytest.raises(ValueError, match="not partitioned by id"):
        store.begin().replace_periods("t", spark.range(1), Periods("id", ("0",)))


def test_published_run_ids_are_tracked_without_growing_the_manifest(store):
    stale_run = store.begin("beaten")
    for number in range(10):
        store.begin(f"run {number}").publish()
    with pytest.raises(FileExistsError):
        stale_run.publish()
    assert store.begin("run 0").is_published and not store.begin("beaten").is_published
    assert (
        len(
            {path.stat().st_size for path in Path(store.root).glob("_published/*.json")}
        )
        == 1
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_paths,) = run_concurrently(
            lambda: get_input_paths(materialize(spark.range(3)))
        )
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in outer_paths)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(cluster_session, "table")
