from __future__ import annotations

import multiprocessing
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from footprint_mart.plans.warehouse import create_tables
from footprint_mart.schemas import SITE_LOOKUP
from footprint_mart.sources.store import TableStore
from footprint_mart.sources.tables import DataFolder
from tests.building import make_df, start_session, write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.query_checks import failures_of
from tests.small_delivery import SITES

_CHECKS_TIMEOUT_SECONDS = 3_600


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    with start_session() as session:
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "ordinary": str(data_root / "sf0.001"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def odd(spark, folders) -> DataFolder:
    return DataFolder(spark, folders["odd"])


@pytest.fixture
def warehouse(spark, tmp_path) -> TableStore:
    return create_tables(TableStore(spark, str(tmp_path / "warehouse")))


@pytest.fixture(scope="session")
def sites(spark) -> DataFrame:
    return make_df(spark, SITE_LOOKUP, SITES)


def _is_query_check(item: pytest.Item) -> bool:
    return item.get_closest_marker("query_check") is not None


def pytest_configure(config) -> None:
    config.addinivalue_line(
        "markers", "query_check: computed in a second process, reported last"
    )


def pytest_collection_modifyitems(items) -> None:
    items.sort(key=_is_query_check)


@pytest.fixture(scope="session", autouse=True)
def failure_of(request, folders) -> Iterator[Callable[[str, str], str | None] | None]:
    """Run the selected query checks in parallel with other tests and yield a result lookup."""
    selected_checks = [
        item.callspec.params for item in request.session.items if _is_query_check(item)
    ]
    if not selected_checks:
        yield None
        return
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        async_result = pool.apply_async(
            failures_of,
            [
                [
                    (params["name"], folders[params["tables"]])
                    for params in selected_checks
                ]
            ],
        )
        yield lambda name, dataset: async_result.get(_CHECKS_TIMEOUT_SECONDS)[
            name, folders[dataset]
        ]
