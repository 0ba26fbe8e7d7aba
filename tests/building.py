"""Helpers for creating the test Spark session and small test inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footprint_mart import schemas
from footprint_mart.session import build_session

TABLE_SCHEMAS = {
    **{f"{feed.name}_feed": feed.archive_schema for feed in schemas.FEEDS},
    **{table.name: table.schema for table in schemas.WAREHOUSE_TABLES},
    "site_lookup": schemas.SITE_LOOKUP,
    "emission_factors": schemas.EMISSION_FACTORS,
    "csv_lines": schemas.CSV_LINES,
    "lake_docs": schemas.LAKE_DOCS,
}


def start_session() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, for which the optimizing JIT only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST transitions; results must not depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a data folder with the given rows; all other tables are created empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(schema, tables.pop(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def spy_on(
    monkeypatch, target: object, name: str, capture: Callable[..., object]
) -> list:
    """Record ``capture(*args)`` in the returned list on each call; the original still runs."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        calls.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls
