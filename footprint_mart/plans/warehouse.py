"""Warehouse setup and audit logging."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footprint_mart.functions.dates import timestamp_ntz_literal
from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.operators.dimensions import get_max_key
from footprint_mart.operators.facts import with_month
from footprint_mart.runtime import run_concurrently
from footprint_mart.schemas import (
    BIGINT,
    DIM_DATE,
    ETL_LOG,
    FACT_DAILY,
    FACT_PARTITIONS,
    INT,
    WAREHOUSE_TABLES,
    Table,
)
from footprint_mart.sources.store import Run, Snapshot, TableStore, scratch_store
from footprint_mart.sources.tables import DataFolder, read_facts_with_month

_MAX_INT = 2**31 - 1
_WIDE_COUNT_LOG_SCHEMA = StructType(
    [
        StructField(c.name, BIGINT if c.dataType == INT else c.dataType)
        for c in ETL_LOG.schema
    ]
)


def _create(run: Run, table: Table, wide_counts: bool = False) -> None:
    schema = (
        _WIDE_COUNT_LOG_SCHEMA if table is ETL_LOG and wide_counts else table.schema
    )
    run.create(table.name, schema, FACT_PARTITIONS if table is FACT_DAILY else None)


def create_tables(warehouse: TableStore, *, wide_counts: bool = False) -> TableStore:
    """Create any of the five warehouse tables that do not exist. This is idempotent.

    ``wide_counts`` uses 64-bit counts in the audit log, required for runs over two billion facts.
    """
    run = warehouse.begin()
    missing = [table for table in WAREHOUSE_TABLES if table.name not in run]
    for table in missing:
        _create(run, table, wide_counts)
        run.last_keys[table.name] = 0
    if missing:
        run.publish()
    return warehouse


def import_warehouse(warehouse: TableStore, source: DataFolder) -> None:
    """Copy the rows of an existing warehouse unchanged. Reimporting the same source is a no-op."""
    run = warehouse.begin(f"copy of {source.path}")
    if not run.is_published:
        tables = {table: source.table(table) for table in WAREHOUSE_TABLES}
        tables[FACT_DAILY] = with_month(tables[FACT_DAILY], tables[DIM_DATE])
        run_concurrently(
            *(partial(run.append, table.name, df) for table, df in tables.items())
        )
        run.publish()


def partition_facts(run: Run) -> None:
    """Partition facts registered as unpartitioned files, so individual days can be overwritten."""
    if not run.is_partitioned(FACT_DAILY.name):
        run.replace(FACT_DAILY.name, read_facts_with_month(run))


def create_empty_warehouse(spark: SparkSession) -> TableStore:
    """Create a scratch warehouse with five empty tables."""
    return create_tables(scratch_store(spark))


def shallow_clone(
    source: DataFolder, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> TableStore:
    """Create a scratch warehouse as a shallow clone of the source tables.

    Data files are shared rather than copied, which is safe because runs never modify a file.
    """
    warehouse = scratch_store(source.spark)
    run = warehouse.begin()
    for table in tables:
        if table.name in source.published:
            run.adopt_table(table.name, source.published)
        else:
            _create(run, table)
            run.adopt(table.name, source.path_of(table.name))
    run.publish()
    return warehouse


def get_key_high_watermark(snapshot: Snapshot, table: Table) -> int:
    """Return an upper bound on the table's keys, scanning only if no run has recorded one."""
    watermark = snapshot.last_keys.get(table.name)
    return (
        get_max_key(snapshot.read(table.name), table.key)
        if watermark is None
        else watermark
    )


def log_run(
    run: Run,
    run_time: datetime,
    source: str,
    status: str,
    message: str,
    records_processed: int = 0,
    records_failed: int = 0,
) -> None:
    """Append the run's audit log row. Raise ``ConstraintError`` if a count would overflow."""
    has_int32_counts = run.schemas[ETL_LOG.name]["records_processed"].dataType == INT
    if has_int32_counts and max(records_processed, records_failed) > _MAX_INT:
        raise ConstraintError(
            "a run this large needs a warehouse created with wide counts"
        )
    log_id = get_key_high_watermark(run, ETL_LOG) + 1
    values = [
        log_id,
        timestamp_ntz_literal(run_time),
        source,
        records_processed,
        records_failed,
        status,
        message,
    ]
    row = (
        run.spark.range(1, numPartitions=1)
        .select(*map(F.lit, values))
        .toDF(*ETL_LOG.columns)
    )
    run.append(ETL_LOG.name, row)
    run.last_keys[ETL_LOG.name] = log_id
