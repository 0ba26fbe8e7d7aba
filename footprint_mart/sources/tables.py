"""Read tables from a data folder: either one ``<name>.parquet`` per table or a warehouse root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footprint_mart import schemas
from footprint_mart.operators.facts import with_month
from footprint_mart.operators.star import StarSchema
from footprint_mart.schemas import (
    FEEDS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Feed,
    Feeds,
    Table,
)
from footprint_mart.sources.store import Snapshot, TableStore


def read_star_schema(snapshot: Snapshot) -> StarSchema:
    """Read all four star schema tables from the same warehouse snapshot."""
    return StarSchema(*(snapshot.read(table.name) for table in STAR_TABLES))


def read_facts_with_month(snapshot: Snapshot) -> DataFrame:
    """Read the fact table with ``month_start``, so that filters on it can prune partitions."""
    name = schemas.FACT_DAILY.name
    if snapshot.is_partitioned(name):
        return snapshot.read_with_partitions(name)
    return with_month(snapshot.read(name), snapshot.read(schemas.DIM_DATE.name))


class DataFolder:
    """Reads tables with their declared schemas to avoid triggering a schema inference job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @cached_property
    def published(self) -> Snapshot:
        """Snapshot of the published tables; empty for a folder of plain Parquet files."""
        return TableStore(self.spark, self.path).snapshot()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(name))

    def table(self, table: Table) -> DataFrame:
        """Read one of the five warehouse tables."""
        if table.name in self.published:
            return self.published.read(table.name)
        return self._read(table.name, table.schema)

    def star(self) -> StarSchema:
        return StarSchema(*map(self.table, STAR_TABLES))

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT on the published tables, falling back to the five Parquet warehouse tables.

        The published fact table also exposes its partition column, ``month_start``.
        """
        tables = {name: self.published.read(name) for name in self.published.schemas}
        if schemas.FACT_DAILY.name in tables:
            tables[schemas.FACT_DAILY.name] = read_facts_with_month(self.published)
        tables = tables or {table.name: self.table(table) for table in WAREHOUSE_TABLES}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **tables)

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's archive: the raw rows as delivered, plus ``received_at``."""
        return self._read(f"{feed.name}_feed", feed.archive_schema)

    def feeds(self) -> Feeds:
        return Feeds(*map(self.feed, FEEDS))

    def sites(self) -> DataFrame:
        return self._read("site_lookup", schemas.SITE_LOOKUP)

    def emission_factors(self) -> DataFrame:
        return self._read("emission_factors", schemas.EMISSION_FACTORS)

    def csv_lines(self) -> DataFrame:
        return self._read("csv_lines", schemas.CSV_LINES)

    def lake_docs(self) -> DataFrame:
        return self._read("lake_docs", schemas.LAKE_DOCS)
