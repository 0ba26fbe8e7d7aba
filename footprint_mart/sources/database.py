"""JDBC database access with batched inserts, atomic publishing and parallel reads."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.runtime import run_concurrently
from footprint_mart.schemas import TEXT, TIMESTAMP, Table

# Spark config prefix for the JDBC ``url`` and connection properties such as ``user``.
SETTINGS_PREFIX = "spark.footprint.jdbc."


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the concurrent tasks per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    # Use an unbounded type such as TEXT, if the database has one, to remove the length limit.
    text_type: str = "VARCHAR(32672)"

    def insert(self, table: str, df: DataFrame, key: str) -> None:
        """Insert rows in batches, partitioned across connections by ``key``."""
        writer = df.repartition(self.connections, key).write.option(
            "batchsize", self.batch_rows
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def query(
        self, sql: str, key: str | None = None, key_table: str | None = None
    ) -> DataFrame:
        """Run a SQL query in the database and return the result.

        If ``key`` names an integer result column, the read is range-partitioned on it. The
        bounds come from ``key_table`` when provided, which avoids running the query twice.
        """
        reader = self.spark.read.format("jdbc").options(
            **self.properties,
            url=self.url,
            dbtable=f"({sql}) answer",
            fetchsize=self.batch_rows,
        )
        if key is None:
            return reader.load()
        bounds_df = self.query(
            f'SELECT MIN("{key}") AS "low", MAX("{key}") AS "high" '
            f"FROM {key_table or f'({sql}) keyed'}"
        )
        low, high = bounds_df.select(F.zeroifnull("low"), F.zeroifnull("high")).first()
        return reader.options(
            partitionColumn=key,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        ).load()

    def publish(self, tables: Mapping[Table, DataFrame]) -> None:
        """Atomically replace the contents of several tables.

        Executors load staging tables in parallel, then a single transaction copies the rows to
        the target tables. Strings too long for ``text_type`` are rejected before any write.
        """
        counts = run_concurrently(
            *(partial(self._count_fitting, *pair) for pair in tables.items())
        )
        suffix = uuid.uuid4().hex[:12]
        staging_tables = {table: f"{table.name}_staging_{suffix}" for table in tables}
        try:
            run_concurrently(
                *(
                    partial(self.insert, staging_tables[t], df, t.key)
                    for t, df in tables.items()
                )
            )
            with self._transaction() as connection:
                for table, count in zip(tables, counts):
                    self._move_in(connection, table, staging_tables[table], count)
        finally:
            with self._transaction() as connection:
                for name in staging_tables.values():
                    if _has_table(connection, name):
                        connection.createStatement().execute(f"DROP TABLE {name}")

    def _count_fitting(self, table: Table, df: DataFrame) -> int:
        """Return the row count, or raise if the database cast would silently truncate a string."""
        text_columns = [
            column.name for column in table.schema if column.dataType == TEXT
        ]
        # Some databases measure length in UTF-16 code units, and a code point may take two.
        max_length_exprs = (
            F.max(F.length(F.encode(name, "UTF-16BE")) / 2) for name in text_columns
        )
        count, *max_lengths = df.agg(F.count("*"), *max_length_exprs).first()
        limit_match = re.search(r"\((\d+)", self.text_type)
        for name, length in zip(text_columns, max_lengths):
            if limit_match and (length or 0) > int(limit_match[1]):
                raise ConstraintError(
                    f"{table.name}.{name} has text too long for {self.text_type}"
                )
        return count

    def _sql_type(self, column: StructField) -> str:
        type_overrides = {TEXT: self.text_type, TIMESTAMP: "TIMESTAMP"}
        return (
            type_overrides.get(column.dataType)
            or column.dataType.simpleString().upper()
        )

    def _move_in(
        self,
        connection: JavaObject,
        table: Table,
        staging_table: str,
        expected_count: int,
    ) -> None:
        statement = connection.createStatement()
        if not _has_table(connection, table.name):
            column_defs = ", ".join(
                f'"{c.name}" {self._sql_type(c)}'
                + (" NOT NULL" if c.name in (table.key, *table.required) else "")
                for c in table.schema
            )
            statement.execute(
                f'CREATE TABLE {table.name} ({column_defs}, PRIMARY KEY ("{table.key}"))'
            )
        count_result = statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
        count_result.next()
        # Deduplicate if needed: losing an executor just after a commit makes the retry insert again.
        select = (
            "SELECT DISTINCT" if count_result.getLong(1) > expected_count else "SELECT"
        )
        casts = ", ".join(
            f'CAST("{c.name}" AS {self._sql_type(c)})' for c in table.schema
        )
        statement.execute(f"DELETE FROM {table.name}")
        inserted_count = statement.executeLargeUpdate(
            f"INSERT INTO {table.name} {select} {casts} FROM {staging_table}"
        )
        if inserted_count != expected_count:
            raise RuntimeError(
                f"{table.name} received {inserted_count} rows instead of {expected_count}"
            )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _has_table(connection: JavaObject, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    try:
        return result_set.next()
    finally:
        result_set.close()


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by the ``spark.footprint.jdbc.*`` settings, if any."""
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    return Database(spark, settings.pop("url"), settings) if "url" in settings else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for running the JDBC code without a server.

    The database is only visible within its own process, so it requires local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url to a shared one"
        )
    jvm = spark._jvm
    # Prevent Derby from writing a log file to the working directory.
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:footprint_{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Additional writers would only contend for Derby's page locks.
        yield Database(spark, url, connections=2)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
