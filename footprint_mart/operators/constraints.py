"""Key and column constraints of the data warehouse. Parquet enforces none, so loads validate them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.star import StarSchema
from footprint_mart.runtime import union_by_name
from footprint_mart.schemas import FACT_GRAIN, STAR_TABLES, Table

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a warehouse constraint, preventing the run from being published."""


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few example rows if there are any violations."""
    examples = [row.asDict() for row in violations.take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise ConstraintError(f"{message}, for example: {examples}")


def find_key_violations(star: StarSchema) -> DataFrame:
    """Return one row per key that violates a not-null, unique or foreign key constraint.

    All keys are counted in one aggregation: the facts are scanned once and no joins are needed.
    If the facts contain only a subset of their key columns, only those are checked.
    """
    primary_keys = [
        df.selectExpr(f"'{table.key}' AS column_name", f"{table.key} AS key")
        for df, table in zip(star, STAR_TABLES)
        if table.key in df.columns
    ]
    date_keys = star.dates.selectExpr(
        "'full_date' AS column_name", "unix_date(full_date) AS key"
    )
    fk_columns = [key for key in FACT_GRAIN if key in star.facts.columns]
    foreign_keys = star.facts.unpivot([], fk_columns, "column_name", "key").filter(
        "key IS NOT NULL"
    )
    key_counts = (
        union_by_name(
            [
                union_by_name([*primary_keys, date_keys]).withColumn(
                    "owner", F.lit(True)
                ),
                foreign_keys,
            ]
        )
        .groupBy("column_name", "key")
        .agg(F.count("owner").alias("owners"))
    )
    violated_rule = first_matching_label(
        {
            "not_null": F.isnull("key"),
            "unique": F.col("owners") > 1,
            "foreign_key": F.col("owners") == 0,
        }
    )
    return key_counts.select("column_name", "key", violated_rule.alias("rule")).filter(
        "rule IS NOT NULL"
    )


def find_orphan_keys(keys: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``key`` missing from the dimension, with its ``row_count``."""
    key_counts = (
        keys.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(dimension.select(key), key, "left_anti")


def count_violations(
    df: DataFrame, rules: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count violations of each (column, rule) in a single scan, including zero counts."""
    counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(is_violation).alias("violations"),
        )
        for (column, rule), is_violation in rules.items()
    ]
    summary = df.agg(
        F.array(*counts).alias("counts"), F.count("*").alias("rows_checked")
    )
    return summary.select(F.inline("counts"), "rows_checked")


def count_table_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each of a table's not-null, length, range and unique constraints."""
    rules = (
        {(name, "not_null"): F.isnull(name) for name in (table.key, *table.required)}
        | {
            (name, "max_length"): F.length(name) > limit
            for name, limit in table.max_length.items()
        }
        | {
            (c.name, "in_range"): F.isnotnull(c.name)
            & F.col(c.name).try_cast(c.dataType).isNull()
            for c in table.schema
            if isinstance(c.dataType, NumericType)
        }
    )
    duplicate_counts = [
        df.groupBy(name)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            f"'{name}' AS column_name",
            "'unique' AS rule",
            f"zeroifnull(sum(if(copies > 1 AND {name} IS NOT NULL, copies, 0))) AS violations",
            "zeroifnull(sum(copies)) AS rows_checked",
        )
        for name in (table.key, *table.also_unique)
    ]
    counts = union_by_name([count_violations(df, rules), *duplicate_counts])
    return counts.select(F.lit(table.name).alias("table_name"), "*")
