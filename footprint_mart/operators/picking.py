"""Select one row per key deterministically, using an explicit ordering instead of input order.

Each function is an aggregate, so every task reduces a hot key to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``order`` columns of each key's first row (ascending, nulls last)."""
    sort_fields = ", ".join(f"isnull({name}), {name}" for name in order)
    first_df = rows.groupBy(*keys).agg(F.expr(f"min(struct({sort_fields})) AS _first"))
    return first_df.select(*keys, *(f"_first.{name}" for name in order))


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``keys``, each key's maximum ``order`` tuple (nulls lowest) and ``aggregates``."""
    max_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order)).alias("_best"), *aggregates
    )
    return max_df.select(*keys, "_best.*", *max_df.columns[len(keys) + 1 :])


def mode_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each key's most frequent non-null value (smallest on ties) and its count, ``votes``."""
    counts_df = (
        rows.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg((-F.count("*")).alias("_deficit"))
    )
    modes_df = first_per_key(counts_df, keys, ["_deficit", column])
    return modes_df.select(*keys, column, (-F.col("_deficit")).alias("votes"))
