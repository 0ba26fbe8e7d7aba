"""Global sorting, consecutive row numbers and running totals without a single-partition row window.

Rows are divided into blocks, one per file of a materialized table. Offsets are computed from
one summary row per block, and each row then adds its position within its block. A row's file and
position are fixed once written, so task retries produce the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.operators.joins import join_on
from footprint_mart.runtime import materialize


def sort_balanced(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally. Columns given by name sort ascending with nulls last.

    Ties are broken by source partition id, so that a heavily repeated sort key is spread over
    several output partitions instead of causing skew.
    """
    sort_keys = [
        F.asc_nulls_last(key) if isinstance(key, str) else key for key in order
    ]
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.orderBy(*sort_keys, "_origin").drop("_origin")


def _with_block_position(saved: DataFrame) -> DataFrame:
    return saved.selectExpr(
        "*", "_metadata.file_name AS _block", "_metadata.row_index AS _place"
    )


def _with_block_offsets(
    blocks_df: DataFrame, measures: Mapping[str, Column], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a column per measure with its sum over the group's rows in all preceding blocks."""
    block_totals_df = blocks_df.groupBy(*group_keys, "_block").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    # Sort by length first: file names start with the partition number, which widens after 99999.
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.length("_block"), "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = block_totals_df.withColumns(
        {name: F.zeroifnull(F.sum(name).over(window)) for name in measures}
    )
    return join_on(
        blocks_df,
        materialize(offsets_df),
        [*group_keys, "_block"],
        "inner",
        match_nulls=True,
    )


def number_saved_rows(saved: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Number rows ``after + 1``, ``after + 2``, ... in storage order.

    ``saved`` must be an unfiltered result of ``materialize`` or ``split``.
    """
    offset_df = _with_block_offsets(_with_block_position(saved), {name: F.lit(1)})
    row_number = F.col(name) + F.col("_place") + (after + 1)
    return offset_df.withColumn(name, row_number).drop("_block", "_place")


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at ``after + 1``."""
    return number_saved_rows(materialize(sort_balanced(df, order)), name, after)


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a column per measure with its running total per group, including the current row."""
    blocks_df = _with_block_position(
        materialize(sort_balanced(df, [*group_keys, *order]))
    )
    window = (
        Window.partitionBy(*group_keys, "_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(name) + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    offset_df = _with_block_offsets(blocks_df, measures, group_keys)
    return offset_df.withColumns(totals).drop("_block", "_place")
