"""Exact medians for groups of any size.

Spark's ``median`` holds a group's distinct values in the memory of one task, and there are only
a dozen categories. Instead, each pass here builds a histogram per group and keeps only the bucket
containing the median; the next pass subdivides that bucket. Bucket counts are partially aggregated
before the shuffle, and the number of buckets per group is bounded. Typical data converges in two
passes, and each additional pass narrows the range by a factor of several thousand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import finite_or_null
from footprint_mart.operators.joins import join_on
from footprint_mart.runtime import union_by_name, write_measured

# Ranges with at most this many rows are resolved by sorting their distinct values.
MAX_SORT_ROWS = 200_000

_BUCKETS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075
_BUCKETS_PER_RANGE = 16_384


def log_bucket_sql(value: str) -> str:
    """Return SQL for a log-scale bucket index that is monotonic in ``value`` over any range."""
    exponent_sql = f"log2(abs({value})) - ({_MIN_EXPONENT})"
    return f"if({value} = 0, 0, signum({value}) * ceil(({exponent_sql}) * {_BUCKETS_PER_DOUBLING}))"


def _find_median_range(
    values_df: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Return the ``_low``..``_high`` range of the bucket containing each group's median.

    ``_tilt`` is the weight below the range minus the weight above it. ``_open`` counts the
    remaining candidate rows; it is 0 once ``_low`` and ``_high`` are the two middle values.
    """
    buckets_df = values_df.groupBy(*keys, F.expr(f"{bucket_sql} AS _cell")).agg(
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
        F.expr("sum(_weight) AS _weight"),
        F.expr("max(_tilt) AS _tilt"),
        F.expr("max(row_count) AS row_count"),
        F.expr("count(*) AS _rows"),
    )
    running_window = f"PARTITION BY {', '.join(keys)} ORDER BY _cell"
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    running_sum = f"sum(_weight) OVER ({running_window})"
    total_sum = f"sum(_weight) OVER ({full_window})"
    imbalance = F.expr(
        f"_tilt + ({running_sum} - _weight) - ({total_sum} - {running_sum})"
    )
    row_count = F.expr(f"coalesce(row_count, sum(_rows) OVER ({full_window}))")
    imbalance_df = buckets_df.withColumns({"_tilt": imbalance, "row_count": row_count})
    # Two adjacent buckets match when the weight splits evenly between them. The middle values
    # are then the maximum of the lower bucket and the minimum of the upper one.
    median_buckets_df = imbalance_df.filter("abs(_tilt) <= _weight")
    return median_buckets_df.groupBy(*keys).agg(
        F.expr("least(max(_low), min(_high)) AS _low"),
        F.expr("greatest(max(_low), min(_high)) AS _high"),
        F.expr("max(_tilt) AS _tilt"),
        F.expr("max(row_count) AS row_count"),
        F.expr("if(max(_low) < min(_high), max(_rows), 0) AS _open"),
    )


def compute_median_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    weight: Column | None = None,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return each group's ``row_count`` and ``lower`` and ``upper`` medians over finite doubles.

    ``lower`` is the smallest value whose cumulative weight is at least half of the group's total,
    and ``upper`` the smallest whose cumulative weight exceeds half. ``weight`` must be positive and
    of an exact numeric type; it defaults to 1 per row. Null keys form their own group, and groups
    without values are omitted.
    """
    values_df = (
        df.select(*keys, value, F.lit(1) if weight is None else weight)
        .toDF(*keys, "_value", "_weight")
        .filter(finite_or_null("_value").isNotNull())
    )
    refined_bucket_sql = (
        f"if(_open <= {max_sort_rows}, _value, "
        f"floor((_value - _low) / (_high - _low) * {_BUCKETS_PER_RANGE}))"
    )

    resolved_dfs = []
    candidates_df = values_df.selectExpr("*", "0 AS _tilt", "bigint(NULL) AS row_count")
    bucket_sql = log_bucket_sql("_value")
    while True:
        ranges_df, max_remaining = write_measured(
            _find_median_range(candidates_df, keys, bucket_sql), "max(_open)"
        )
        resolved_dfs.append(ranges_df.filter("_open = 0"))
        if not max_remaining:
            return union_by_name(resolved_dfs).selectExpr(
                *keys, "row_count", "_low AS lower", "_high AS upper"
            )
        joined_df = join_on(
            values_df, ranges_df.filter("_open > 0"), keys, "inner", match_nulls=True
        )
        candidates_df = joined_df.filter("_value >= _low AND _value <= _high")
        bucket_sql = refined_bucket_sql


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    output_col: str = "median",
    *,
    copies: Column | None = None,
    min_rows: Column | int = 1,
) -> DataFrame:
    """Return ``keys`` and each group's exact median, averaging the middle two for an even count.

    ``copies`` is the frequency weight of each row, for pre-aggregated input. Groups with
    fewer than ``min_rows`` values are omitted.
    """
    bounds_df = compute_median_bounds(df, keys, value, copies).filter(
        F.col("row_count") >= min_rows
    )
    median = F.expr("if(`lower` = `upper`, `lower`, `lower` / 2 + `upper` / 2)")
    return bounds_df.select(*keys, median.alias(output_col))
