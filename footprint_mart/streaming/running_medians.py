"""Incrementally maintain exact CO2 medians per category without rescanning the history.

State is held in two append-only tables. ``co2_cells`` is a histogram with narrow buckets (the
``cell`` column), used to locate each median's bucket. ``co2_tally`` holds the value counts,
partitioned into bands of buckets, so only the bands that contain a median are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footprint_mart.operators.medians import compute_group_medians, log_bucket_sql
from footprint_mart.runtime import (
    materialize,
    union_by_name,
    run_concurrently,
    write_measured,
)
from footprint_mart.sources.store import Run, materialize_with_periods

MEDIANS_TABLE = "co2_medians"

_BUCKETS_PER_BAND = 32


def _collapse_to_buckets(value_counts: DataFrame) -> DataFrame:
    """Aggregate each bucket to its minimum value and total count."""
    grouped = value_counts.groupBy("category", "band", "cell")
    return grouped.agg(F.min("co2_kg").alias("co2_kg"), F.sum("copies").alias("copies"))


def update_medians(run: Run, arrived: DataFrame) -> DataFrame:
    """Update ``co2_medians`` with new waste reports; return the categories whose median changed."""
    run.create(MEDIANS_TABLE, StructType.fromDDL("category string, median double"))
    previous_medians = run.read(MEDIANS_TABLE)
    grouped = arrived.dropna(subset=["category", "co2_kg"]).groupBy(
        "category", "co2_kg"
    )
    counts = grouped.agg(F.count("*").alias("copies"))
    bucketed = counts.withColumn("cell", F.expr(f"int({log_bucket_sql('co2_kg')})"))
    banded = bucketed.selectExpr("*", f"cell DIV {_BUCKETS_PER_BAND} AS band")
    value_counts, row_count = write_measured(banded, "count(*)")
    if not row_count:
        return previous_medians.select("category").limit(0)
    run_concurrently(
        partial(run.append, "co2_tally", value_counts, "band"),
        partial(run.append, "co2_cells", _collapse_to_buckets(value_counts)),
    )

    # The range of doubles limits the buckets per category, so these windows are bounded in size.
    category_window = Window.partitionBy("category")
    cumulative_count = F.sum("copies").over(category_window.orderBy("cell"))
    total_count = F.sum("copies").over(category_window)
    is_median_bucket = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - F.col("copies")) <= total_count
    )
    affected_categories = value_counts.select("category").distinct()
    histogram = _collapse_to_buckets(
        run.read("co2_cells").join(affected_categories, "category", "left_semi")
    )
    flagged_buckets = histogram.withColumn(
        "band", F.when(is_median_bucket, F.col("band"))
    )
    buckets, median_bands = materialize_with_periods(flagged_buckets, "band")
    median_candidates = run.read("co2_tally", median_bands).join(
        buckets, ["category", "band", "cell"], "left_semi"
    )
    weighted_values = union_by_name([median_candidates, buckets.filter("band IS NULL")])

    new_medians = compute_group_medians(
        weighted_values, ["category"], "co2_kg", copies=F.col("copies")
    )
    changed_medians = materialize(new_medians.subtract(previous_medians))
    run.replace(
        MEDIANS_TABLE,
        union_by_name(
            [
                previous_medians.join(changed_medians, "category", "left_anti"),
                changed_medians,
            ]
        ),
    )
    return changed_medians.select("category")
