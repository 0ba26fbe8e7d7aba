"""Data quality checks on the data warehouse tables and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import total_or_zero, get_sum_type
from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.cleaning import standardize
from footprint_mart.operators.conform import conform
from footprint_mart.operators.constraints import find_orphan_keys
from footprint_mart.operators.facts import (
    to_fact_rows,
    filter_valid_rows,
    with_full_date,
)
from footprint_mart.operators.star import StarSchema
from footprint_mart.runtime import union_by_name
from footprint_mart.schemas import (
    DIMENSIONS,
    FACT_DAILY,
    FAILED,
    MEASURES,
    SALES,
    SUCCESS,
    Feeds,
)
from footprint_mart.sources.store import materialize_with_periods

_DIFF_COLUMNS = {
    "units_sold": "units_diff",
    "revenue": "revenue_diff",
    "co2_kg": "co2_diff_kg",
    "energy_kwh": "energy_diff_kwh",
    "waste_kg": "waste_diff_kg",
}


def find_missing_dimension_keys(star: StarSchema, sales: DataFrame) -> DataFrame:
    """Find foreign keys in stored facts and incoming sales that have no dimension row."""
    incoming = standardize(sales, SALES).withColumnRenamed(
        "warehouse_id", "location_id"
    )
    source_tables = [
        (FACT_DAILY.name, star.facts, ("date_id", "location_id", "product_id")),
        ("sales_feed", incoming, ("full_date", "location_id", "product_id")),
    ]
    return union_by_name(
        find_orphan_keys(source_df, dimension_df, key).select(
            F.lit(name).alias("source_table"),
            F.lit(dimension.name).alias("dimension"),
            F.col(key).cast("string").alias("missing_key"),
            "row_count",
        )
        for name, source_df, keys in source_tables
        for key, dimension, dimension_df in zip(keys, DIMENSIONS, star[1:])
    )


def load_log_health(log: DataFrame) -> DataFrame:
    """Summarize runs, failures, record counts and the most frequent error per loader and day."""
    succeeded = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    counts = {
        "runs": F.count("*"),
        "succeeded": F.count_if(succeeded),
        "failed": F.count_if(failed),
        "records_processed": F.sum(F.when(succeeded, F.col("records_processed"))),
        "records_failed": F.sum(F.when(succeeded, F.col("records_failed"))),
    }
    counts_by_error = log.groupBy(
        "source",
        F.col("run_time").cast("date").alias("run_date"),
        F.when(failed, F.col("message")).alias("error"),
    ).agg(*(count.alias(name) for name, count in counts.items()))
    return counts_by_error.groupBy("source", "run_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts),
        F.try_divide(
            F.zeroifnull(F.sum("records_failed")), F.sum("records_processed")
        ).alias("anomaly_rate"),
        F.expr(
            "min_by(error, (-runs, error)) FILTER (WHERE error IS NOT NULL) AS top_error"
        ),
    )


def reconcile_log(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each run's logged record count with the number of facts that have its timestamp."""
    logged = (
        log.filter(F.col("status") == SUCCESS)
        .groupBy("run_time")
        .agg(F.zeroifnull(F.sum("records_processed")).alias("logged"))
    )
    stored = facts.groupBy(F.col("created_at").alias("run_time")).agg(
        F.count("*").alias("stored")
    )
    outcome = first_matching_label(
        {
            "unlogged": F.isnull("logged"),
            "facts_missing": F.col("stored") < F.col("logged"),
            "facts_extra": F.col("stored") > F.col("logged"),
        },
        "match",
    )
    runs = logged.join(stored, "run_time", "full").filter("run_time IS NOT NULL")
    return runs.fillna(0, "stored").withColumn("outcome", outcome)


def reconcile_feeds(feeds: Feeds, facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare the facts expected from the feeds with those stored for the same days.

    Returns one row per day, warehouse and product on either side, with both counts, each measure's
    difference (expected minus stored) and an ``outcome``. Stored measures are negated and summed in
    the same aggregation to avoid a join at the fact grain. Only those days' partitions are read.
    """
    expected, days = materialize_with_periods(
        to_fact_rows(filter_valid_rows(conform(feeds))), "full_date"
    )
    stored = with_full_date(facts, dates.filter(days.condition(dates.schema)), "inner")
    negated = stored.withColumns(
        {name: -F.col(name).cast(get_sum_type(name)) for name in MEASURES}
    )
    diffs = (
        union_by_name([expected, negated.withColumn("is_stored", F.lit(True))])
        .groupBy("full_date", "location_id", "product_id")
        .agg(
            F.count_if(F.isnull("is_stored")).alias("expected_facts"),
            F.count("is_stored").alias("stored_facts"),
            *(
                total_or_zero(measure).alias(name)
                for measure, name in _DIFF_COLUMNS.items()
            ),
        )
    )
    outcomes = {
        "not_loaded": F.col("stored_facts") == 0,
        "not_in_feeds": F.col("expected_facts") == 0,
        "count_differs": F.col("expected_facts") != F.col("stored_facts"),
        "value_differs": F.expr(
            " OR ".join(f"{name} != 0" for name in _DIFF_COLUMNS.values())
        ),
    }
    return diffs.withColumn("outcome", first_matching_label(outcomes, "match"))
