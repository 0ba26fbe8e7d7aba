"""Write modes for the fact table: append, full overwrite, overwrite by day, and upsert."""

from __future__ import annotations

from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.operators.facts import with_load_timestamp, with_date_id, with_month
from footprint_mart.operators.sieve import join_sparse
from footprint_mart.plans.warehouse import partition_facts
from footprint_mart.runtime import materialize, union_by_name
from footprint_mart.schemas import DIM_DATE, FACT_DAILY, FACT_GRAIN, MEASURES
from footprint_mart.sources.store import Periods, Run

_KEY_METRICS = (
    "count(*)",
    "min(fact_id)",
    "max(fact_id)",
    "sum(CAST(fact_id AS DECIMAL(38)))",
)


class FactWriteMode(Enum):
    """How a write treats existing facts."""

    APPEND = "append"  # Keep all facts; reloading a delivery under a new run id duplicates it.
    REPLACE = "replace"  # Overwrite all facts and restart keys at 1.
    REPLACE_DAYS = "replace-days"  # Overwrite only the days present in the load.
    UPSERT = (
        "upsert"  # Update the measures of facts matching on day, warehouse and product.
    )


class _KeySequenceValidator:
    """Uses metrics observed during a write to check that keys follow ``after_key`` without gaps."""

    def __init__(self, after_key: int):
        self._after_key = after_key
        self._seen = Observation()

    def watch(self, facts_df: DataFrame) -> DataFrame:
        return facts_df.observe(self._seen, *map(F.expr, _KEY_METRICS))

    def count(self) -> int:
        count, *key_metrics = self._seen.get.values()
        first_key = self._after_key + 1
        last_key = self._after_key + count
        if count and key_metrics != [
            first_key,
            last_key,
            (first_key + last_key) * count // 2,
        ]:
            raise ConstraintError(
                f"the keys of the {count} new facts are not {first_key} to {last_key}"
            )
        return count


def write_facts(
    run: Run,
    new: DataFrame,
    days: DataFrame,
    after_key: int,
    mode: FactWriteMode,
    run_time: datetime,
) -> tuple[DataFrame, int]:
    """Write facts whose keys follow ``after_key``. Their ``days`` must be in the date dimension.

    Returns each changed fact as written, with its ``action``, and the number of input facts.
    """
    dates_df = run.read(DIM_DATE.name)
    key_validator = _KeySequenceValidator(after_key)
    facts_df = with_load_timestamp(with_date_id(new, dates_df), run_time).select(
        "*", period_start("month")
    )
    if mode is FactWriteMode.REPLACE:
        run.clear(FACT_DAILY.name)
    elif mode is not FactWriteMode.APPEND:
        partition_facts(run)
        affected_days = Periods.of(with_date_id(days, dates_df), "date_id")
        if mode is FactWriteMode.UPSERT:
            return (
                _upsert(run, materialize(key_validator.watch(facts_df)), affected_days),
                key_validator.count(),
            )
        run.drop_periods(FACT_DAILY.name, affected_days)
    written_df = run.append(FACT_DAILY.name, facts_df, watch=key_validator.watch)
    return written_df.withColumn("action", F.lit("inserted")), key_validator.count()


def _upsert(run: Run, incoming_df: DataFrame, days: Periods) -> DataFrame:
    """Rewrite only the days present in the load, and record the changes in ``fact_changes``."""
    existing_df = run.read(FACT_DAILY.name, days)
    changes_df = fact_changes(existing_df, incoming_df).withColumn(
        "run_id", F.lit(run.run_id)
    )
    changes_df = run.append("fact_changes", changes_df)
    updated_ids_df = changes_df.filter("action = 'updated'").select("fact_id")
    merged_df = union_by_name(
        [existing_df.join(updated_ids_df, "fact_id", "left_anti"), changes_df]
    )
    run.replace_periods(
        FACT_DAILY.name, with_month(merged_df, run.read(DIM_DATE.name)), days
    )
    return changes_df.drop("run_id")


def fact_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the updates and inserts from merging ``incoming_df``, which must be unique by grain.

    Every existing fact with a matching grain keeps its key and load timestamp and takes the new
    measures, so the merge is idempotent.
    """
    lookup_df = existing_df.select(
        *FACT_GRAIN, F.struct("fact_id", "created_at").alias("earlier")
    )
    return join_sparse(incoming_df, lookup_df, FACT_GRAIN).selectExpr(
        "coalesce(earlier.fact_id, fact_id) AS fact_id",
        *FACT_GRAIN,
        *MEASURES,
        "if(earlier IS NULL, created_at, earlier.created_at) AS created_at",
        "if(earlier IS NULL, 'inserted', 'updated') AS action",
    )
