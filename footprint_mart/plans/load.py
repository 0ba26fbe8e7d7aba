"""The load pipeline shared by all jobs: extract, transform, write, validate, publish.

A ``LoadProfile`` holds the settings that differ between jobs. A run publishes its dimensions,
facts, quarantined rows and audit log row atomically; a failed run leaves only a FAILED log row.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.operators import dimensions
from footprint_mart.operators.cleaning import to_json_record, latest_versions
from footprint_mart.operators.conform import join_and_fill, drop_invalid_waste
from footprint_mart.operators.constraints import (
    raise_on_violations,
    find_key_violations,
    count_table_violations,
)
from footprint_mart.operators.facts import to_fact_rows, reject_reason
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.ordering import number_saved_rows
from footprint_mart.operators.picking import first_per_key
from footprint_mart.operators.sieve import deduplicate_by_key
from footprint_mart.operators.star import StarSchema
from footprint_mart.plans import fact_writes
from footprint_mart.plans.extract import Extracted, FeedCounts
from footprint_mart.plans.fact_writes import FactWriteMode
from footprint_mart.plans.warehouse import get_key_high_watermark, log_run
from footprint_mart.runtime import (
    materialize,
    scratch_scope,
    split,
    union_by_name,
    run_concurrently,
    write_measured,
)
from footprint_mart.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_DAILY,
    FAILED,
    MEASURES,
    PRODUCTS_PER_SITE,
    SUCCESS,
    WAREHOUSE_TABLES,
    Feed,
    Feeds,
    Table,
)
from footprint_mart.sources.store import MissingTableError, Run, TableStore

QUARANTINE = "quarantine"
# The origin of quarantined rows rejected after the joins; other rows use their feed name.
JOINED_TABLE = "joined"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadProfile:
    """Configuration for one type of load. Customize a preset with ``dataclasses.replace``."""

    # The audit log's source label, and a message template that takes the fact count.
    source: str
    message: str
    mode: FactWriteMode = FactWriteMode.APPEND
    # Fail the run on the first row that cannot be loaded, instead of quarantining it.
    strict: bool = False
    # Accept a new warehouse only if it is in the site lookup, instead of defaulting to Unknown.
    listed_sites_only: bool = False
    # Keep waste rows with a missing weight, as long as no row has a negative weight.
    trust_clean_waste: bool = False
    # None divides an energy reading by the actual row count for its warehouse and day.
    energy_divisor: int | None = PRODUCTS_PER_SITE
    # Take a new product's category from its first row that has one.
    prefer_known_category: bool = False

    def keeps_unweighed_waste(self, counts: FeedCounts) -> bool:
        return self.trust_clean_waste and not counts.negative_waste


# The labels and messages match those already used for these jobs in the existing audit log.
CSV_LOAD = LoadProfile("all_sources", "Loaded {} fact records", trust_clean_waste=True)
STAGED_LOAD = LoadProfile("airflow_dag", "Loaded {} records", listed_sites_only=True)
LAKE_REFRESH = LoadProfile(
    "mongodb_atlas",
    "Loaded {} records from MongoDB Atlas",
    mode=FactWriteMode.REPLACE,
    listed_sites_only=True,
)

FULL_REFRESH = replace(CSV_LOAD, mode=FactWriteMode.REPLACE)
UPSERT = replace(
    CSV_LOAD,
    source="upsert",
    message="Merged {} fact records",
    mode=FactWriteMode.UPSERT,
)
BACKFILL = LoadProfile(
    "backfill", "Reloaded {} fact records", mode=FactWriteMode.REPLACE_DAYS
)
INCREMENTAL_LOAD = LoadProfile("incremental", "Loaded {} fact records")


@dataclass(frozen=True)
class TransformedBatch:
    """Joined rows ready to load, with the rejected rows and counts from extraction."""

    rows: DataFrame
    rejected: DataFrame
    counts: FeedCounts


@dataclass(frozen=True)
class LoadResult:
    """Metrics collected during a run's writes. New facts have keys above ``after_key``."""

    run_id: str
    extracted: FeedCounts
    waste_removed: int
    merged_rows: int
    merged_rejected: int
    facts_loaded: int
    after_key: int
    changes: DataFrame

    @property
    def quarantined(self) -> int:
        return self.extracted.unreadable + self.merged_rejected


def _join(
    feeds: Feeds, counts: FeedCounts, profile: LoadProfile, few_sales: bool = False
) -> DataFrame:
    cleaned_feeds = (
        feeds if profile.keeps_unweighed_waste(counts) else drop_invalid_waste(feeds)
    )
    return join_and_fill(
        cleaned_feeds, divisor=profile.energy_divisor, few_sales=few_sales
    )


def join_extracted(
    extracted: Extracted, profile: LoadProfile, sales: DataFrame
) -> DataFrame:
    """Join a subset of dated sales to the extracted energy and waste feeds."""
    return _join(
        extracted.feeds()._replace(sales=sales),
        extracted.counts,
        profile,
        few_sales=True,
    )


def _materialize_latest(rows: DataFrame, feed: Feed) -> tuple[DataFrame, int]:
    """Materialize the latest version of each feed row and count those with a negative weight."""
    latest = deduplicate_by_key(rows, feed.grain, partial(latest_versions, feed=feed))
    is_negative = "waste_kg < 0" if "waste_kg" in latest.columns else "false"
    return write_measured(latest, f"count_if({is_negative})")


def transform(extracted: Extracted, profile: LoadProfile) -> TransformedBatch:
    """Clean and join extracted feeds.

    An upsert first deduplicates them, keeping the latest version of each row by ``received_at``.
    """
    feeds, counts = extracted.feeds(), extracted.counts
    if profile.mode is FactWriteMode.UPSERT:
        (sales, _), (energy, _), (waste, negative_count) = run_concurrently(
            *(partial(_materialize_latest, *pair) for pair in feeds.described())
        )
        feeds, counts = Feeds(sales, energy, waste), counts._replace(
            negative_waste=negative_count
        )
    return TransformedBatch(_join(feeds, counts, profile), extracted.rejected(), counts)


def insert_members(run: Run, table: Table, members: DataFrame) -> DataFrame:
    """Insert and return the dimension members with new keys. Existing rows are never updated."""
    return run.append(
        table.name,
        dimensions.find_new_members(members, run.read(table.name), table.key),
    )


def _deduplicate_by_grain(rows: DataFrame) -> DataFrame:
    grain = ["full_date", "warehouse_id", "product_id"]
    name_cols = ["warehouse_name", "product_name"]
    other_cols = [name for name in rows.columns if name not in grain + name_cols]
    keep_first = partial(first_per_key, keys=grain, order=name_cols + other_cols)
    return materialize(deduplicate_by_key(rows, grain, keep_first))


@dataclass(frozen=True)
class _AcceptedRows:
    """Materialized rows to load as facts, and the summary used to build the dimensions."""

    saved: DataFrame
    sightings: DataFrame

    @classmethod
    def whole(cls, materialized: DataFrame) -> _AcceptedRows:
        return cls(materialized, materialize(dimensions.sightings(materialized)))

    def first_sales(self) -> DataFrame:
        return self.sightings.filter("is_first")


def _split_accepted_rejected(
    run: Run,
    accepted: DataFrame,
    rejected: DataFrame,
    sites: DataFrame,
    profile: LoadProfile,
) -> tuple[_AcceptedRows, DataFrame]:
    """Return the rows to load as facts, and the rejected joined rows with their ``reason``."""
    if profile.listed_sites_only:
        candidates = _AcceptedRows.whole(accepted)
        insert_members(
            run,
            DIM_LOCATION,
            dimensions.build_listed_locations(candidates.first_sales(), sites),
        )
        known_ids = run.read(DIM_LOCATION.name).selectExpr(
            "location_id AS warehouse_id"
        )
        join_known = partial(
            join_on, other=known_ids, keys=["warehouse_id"], how="left_semi"
        )
        unlisted = join_known(accepted, how="left_anti")
        rejected = union_by_name(
            [rejected, unlisted.withColumn("reason", F.lit("unlisted_warehouse"))]
        )
        if profile.mode is not FactWriteMode.UPSERT:
            # Materialize only the accepted rows so they can be numbered in place.
            listed = join_known(accepted).select(
                "full_date", "warehouse_id", "product_id", *MEASURES
            )
            return (
                _AcceptedRows(materialize(listed), join_known(candidates.sightings)),
                rejected,
            )
        accepted = join_known(accepted)
    if profile.mode is FactWriteMode.UPSERT:
        accepted = _deduplicate_by_grain(accepted)
    return _AcceptedRows.whole(accepted), rejected


def write_load(
    run: Run,
    batch: TransformedBatch,
    sites: DataFrame,
    profile: LoadProfile,
    run_time: datetime,
) -> LoadResult:
    """Write and validate all changes for a load. The caller is responsible for publishing."""
    counts = batch.counts
    if profile.strict and counts.unreadable:
        raise_on_violations(batch.rejected, "the feeds have rows that cannot be read")
    flagged = batch.rows.withColumn("reason", reject_reason())
    ((valid, rejected), merged_count), after_key = run_concurrently(
        partial(
            write_measured,
            flagged,
            "count(*)",
            partial(split, condition=F.isnull("reason")),
        ),
        lambda: (
            0
            if profile.mode is FactWriteMode.REPLACE
            else get_key_high_watermark(run, FACT_DAILY)
        ),
    )
    accepted, rejected = _split_accepted_rejected(
        run, valid.drop("reason"), rejected, sites, profile
    )
    record = to_json_record(*batch.rows.columns).alias("record")
    rejected = rejected.select(F.lit(JOINED_TABLE).alias("origin"), "reason", record)
    if profile.strict:
        raise_on_violations(rejected, "the warehouse cannot hold some rows")
    first_sales = accepted.first_sales()
    days = accepted.sightings.select("full_date")

    def write_locations() -> None:
        if not profile.listed_sites_only:
            insert_members(
                run, DIM_LOCATION, dimensions.build_all_locations(first_sales, sites)
            )
        if profile.strict:
            # Cities and regions come from the lookup, which no earlier step has validated.
            violations = count_table_violations(
                run.read(DIM_LOCATION.name), DIM_LOCATION
            )
            raise_on_violations(
                violations.filter("violations > 0"), "locations break column rules"
            )

    def write_products() -> None:
        members = dimensions.products(
            first_sales, prefer_known_category=profile.prefer_known_category
        )
        insert_members(run, DIM_PRODUCT, members)

    def write_quarantine() -> int:
        if profile.strict:
            return 0
        quarantined = union_by_name([batch.rejected, rejected]).withColumn(
            "run_id", F.lit(run.run_id)
        )
        count_expr = f"count_if(origin = '{JOINED_TABLE}')"
        append = partial(run.append, QUARANTINE)
        return write_measured(quarantined.hint("rebalance"), count_expr, append)[1]

    def check_keys() -> None:
        foreign_keys = first_sales.selectExpr(
            "warehouse_id AS location_id", "product_id"
        )
        star = StarSchema(foreign_keys, *(run.read(table.name) for table in DIMENSIONS))
        raise_on_violations(find_key_violations(star), "the load breaks key rules")

    numbered, rejected_count, *_ = run_concurrently(
        partial(number_saved_rows, accepted.saved, "fact_id", after_key),
        write_quarantine,
        write_locations,
        write_products,
        partial(
            run.append,
            DIM_DATE.name,
            dimensions.build_new_dates(days, run.read(DIM_DATE.name)),
        ),
    )
    facts = to_fact_rows(numbered, "fact_id")
    (changes, loaded_count), _ = run_concurrently(
        partial(
            fact_writes.write_facts, run, facts, days, after_key, profile.mode, run_time
        ),
        check_keys,
    )
    run.last_keys[FACT_DAILY.name] = after_key + loaded_count
    message = profile.message.format(loaded_count)
    log_run(
        run,
        run_time,
        profile.source,
        SUCCESS,
        message,
        loaded_count,
        counts.negative_waste,
    )

    missing_weight_count = (
        0 if profile.keeps_unweighed_waste(counts) else counts.unweighed_waste
    )
    waste_removed = counts.negative_waste + missing_weight_count
    return LoadResult(
        run.run_id,
        counts,
        waste_removed,
        merged_count,
        rejected_count,
        loaded_count,
        after_key,
        changes,
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@contextmanager
def audited(warehouse: TableStore, source: str) -> Iterator[None]:
    """Publish a FAILED audit log row if the block raises, then re-raise the error."""
    try:
        with scratch_scope(warehouse.spark):
            yield
    except Exception as error:
        try:
            run = warehouse.begin()
            log_run(run, _utc_now(), source, FAILED, str(error) or type(error).__name__)
            run.publish()
        except Exception:
            log.exception("could not record a failed run in %s", warehouse.root)
        raise


def run_load(
    warehouse: TableStore,
    prepare_batch: Callable[[Run], TransformedBatch],
    sites: DataFrame,
    profile: LoadProfile,
    *,
    run_id: str | None = None,
    publish: bool = True,
) -> LoadResult | None:
    """Atomically load the batch returned by ``prepare_batch``. Errors are logged and re-raised.

    An already published ``run_id`` loads nothing and returns None, so scheduler retries are
    idempotent. ``publish=False`` writes and validates everything without exposing it to readers.
    """
    run = warehouse.begin(run_id)
    if run.is_published:
        log.info("run %s is already published", run.run_id)
        return None
    if missing := [table.name for table in WAREHOUSE_TABLES if table.name not in run]:
        raise MissingTableError(
            f"{warehouse.root} lacks the tables {missing}; create them first"
        )
    with audited(warehouse, profile.source):
        result = write_load(run, prepare_batch(run), sites, profile, _utc_now())
        if publish:
            run.publish()
    log.info("run %s wrote %d facts", run.run_id, result.facts_loaded)
    return result
