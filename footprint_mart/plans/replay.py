"""Repair and reload sales that were quarantined for a missing id or an invalid name.

A warehouse or product that is missing its id or name in one row usually has both in other rows
from the same day. Those rows supply the missing values, provided they were loaded as facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.operators.cleaning import side_by_side
from footprint_mart.operators.conform import SALE_COLUMNS
from footprint_mart.operators.facts import MAX_LENGTH, filter_valid_rows
from footprint_mart.operators.joins import join_group_aggregates
from footprint_mart.operators.picking import mode_per_key
from footprint_mart.operators.sieve import BloomFilter
from footprint_mart.plans.extract import FeedCounts, extract
from footprint_mart.plans.load import (
    CSV_LOAD,
    JOINED_TABLE,
    QUARANTINE,
    LoadProfile,
    LoadResult,
    TransformedBatch,
    join_extracted,
    run_load,
)
from footprint_mart.runtime import materialize, run_concurrently, write_measured
from footprint_mart.schemas import SITE_DAY_KEY, Feeds
from footprint_mart.sources.store import Run, TableStore

REPLAY = replace(
    CSV_LOAD, source="quarantine_replay", message="Replayed {} fact records"
)

_MEMBERS = ("warehouse", "product")


def _has_invalid_name(member: str) -> Column:
    name_col = f"{member}_name"
    return F.isnull(name_col) | (F.length(name_col) > MAX_LENGTH[name_col])


def _build_repair_filters(candidates: DataFrame, member: str) -> list[BloomFilter]:
    """Build Bloom filters on (date, name) for missing ids and on (date, id) for invalid names."""
    id_col = f"{member}_id"
    name_col = f"{member}_name"
    return run_concurrently(
        partial(
            BloomFilter.of, candidates.filter(F.isnull(id_col)), ["full_date", name_col]
        ),
        partial(
            BloomFilter.of,
            candidates.filter(_has_invalid_name(member)),
            ["full_date", id_col],
        ),
    )


def _filter_reference_sales(
    sales: DataFrame, bloom_filters: Sequence[BloomFilter]
) -> DataFrame:
    """Return the sales that match any of the Bloom filters. May include false positives."""
    flag_cols = [f"_asked{i}" for i in range(len(bloom_filters))]
    for bloom, flag_col in zip(bloom_filters, flag_cols):
        sales = bloom.mark(sales, flag_col)
    return sales.filter(" OR ".join(flag_cols)).drop(*flag_cols)


def repair_member(sales: DataFrame, loaded_sales: DataFrame, member: str) -> DataFrame:
    """Repair the ``warehouse`` or ``product`` columns using ``loaded_sales`` from the same day.

    A null id is filled if its name maps to exactly one id. A null or overlong name is replaced
    with the most frequent name for its id, with ties broken by the smallest name.
    """
    id_col = f"{member}_id"
    name_col = f"{member}_name"
    unique_id = F.when(F.min(id_col) == F.max(id_col), F.min(id_col)).alias("only_id")
    id_lookup = loaded_sales.groupBy("full_date", name_col).agg(unique_id)
    name_modes = mode_per_key(loaded_sales, ["full_date", id_col], name_col)
    name_lookup = name_modes.select(
        "full_date", id_col, F.col(name_col).alias("usual_name")
    )
    joined = join_group_aggregates(
        join_group_aggregates(sales, id_lookup, ["full_date", name_col]),
        name_lookup,
        ["full_date", id_col],
    )
    repairs = {
        id_col: F.coalesce(id_col, "only_id"),
        name_col: F.coalesce(
            F.when(_has_invalid_name(member), F.col("usual_name")), name_col
        ),
    }
    return joined.withColumns(repairs).select(*sales.columns)


def replay_quarantine(
    warehouse: TableStore,
    feeds: Feeds,
    sites: DataFrame,
    profile: LoadProfile = REPLAY,
    *,
    of_run: str | None = None,
    **options: Any,
) -> LoadResult | None:
    """Remove repairable sales from quarantine and reload them in a single run.

    ``feeds`` must be the originally loaded feeds. Each sale is replayed once, regardless of join
    fan-out. Rows that are rejected again return to quarantine, so a second replay adds nothing.
    If the same days were loaded more than once, ``of_run`` selects which run's sales to replay.
    """

    def prepare_batch(run: Run) -> TransformedBatch:
        extracted = extract(side_by_side(feeds))
        sales = extracted.feeds().sales.select("row_id", *SALE_COLUMNS)

        record = F.when(
            F.col("origin") == JOINED_TABLE, F.from_json("record", sales.schema)
        )
        quarantined = run.read(QUARANTINE).select("*", F.inline(F.array(record)))
        needs_repair = [
            F.isnull(f"{member}_id") | _has_invalid_name(member) for member in _MEMBERS
        ]
        is_candidate = (F.col("origin") == JOINED_TABLE) & (
            needs_repair[0] | needs_repair[1]
        )
        if of_run:
            is_candidate &= F.col("run_id") == of_run
        run.replace(QUARANTINE, quarantined.filter(~is_candidate))

        candidates = (
            quarantined.filter(is_candidate).select("run_id", *sales.columns).distinct()
        )
        candidates = materialize(candidates)
        member_filters = run_concurrently(
            *(partial(_build_repair_filters, candidates, member) for member in _MEMBERS)
        )
        reference_sales = _filter_reference_sales(
            sales, [bloom for filters in member_filters for bloom in filters]
        )
        if profile.energy_divisor is None:
            # With no fixed divisor, an energy share's validity depends on all its site-day's sales.
            reference_sales = BloomFilter.of(reference_sales, SITE_DAY_KEY).keep(sales)
        valid_rows = filter_valid_rows(
            join_extracted(extracted, profile, materialize(reference_sales))
        )
        loaded_sales = materialize(valid_rows.select(*sales.columns).distinct())
        for member, filters in zip(_MEMBERS, member_filters):
            candidates = repair_member(
                candidates, _filter_reference_sales(loaded_sales, filters), member
            )
        renumbered = candidates.withColumn("row_id", F.monotonically_increasing_id())
        repaired, row_count = write_measured(renumbered, "count(*)")
        # The original loads already counted and quarantined the invalid energy and waste rows.
        counts = FeedCounts(row_count, 0, 0, 0, 0, 0)
        empty_rejected = extracted.rejected().limit(0)
        return TransformedBatch(
            join_extracted(extracted, profile, repaired), empty_rejected, counts
        )

    return run_load(warehouse, prepare_batch, sites, profile, **options)
