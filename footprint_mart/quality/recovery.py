"""Resolve reports dropped by the exact name joins to the warehouse and product ids in sales.

A name maps to every id it has ever had in sales, which handles renames. If there are none, it maps
to the ids of names at edit distance 1, which handles misspellings. Only the ids with sales on the
report's date are candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.conform import standardize_feeds, drop_invalid_waste
from footprint_mart.operators.joins import join_on, join_group_aggregates
from footprint_mart.operators.sieve import BloomFilter
from footprint_mart.quality.names import match_similar_names
from footprint_mart.runtime import materialize, union_by_name, run_concurrently
from footprint_mart.schemas import PRODUCT_DAY_KEY, Feeds
from footprint_mart.sources.store import TableStore

RECOVERED = "recovered_reports"
UNRECOVERED = "unrecovered_reports"

_MEMBERS = ("warehouse", "product")
_COLUMNS = (
    *("feed", *PRODUCT_DAY_KEY, "waste_kg", "co2_kg", "energy_kwh"),
    *("warehouse_id", "product_id", "status"),
)


def _find_candidate_ids(lost: DataFrame, sold: DataFrame, member: str) -> DataFrame:
    """Map each warehouse or product name in the unmatched reports to its candidate ids."""
    id_col = f"{member}_id"
    name_col = f"{member}_name"
    known_ids = materialize(
        sold.select(F.col(name_col).alias("known_name"), id_col).dropna().distinct()
    )
    matches = match_similar_names(
        lost.select(name_col).dropna().distinct(), known_ids.select("known_name")
    )
    return materialize(
        matches.join(known_ids.hint("merge"), "known_name")
        .select(name_col, id_col)
        .distinct()
    )


def _resolve_reports(
    lost: DataFrame,
    reports: DataFrame,
    sold: DataFrame,
    id_lookups: Sequence[DataFrame],
) -> DataFrame:
    """Add a ``status`` to one feed's unmatched reports, and ids if there is a single candidate."""
    name_cols, id_cols = zip(*(lookup.columns for lookup in id_lookups))
    grain = ["full_date", *name_cols]
    candidates = lost.select(*grain).distinct()
    for lookup, name_col in zip(id_lookups, name_cols):
        candidates = candidates.join(lookup, name_col)
    candidates = materialize(candidates)

    sold = BloomFilter.of(candidates, ["full_date", *id_cols]).keep(sold)
    sold = materialize(sold.select(*grain, *id_cols).distinct())
    reported_keys = BloomFilter.of(sold, grain).keep(reports).select(*grain).distinct()
    reported_keys = reported_keys.withColumn("reported", F.lit(True)).hint("merge")
    sales_coverage = join_group_aggregates(
        sold, reported_keys, grain, match_nulls=True
    ).groupBy("full_date", *id_cols)
    sales_coverage = sales_coverage.agg(F.expr("count(reported) > 0 AS covered")).hint(
        "merge"
    )

    grouped_candidates = join_group_aggregates(
        candidates, sales_coverage, ["full_date", *id_cols], "inner"
    ).groupBy(*grain)
    unique_match = F.when(F.count("*") == 1, F.max(F.struct(*id_cols, "covered")))
    matches = grouped_candidates.agg(
        unique_match.alias("only"), F.count("*").alias("candidates")
    ).hint("merge")
    status = first_matching_label(
        {
            "no_sale": F.isnull("candidates"),
            "ambiguous": F.col("candidates") > 1,
            "covered": F.col("only.covered"),
        },
        "recovered",
    )
    return join_group_aggregates(lost, matches, grain).select(
        *lost.columns, "only.*", status.alias("status")
    )


def classify_unmatched_reports(feeds: Feeds) -> DataFrame:
    """Return one row with a ``status`` for each waste or energy report with no matching sale.

    The status is ``no_sale`` if there are no candidates and ``ambiguous`` if there are several.
    With exactly one, the row gets that candidate's ids and is ``covered`` if the candidate's sales
    for that day already have a report from the same feed, or ``recovered`` otherwise.
    """
    sales, energy, waste = drop_invalid_waste(standardize_feeds(feeds))
    sales_keys = materialize(
        sales.select(*PRODUCT_DAY_KEY, "warehouse_id", "product_id")
    )
    waste = waste.select(
        F.lit("waste").alias("feed"), *PRODUCT_DAY_KEY, "waste_kg", "co2_kg"
    )
    energy = energy.select(
        F.lit("energy").alias("feed"), *PRODUCT_DAY_KEY[:2], "energy_kwh"
    )

    def find_unmatched(reports: DataFrame) -> DataFrame:
        grain = [name for name in PRODUCT_DAY_KEY if name in reports.columns]
        all_keys = union_by_name(
            [sales_keys.selectExpr(*grain, "true AS is_sale"), reports.select(*grain)]
        )
        sales_per_key = all_keys.groupBy(*grain).agg(F.count("is_sale").alias("sales"))
        unmatched_keys = materialize(sales_per_key.filter("sales = 0").select(*grain))
        prefiltered = BloomFilter.of(unmatched_keys, grain).keep(reports)
        unmatched_reports = join_on(
            prefiltered,
            unmatched_keys.hint("merge"),
            grain,
            "left_semi",
            match_nulls=True,
        )
        return materialize(unmatched_reports)

    unmatched_waste, unmatched_energy = run_concurrently(
        partial(find_unmatched, waste), partial(find_unmatched, energy)
    )
    unmatched = union_by_name([unmatched_waste, unmatched_energy])
    id_lookups = run_concurrently(
        *(
            partial(_find_candidate_ids, unmatched, sales_keys, member)
            for member in _MEMBERS
        )
    )
    classified = [
        _resolve_reports(unmatched_waste, waste, sales_keys, id_lookups),
        _resolve_reports(unmatched_energy, energy, sales_keys, id_lookups[:1]),
    ]
    return union_by_name(classified).select(*_COLUMNS)


def recover_reports(feeds: Feeds, store: TableStore) -> DataFrame:
    """Publish recovered and unrecovered reports as two tables and return their union."""
    classified = materialize(classify_unmatched_reports(feeds))
    run = store.begin()
    written = run_concurrently(
        partial(run.replace, RECOVERED, classified.filter("status = 'recovered'")),
        partial(run.replace, UNRECOVERED, classified.filter("status != 'recovered'")),
    )
    run.publish()
    return union_by_name(written)
