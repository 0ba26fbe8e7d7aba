"""Fuzzy-match misspelled warehouse names to known sites without comparing all pairs.

Two names are within edit distance 1 if and only if they share one of these blocking keys:

* the full name (exact match);
* the name with one position masked (substitution at that position);
* one full name and the other with a character removed (insertion or deletion).

Known names are aggregated per key before the join, so a key matches one row however many names
share it, and each candidate is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.text import normalize_name
from footprint_mart.operators.joins import join_group_aggregates
from footprint_mart.operators.picking import first_per_key
from footprint_mart.runtime import materialize, union_by_name
from footprint_mart.schemas import Feeds

# Blocking key kinds. A positive kind is the position of the masked character.
_EQUAL = 0
_RAW_IS_LONGER = -1
_LISTED_IS_LONGER = -2
_BLOCKING_KEY = ["high_bits", "low_bits", "kind"]


def _explode_blocking_keys(
    names: DataFrame, column: str, kind_if_longer: int, kind_if_shorter: int
) -> DataFrame:
    """Explode each name into one row per blocking key (``kind`` and a 128-bit hash of the text).

    Spark estimates the result to be as small as ``names``, though it has two rows per character.
    Joins on it therefore need a hint to prevent a broadcast.
    """
    positions = names.withColumn("form", normalize_name(column)).withColumn(
        "place", F.expr("explode(sequence(0, length(form)))")
    )
    variant_expr = (
        "if(place = 0, form, concat(left(form, place - 1), substr(form, place + 1)))"
    )
    # Any deletion within a run of repeated characters gives the same text, so emit only the first.
    kinds_expr = f"""CASE
        WHEN place = 0 THEN array({_EQUAL}, {kind_if_shorter})
        WHEN place > 1 AND substr(form, place, 1) = substr(form, place - 1, 1) THEN array(place)
        ELSE array(place, {kind_if_longer})
    END"""
    return positions.withColumn("rest", F.expr(variant_expr)).selectExpr(
        *names.columns,
        "xxhash64(1, rest) AS high_bits",
        "xxhash64(2, rest) AS low_bits",
        f"explode({kinds_expr}) AS kind",
    )


def match_similar_names(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Match names to known names by normalized form, falling back to all at edit distance 1.

    Each input has a single column, and the column names must differ. The result has both columns.
    """
    (name_col,), (known_name_col,) = names.columns, known_names.columns
    probe_keys = _explode_blocking_keys(
        names, name_col, _RAW_IS_LONGER, _LISTED_IS_LONGER
    )
    known_keys = _explode_blocking_keys(
        known_names.distinct(), known_name_col, _LISTED_IS_LONGER, _RAW_IS_LONGER
    )
    is_fuzzy = (F.col("kind") != _EQUAL).alias("edited")
    pairs = materialize(
        probe_keys.join(known_keys.hint("merge"), _BLOCKING_KEY).select(
            name_col, known_name_col, is_fuzzy
        )
    )
    nearest = pairs.groupBy(name_col).agg(F.min("edited").alias("edited"))
    return join_group_aggregates(
        pairs, nearest, [name_col, "edited"], "left_semi"
    ).drop("edited")


def suggest_sites(feeds: Feeds, sites: DataFrame) -> DataFrame:
    """Suggest the closest known site within edit distance 1 for each unknown warehouse name."""
    known_names = sites.selectExpr("warehouse_name AS matched_name")
    unknown_names = (
        union_by_name(
            df.select(feed.warehouse_column).toDF("raw_name")
            for df, feed in feeds.described()
        )
        .dropna()
        .groupBy("raw_name")
        .agg(F.count("*").alias("row_count"))
        .join(known_names, F.expr("raw_name = matched_name"), "left_anti")
    )
    known_keys = (
        _explode_blocking_keys(
            known_names, "matched_name", _LISTED_IS_LONGER, _RAW_IS_LONGER
        )
        .groupBy(*_BLOCKING_KEY)
        .agg(
            F.min("matched_name").alias("matched_name"),
            F.count("*").alias("candidates"),
        )
        .withColumn("distance", (F.col("kind") != _EQUAL).cast("int"))
    )
    probe_keys = _explode_blocking_keys(
        unknown_names, "raw_name", _RAW_IS_LONGER, _LISTED_IS_LONGER
    )
    matches_by_distance = (
        join_group_aggregates(probe_keys, known_keys.hint("merge"), _BLOCKING_KEY)
        .groupBy("raw_name", "row_count", "distance")
        .agg(
            F.min("matched_name").alias("matched_name"),
            F.zeroifnull(F.sum("candidates")).alias("candidates"),
        )
    )
    nearest = first_per_key(
        matches_by_distance,
        ["raw_name", "row_count"],
        ["distance", "matched_name", "candidates"],
    )
    return nearest.select(
        "raw_name", "row_count", "matched_name", "distance", "candidates"
    )
