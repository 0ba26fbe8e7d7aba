"""Land raw CSV deliveries in the lake so that the facts can be rebuilt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.operators.cleaning import (
    get_rejected_rows,
    get_valid_rows,
    restore_feed_column_names,
)
from footprint_mart.runtime import materialize, scratch_scope, union_by_name
from footprint_mart.schemas import UNIFIED_FEED_SCHEMA, FEEDS
from footprint_mart.sources.csv_files import Delivery, read_delivery
from footprint_mart.sources.csv_lines import bad_lines, parse_lines
from footprint_mart.sources.lake import QUARANTINE, Lake


def _replace_collections(
    lake: Lake, parsed_df: DataFrame, rejected_df: DataFrame, *extra_cols: str
) -> dict[str, int]:
    collections = {
        feed.name: restore_feed_column_names(get_valid_rows(parsed_df), feed)
        .filter(F.col("feed") == feed.name)
        .select(*extra_cols, *feed.columns)
        for feed in FEEDS
    }
    # Rejected rows are sparse across partitions; rebalance to avoid one small file per task.
    return lake.replace({**collections, QUARANTINE: rejected_df.hint("rebalance")})


def land_delivery(lake: Lake, delivery: Delivery | str) -> dict[str, int]:
    """Atomically replace the lake's collections with a CSV delivery and return document counts."""
    with scratch_scope(lake.spark):
        parsed_df = materialize(read_delivery(lake.spark, delivery))
        return _replace_collections(lake, parsed_df, get_rejected_rows(parsed_df))


def land_lines(lake: Lake, lines_df: DataFrame) -> dict[str, int]:
    """Like ``land_delivery``, for files provided as a table of numbered lines.

    Each document also records its source ``file_name`` and ``line_no``.
    """
    with scratch_scope(lake.spark):
        parsed_df = materialize(parse_lines(lines_df))
        return _replace_collections(
            lake, parsed_df, bad_lines(parsed_df), "file_name", "line_no"
        )


def read_landed_lines(lake: Lake) -> DataFrame:
    """Read the documents written by ``land_lines``, with all feeds in a unified schema."""
    feed_dfs = [
        lake.read(feed.name, f"file_name STRING, line_no BIGINT, {feed.schema.toDDL()}")
        .withColumnsRenamed(feed.shared_names)
        .withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    ]
    return union_by_name(feed_dfs).select(
        "file_name", "line_no", "feed", *UNIFIED_FEED_SCHEMA.names
    )
