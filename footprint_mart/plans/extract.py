"""The first step of every load: validate and stage the three feeds, counting rows on write."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.operators.cleaning import (
    flag_invalid_rows,
    get_rejected_rows,
    get_valid_rows,
)
from footprint_mart.runtime import materialize, write_measured
from footprint_mart.schemas import FEEDS, Feeds


class FeedCounts(NamedTuple):
    """Row counts: valid per feed, rejected, and valid waste with a negative or missing weight."""

    sales_rows: int
    energy_rows: int
    waste_rows: int
    unreadable: int
    negative_waste: int
    unweighed_waste: int


_COUNT_CONDITIONS = [
    *(f"reason IS NULL AND feed = '{feed.name}'" for feed in FEEDS),
    "reason IS NOT NULL",
    "reason IS NULL AND waste_kg < 0",
    "reason IS NULL AND feed = 'waste' AND waste_kg IS NULL",
]
_COUNTS_SQL = (
    "struct("
    + ", ".join(f"count_if({condition})" for condition in _COUNT_CONDITIONS)
    + ")"
)


@dataclass(frozen=True)
class Extracted:
    """Staged rows of all feeds after validation. ``section`` is the feed name, or ``rejected``."""

    rows: DataFrame
    counts: FeedCounts

    @classmethod
    def recount(cls, staged_df: DataFrame) -> Extracted:
        """Build an instance from previously staged rows, recomputing the counts."""
        return cls(staged_df, FeedCounts(*staged_df.selectExpr(_COUNTS_SQL).first()[0]))

    def feeds(self) -> Feeds:
        """Return the valid rows of each feed, with standardized column names."""
        return Feeds(
            *(
                get_valid_rows(self.rows.filter(F.col("section") == feed.name))
                for feed in FEEDS
            )
        )

    def rejected(self) -> DataFrame:
        return get_rejected_rows(self.rows.filter("section = 'rejected'"))


def extract(
    unified_df: DataFrame, save: Callable[[DataFrame], DataFrame] = materialize
) -> Extracted:
    """Validate and stage rows (``feed`` plus ``UNIFIED_FEED_SCHEMA``) so they are parsed only once.

    Each row gets a ``row_id``, which distinguishes the join fan-out of one sale from duplicate
    sales. The output is not partitioned by ``section``, as Spark would sort all rows. Feeds that
    are read separately end up in separate files anyway, which Parquet statistics can prune.
    """
    flagged_df = flag_invalid_rows(unified_df).selectExpr(
        "*",
        "monotonically_increasing_id() AS row_id",
        "nvl2(reason, 'rejected', feed) AS section",
    )
    staged_df, counts = write_measured(flagged_df, _COUNTS_SQL, save)
    return Extracted(staged_df, FeedCounts(*counts))
