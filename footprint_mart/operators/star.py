"""The fact table, its three dimensions, and the base joins used by reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import total
from footprint_mart.functions.text import category_or_default
from footprint_mart.schemas import DEFAULT_CATEGORY, MEASURES

# Columns and sort order of the denormalized extract used by the dashboard.
EXTRACT_COLUMNS = (
    "full_date",
    "year",
    "month",
    "quarter",
    "warehouse_name",
    "city",
    "region",
    "product_name",
    "category",
    *MEASURES,
)
EXTRACT_ORDER = ("full_date", "warehouse_name", "product_name")


class StarSchema(NamedTuple):
    """The star schema tables, in the order of ``STAR_TABLES``.

    All joins are inner joins, so facts with a null or unmatched foreign key are dropped.
    """

    facts: DataFrame
    dates: DataFrame
    locations: DataFrame
    products: DataFrame

    def describe(
        self,
        df: DataFrame,
        keys: Iterable[str],
        default_category: str = DEFAULT_CATEGORY,
    ) -> DataFrame:
        """Join ``df`` to the dimension for each foreign key in ``keys``."""
        dimensions_by_key = {
            "date_id": self.dates,
            "location_id": self.locations,
            "product_id": self.products.withColumn(
                "category", category_or_default(default_category)
            ),
        }
        for key in keys:
            df = df.join(dimensions_by_key[key], key)
        return df

    def joined(self, default_category: str = DEFAULT_CATEGORY) -> DataFrame:
        """Join the facts to all three dimensions."""
        return self.describe(
            self.facts, ["date_id", "location_id", "product_id"], default_category
        )

    def extract(self, default_category: str = DEFAULT_CATEGORY) -> DataFrame:
        """Return the denormalized extract, unsorted."""
        return self.joined(default_category).select(*EXTRACT_COLUMNS)

    def totals(
        self,
        period_cols: Sequence[Column | str],
        measures: Iterable[str],
        dimension_keys: Sequence[str] = ("location_id", "product_id"),
    ) -> DataFrame:
        """Count ``facts`` and sum measures by period and dimension keys, then join the dimensions.

        ``period_cols`` derive from the date dimension, which stays small at one row per day. The
        other dimensions grow and may need a shuffle, so they are joined after aggregation.
        """
        totals_df = (
            self.facts.join(self.dates, "date_id")
            .groupBy(*period_cols, *dimension_keys)
            .agg(F.count("*").alias("facts"), *map(total, measures))
        )
        return self.describe(totals_df, dimension_keys)
