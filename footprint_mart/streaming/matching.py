"""Join streaming sales to the waste reports that arrive within a time window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.operators.cleaning import (
    standardize_and_drop_undated,
    filter_non_negative,
)
from footprint_mart.operators.joins import skew_join
from footprint_mart.operators.sieve import BloomFilter
from footprint_mart.runtime import materialize, union_by_name, run_concurrently
from footprint_mart.schemas import PRODUCT_DAY_KEY, SALES, WASTE
from footprint_mart.sources.store import Periods, Run, TableStore
from footprint_mart.streaming.batches import apply_available_batches

MATCHES_TABLE = "sales_waste_matches"
RECENT_SALES = "recent_sales"
RECENT_REPORTS = "recent_reports"

_SALE_COLUMNS = ("units_sold", "revenue", "sale_received_at")
_REPORT_COLUMNS = ("waste_kg", "co2_kg", "waste_received_at")


def _get_arrival_days(run: Run, table: str) -> dict[int, str]:
    """Return a table's ``arrival_day`` partition values, keyed by date ordinal."""
    days = run.periods(table, "arrival_day").values
    return {date.fromisoformat(day).toordinal(): day for day in days}


def _periods_before(cutoff: int, days: dict[int, str]) -> Periods:
    return Periods(
        "arrival_day", tuple(day for ordinal, day in days.items() if ordinal < cutoff)
    )


@dataclass(frozen=True)
class WasteMatcher:
    """Outer-joins two streams ordered by ``received_at``, allowing ``slack_days`` of lateness.

    Matches are appended to ``sales_waste_matches`` as soon as both rows arrive. An unmatched sale
    is emitted once the waste stream's watermark passes the last day of its join window.

    State is stored in ``recent_sales`` and ``recent_reports``, partitioned by arrival day. A batch
    appends its rows, evicts whole partitions and never rejoins two old rows. A batch join is many
    times faster than Spark's stream-stream join, which accesses a state store for each row, cannot
    split a hot key, and never emits the unmatched sales of the final window.
    """

    store: TableStore
    within_days: int = 7
    slack_days: int = 1

    def __post_init__(self) -> None:
        if self.within_days < 1:
            raise ValueError("the window must be at least one day")

    def run(self, sales: DataFrame, waste: DataFrame) -> None:
        """Process the available files of both streams, append finalized results, then stop."""
        sales = standardize_and_drop_undated(sales, SALES).withColumn(
            "sale_received_at", F.col("received_at")
        )
        waste = standardize_and_drop_undated(waste, WASTE).withColumn(
            "waste_received_at", F.col("received_at")
        )
        valid_df = union_by_name(
            [sales, filter_non_negative(waste, "waste_kg")]
        ).dropna(subset=[*PRODUCT_DAY_KEY])
        arrival_day = F.to_date("received_at").alias("arrival_day")
        events = valid_df.select(
            *PRODUCT_DAY_KEY, *_SALE_COLUMNS, *_REPORT_COLUMNS, arrival_day
        )
        apply_available_batches(events, self.store, MATCHES_TABLE, self._update)

    def close(self) -> None:
        """Flush the remaining unmatched sales once both feeds have permanently ended."""
        run = self.store.begin()
        run.append(
            MATCHES_TABLE, self._alone(run.read(RECENT_SALES), run.read(RECENT_REPORTS))
        )
        run.clear(RECENT_SALES)
        run.clear(RECENT_REPORTS)
        run.publish()

    def _in_time(self) -> Column:
        window = f"INTERVAL {self.within_days} DAYS"
        return F.expr(f"abs(waste_received_at - sale_received_at) <= {window}")

    def _compared(self, sales: DataFrame, reports: DataFrame) -> DataFrame:
        """Left-join sales to reports on the join key, ignoring arrival time."""
        # Reports take many times more memory than their file sizes suggest, so avoid a broadcast.
        hinted_reports = reports.select(*PRODUCT_DAY_KEY, *_REPORT_COLUMNS).hint(
            "merge"
        )
        return skew_join(sales, hinted_reports, PRODUCT_DAY_KEY)

    def _late_pairs(self, pending_sales: DataFrame, reports: DataFrame) -> DataFrame:
        candidate_reports = BloomFilter.of(pending_sales, PRODUCT_DAY_KEY).keep(reports)
        return self._compared(pending_sales, candidate_reports).filter(self._in_time())

    def _alone(self, sales: DataFrame, reports: DataFrame) -> DataFrame:
        """Return unmatched sales, with nulls in the report columns.

        The window spans days, so if it contains any of a day's reports, it also contains that
        day's earliest or latest one.
        """
        time_bounds = F.array(
            F.min("waste_received_at"), F.max("waste_received_at")
        ).alias("ends")
        report_times = (
            reports.groupBy(*PRODUCT_DAY_KEY, "arrival_day")
            .agg(time_bounds)
            .selectExpr(
                *(f"{key} AS report_{key}" for key in PRODUCT_DAY_KEY),
                "explode(ends) AS waste_received_at",
            )
        )
        keys_match = F.expr(
            " AND ".join(f"{key} = report_{key}" for key in PRODUCT_DAY_KEY)
        )
        unmatched_sales = sales.join(
            report_times.hint("merge"), keys_match & self._in_time(), "left_anti"
        )
        return union_by_name([unmatched_sales, reports.limit(0)])

    def _update(self, run: Run, batch: DataFrame) -> None:
        def append_to_state(table: str, columns: tuple[str, ...]) -> DataFrame:
            feed_df = materialized_batch.filter(F.isnotnull(columns[-1]))
            return run.append(
                table,
                feed_df[[*PRODUCT_DAY_KEY, *columns, "arrival_day"]],
                "arrival_day",
            )

        materialized_batch = materialize(batch)
        pending_sales = [run.read(RECENT_SALES)] if RECENT_SALES in run else []
        new_sales, new_reports = run_concurrently(
            partial(append_to_state, RECENT_SALES, _SALE_COLUMNS),
            partial(append_to_state, RECENT_REPORTS, _REPORT_COLUMNS),
        )
        reports = run.read(RECENT_REPORTS)
        joined, *late_matches = run_concurrently(
            lambda: materialize(self._compared(new_sales, reports)),
            *(partial(self._late_pairs, sales, new_reports) for sales in pending_sales),
        )

        # No future row on a stream has an arrival day earlier than that stream's watermark.
        sale_days = _get_arrival_days(run, RECENT_SALES)
        report_days = _get_arrival_days(run, RECENT_REPORTS)
        previous_max_days = run.read("clocks").first() if "clocks" in run else (0, 0)
        max_days = [
            max([previous_max, *days])
            for previous_max, days in zip(previous_max_days, (sale_days, report_days))
        ]
        sales_watermark, waste_watermark = (day - self.slack_days for day in max_days)
        sales_cutoff = waste_watermark - self.within_days
        expired_sale_days = _periods_before(sales_cutoff, sale_days)
        # Retain a report as long as a pending or future sale could match it.
        expired_report_days = _periods_before(
            min(sales_cutoff, sales_watermark) - self.within_days, report_days
        )

        # A new sale that joined only to in-window reports does not need to be rechecked.
        possibly_unmatched = union_by_name(
            [joined.filter(~self._in_time().eqNullSafe(True)), *pending_sales]
        )
        bloom_filter = BloomFilter.of(
            possibly_unmatched.filter(
                expired_sale_days.condition(possibly_unmatched.schema)
            ),
            PRODUCT_DAY_KEY,
        )
        unmatched_sales = self._alone(
            bloom_filter.keep(run.read(RECENT_SALES, expired_sale_days)),
            bloom_filter.keep(reports),
        )
        output_df = union_by_name(
            [joined.filter(self._in_time()), *late_matches, unmatched_sales]
        )
        max_days_df = run.spark.range(1, numPartitions=1).select(*map(F.lit, max_days))
        run_concurrently(
            partial(
                run.append,
                MATCHES_TABLE,
                output_df.select(*PRODUCT_DAY_KEY, *_SALE_COLUMNS, *_REPORT_COLUMNS),
            ),
            partial(
                run.replace,
                "clocks",
                max_days_df.toDF("last_sale_day", "last_report_day"),
            ),
        )
        run.drop_periods(RECENT_SALES, expired_sale_days)
        run.drop_periods(RECENT_REPORTS, expired_report_days)
