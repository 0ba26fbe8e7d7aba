"""Time-series reports for emissions and waste.

All windows run over daily or monthly aggregates, so their size is bounded by the date range rather
than by the number of facts per warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footprint_mart.functions.dates import period_start
from footprint_mart.functions.numbers import safe_ratio, total_or_zero, get_sum_type
from footprint_mart.operators.facts import with_full_date
from footprint_mart.operators.star import StarSchema


def site_co2(
    facts: DataFrame, dates: DataFrame, period: Column | str = "full_date"
) -> DataFrame:
    """Sum each warehouse's CO2 by day, or by another period derived from ``full_date``."""
    dated_facts = with_full_date(
        facts.filter("location_id IS NOT NULL"), dates, "inner"
    )
    return dated_facts.groupBy("location_id", period).agg(total_or_zero("co2_kg"))


def _co2_over(window: WindowSpec) -> Column:
    return F.sum("co2_kg").over(window).cast(get_sum_type("co2_kg"))


def co2_period_change(star: StarSchema) -> DataFrame:
    """Return each warehouse's monthly CO2 with its month-over-month and year-over-year change."""
    month_window = Window.partitionBy("location_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    monthly_totals = site_co2(
        star.facts, star.dates, period_start("month")
    ).withColumns(
        {
            "prior_month_kg": _co2_over(month_window.rangeBetween(-1, -1)),
            "prior_year_kg": _co2_over(month_window.rangeBetween(-12, -12)),
        }
    )
    return monthly_totals.withColumns(
        {
            f"{period}_change": safe_ratio(
                F.col("co2_kg") - F.col(f"prior_{period}_kg"), f"prior_{period}_kg"
            )
            for period in ("month", "year")
        }
    )


def co2_change_causes(star: StarSchema) -> DataFrame:
    """Decompose each region's month-over-month CO2 change into three effects.

    ``volume_kg`` comes from changes in units sold of the same products, ``intensity_kg`` from their
    CO2 per unit, and ``assortment_kg`` from products that sold in only one of the two months.
    Volume and intensity are weighted by the mean of both months, so the effects sum to the change.
    """
    product_keys = ["region", "product_id"]
    monthly_totals = star.totals([period_start("month")], ["units_sold", "co2_kg"])
    # Emit each month's totals twice: as "now" for that month and as "before" for the next.
    stacked = monthly_totals.selectExpr(
        *product_keys,
        "units_sold",
        "co2_kg",
        "stack(2, month_start, 'now', add_months(month_start, 1), 'before') AS (month_start, side)",
    )
    month_pairs = stacked.groupBy(*product_keys, "month_start").agg(
        *(
            F.expr(
                f"sum(zeroifnull({measure})) FILTER (WHERE side = '{side}') AS {name}_{side}"
            )
            for side in ("before", "now")
            for name, measure in (("units", "units_sold"), ("kg", "co2_kg"))
        )
    )
    change = F.zeroifnull("kg_now") - F.zeroifnull("kg_before")
    sold_in_both_months = F.expr("units_before > 0 AND units_now > 0")
    mean_intensity = (
        safe_ratio("kg_before", "units_before") + safe_ratio("kg_now", "units_now")
    ) / 2
    volume_effect = F.expr("units_now - units_before") * mean_intensity
    effects = {
        "volume_kg": F.when(sold_in_both_months, volume_effect).otherwise(0.0),
        "intensity_kg": F.when(sold_in_both_months, change - volume_effect).otherwise(
            0.0
        ),
        "assortment_kg": F.when(sold_in_both_months, 0.0).otherwise(change),
    }
    return (
        month_pairs.groupBy("region", "month_start")
        .agg(
            F.expr("sum(kg_now) - sum(kg_before)")
            .cast(get_sum_type("co2_kg"))
            .alias("change_kg"),
            *(F.sum(effect).alias(name) for name, effect in effects.items()),
        )
        .filter("change_kg IS NOT NULL")
    )


def rolling_site_emissions(star: StarSchema) -> DataFrame:
    """Return each warehouse's daily CO2 with rolling 7-day, 28-day and year-to-date totals."""
    day = F.col("day_number")
    day_window = Window.partitionBy("location_id").orderBy(day)
    ytd_window = Window.partitionBy("location_id", F.year("full_date")).orderBy(day)
    return (
        site_co2(star.facts, star.dates)
        .withColumn("day_number", F.unix_date("full_date"))
        .withColumns(
            {
                "co2_7d_kg": _co2_over(day_window.rangeBetween(-6, 0)),
                "co2_28d_kg": _co2_over(day_window.rangeBetween(-27, 0)),
                "co2_ytd_kg": _co2_over(ytd_window),
            }
        )
        .drop("day_number")
    )


def co2_trend_slope(star: StarSchema) -> DataFrame:
    """Compute the least-squares slope of daily CO2 for each region and category.

    The sums use exact decimal arithmetic, so rounding error never causes a flat series to be
    flagged as declining.
    """
    daily_totals = (
        star.joined()
        .groupBy(
            "region",
            "category",
            F.unix_date("full_date").cast("decimal(7,0)").alias("x"),
        )
        .agg(total_or_zero("co2_kg"))
    )
    moments = daily_totals.groupBy("region", "category").agg(
        F.expr("count(*) AS days"),
        F.expr("sum(co2_kg) AS co2_kg"),
        F.expr("count(*) * sum(x * co2_kg) - sum(x) * sum(co2_kg) AS rise"),
        F.expr("count(*) * sum(x * x) - sum(x) * sum(x) AS spread"),
    )
    slope = safe_ratio("rise", "spread")
    return moments.select(
        "region",
        "category",
        "days",
        safe_ratio("co2_kg", "days").alias("mean_daily_kg"),
        slope.alias("slope_kg_per_day"),
        (slope < 0).alias("declining"),
    )


def weekday_waste_profile(star: StarSchema) -> DataFrame:
    """Sum units and waste by category and weekday; ``waste_index`` 1 is the category daily mean."""
    weekday_totals = (
        star.totals(
            ["full_date", "day_of_week"], ["units_sold", "waste_kg"], ["product_id"]
        )
        .groupBy("category", "day_of_week")
        .agg(
            F.count_distinct("full_date").alias("days"),
            total_or_zero("units_sold"),
            total_or_zero("waste_kg"),
        )
    )
    window = Window.partitionBy("category")
    mean_daily_waste = safe_ratio(
        F.sum("waste_kg").over(window), F.sum("days").over(window)
    )
    return weekday_totals.withColumns(
        {
            "waste_per_unit": F.when(
                F.col("units_sold") > 0, safe_ratio("waste_kg", "units_sold")
            ),
            "waste_index": F.try_divide(
                safe_ratio("waste_kg", "days"), mean_daily_waste
            ),
        }
    )
