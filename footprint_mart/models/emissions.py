"""CO2 models: emission factors, per-report predictions and four-week warehouse forecasts."""

from __future__ import annotations

import sys
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.numbers import safe_ratio, get_sum_type
from footprint_mart.functions.text import first_matching_label
from footprint_mart.operators.cleaning import (
    WASTE_REPORT_COLUMNS,
    nullify_non_finite_measures,
    get_valid_waste_reports,
    restore_feed_column_names,
)
from footprint_mart.operators.joins import join_on
from footprint_mart.operators.medians import (
    compute_group_medians,
    compute_median_bounds,
)
from footprint_mart.reports.trends import site_co2
from footprint_mart.runtime import materialize, write_measured
from footprint_mart.schemas import WASTE

# Reports whose day of the month is a multiple of this are held out to test the CO2 model.
HOLD_OUT_EVERY = 5
# Minimum number of reports needed to fit a product-level or category-level factor.
MIN_REPORTS = 5

HORIZON_DAYS = 28
# Half-lives, in days, of the exponential decay weights for a warehouse's level and for the weekly
# seasonality shared by all warehouses, which changes more slowly.
LEVEL_HALF_LIFE = 21
PATTERN_HALF_LIFE = 180
# A warehouse that has reported no CO2 for this many days is considered closed.
CLOSED_AFTER_DAYS = 7

_WEIGHT_SCALE = 2**40


def _to_integer_weight(value_col: str, max_col: str) -> Column:
    """Convert a positive double to an integer, scaled so that ``max_col`` has 24 digits.

    Shifting the decimal exponent preserves every digit, so weights that sum to exactly half of the
    total still do after scaling.
    """
    exponent = f"nvl(try_cast(split_part(string({value_col}), 'E', 2) AS INT), 0)"
    shifted = f"{exponent} + 23 - floor(log10({max_col}))"
    scaled = f"CAST(substring_index(string({value_col}), 'E', 1) || 'E' || ({shifted}) AS DECIMAL(38))"
    return F.expr(f"greatest({scaled}, 1)")


def fit_emission_factors(waste: DataFrame, listed_factors: DataFrame) -> DataFrame:
    """Fit each category's CO2 per kilogram of waste and compare it with the listed factor.

    The fit minimises absolute error, which is equivalent to the median of the reports' ratios
    weighted by waste. It is robust to outliers in a minority of reports.
    """
    reports = nullify_non_finite_measures(waste, WASTE).filter(
        "category IS NOT NULL AND waste_kg > 0 AND co2_kg IS NOT NULL"
    )
    max_waste = materialize(
        reports.groupBy("category").agg(F.max("waste_kg").alias("heaviest"))
    )
    weight = _to_integer_weight("waste_kg", "heaviest")
    # Clamp overflowing ratios to the finite double range so that they still sort correctly.
    max_double = F.lit(sys.float_info.max)
    ratios = F.greatest(
        F.least(F.col("co2_kg") / F.col("waste_kg"), max_double), -max_double
    )
    bounds = compute_median_bounds(
        reports.join(max_waste, "category"), ["category"], ratios, weight
    )
    fitted = F.when(F.abs("lower") == max_double, F.col("lower") * 2).otherwise(
        F.col("lower")
    )
    return join_on(
        bounds.withColumn("fitted_factor", fitted), listed_factors, ["category"]
    ).selectExpr(
        "category",
        "row_count",
        "fitted_factor",
        "factor AS listed_factor",
        "try_divide(fitted_factor, factor) AS factor_ratio",
    )


def predict_co2(waste: DataFrame) -> DataFrame:
    """Predict CO2 for reports where it is missing or held out, with a median-imputed baseline.

    The prediction is the report's waste times its product's median CO2 per kilogram. If there are
    too few reports, it falls back to the category median and then the overall median.
    """
    is_held_out = F.dayofmonth("full_date") % HOLD_OUT_EVERY == 0
    role = first_matching_label(
        {"missing": F.isnull("co2_kg"), "test": is_held_out}, "train"
    )
    valid_reports = restore_feed_column_names(get_valid_waste_reports(waste), WASTE)
    reports = materialize(
        valid_reports.select(*WASTE_REPORT_COLUMNS, role.alias("role"))
    )
    reports = reports.withColumn("everything", F.lit(""))

    # Map each median's name to its grouping key and value expression.
    factor = "try_divide(co2_kg, waste_kg)"
    specs = {
        "product_factor": ("prod_name", factor),
        "category_factor": ("category", factor),
        "overall_factor": ("everything", factor),
        "category_co2": ("category", "co2_kg"),
        "overall_co2": ("everything", "co2_kg"),
    }
    stack_args = ", ".join(
        f"'{name}', {key}, {value}" for name, (key, value) in specs.items()
    )
    samples = reports.filter("role = 'train'").selectExpr(
        f"stack({len(specs)}, {stack_args}) AS (statistic, member, value)"
    )
    min_rows = F.when(
        F.col("statistic").isin("product_factor", "category_factor"), MIN_REPORTS
    )
    medians = compute_group_medians(
        samples, ["statistic", "member"], "value", min_rows=min_rows.otherwise(1)
    )

    targets = reports.filter("role != 'train'")
    for name, (key, _) in specs.items():
        lookup = medians.filter(F.col("statistic") == name)
        if key == "everything":
            targets = targets.withColumn(name, lookup.select("median").scalar())
        else:
            targets = join_on(
                targets,
                lookup.selectExpr(f"member AS {key}", f"median AS {name}"),
                [key],
            )
    best_factor = F.coalesce("product_factor", "category_factor", "overall_factor")
    prediction = F.greatest(F.col("waste_kg") * best_factor, F.lit(0.0))
    return targets.select(
        *WASTE_REPORT_COLUMNS,
        "role",
        F.coalesce("category_co2", "overall_co2").alias("baseline_co2_kg"),
        F.least(prediction, F.lit(sys.float_info.max)).alias("predicted_co2_kg"),
    )


def _recency_weight(half_life: int) -> Column:
    """Return an exponential decay weight as an integer, which sums exactly and is never 0."""
    return F.floor(_WEIGHT_SCALE * F.pow(F.lit(0.5), F.col("age") / half_life)) + 1


def _fit_weekday_effects(history: DataFrame) -> list[float]:
    """Return each weekday's log-scale offset from a warehouse's four-week mean, Monday first."""
    period_window = Window.partitionBy("location_id", F.expr(f"age DIV {HORIZON_DAYS}"))
    residual = F.col("log_kg") - F.avg("log_kg").over(period_window)
    days = history.filter("log_kg IS NOT NULL").withColumn("above", residual)
    weight = _recency_weight(PATTERN_HALF_LIFE).cast("double")
    weighted_mean = F.round(F.sum(F.col("above") * weight) / F.sum(weight), 6)
    effects = dict(days.groupBy("weekday").agg(weighted_mean).collect())
    return [effects.get(day, 0.0) for day in range(7)]


def _aggregate_daily_co2(facts: DataFrame, dates: DataFrame) -> tuple[DataFrame, date]:
    """Return materialized daily CO2 per warehouse and the latest fact date (today if empty)."""
    daily, last_day = write_measured(site_co2(facts, dates), "string(max(full_date))")
    return daily, date.fromisoformat(last_day) if last_day else date.today()


def _forecast_after(daily: DataFrame, cutoff: date) -> DataFrame:
    """Compute ``baseline_kg`` and ``forecast_kg`` for days after ``cutoff`` from data up to it."""
    # Each warehouse has one row per day, so window partitions are bounded by the date range.
    history = daily.withColumns(
        {
            "age": F.datediff(F.lit(cutoff), "full_date"),
            "weekday": F.weekday("full_date"),
            "log_kg": F.log(F.col("co2_kg").cast("double")),
        }
    ).filter("age >= 0")
    effect = F.lit(_fit_weekday_effects(history))[F.weekday("full_date")]
    weight = F.when(F.isnotnull("log_kg"), _recency_weight(LEVEL_HALF_LIFE)).otherwise(
        0
    )
    by_site = Window.partitionBy("location_id")
    reaches_median = 2 * F.sum("weight").over(by_site.orderBy("level")) >= F.sum(
        "weight"
    ).over(by_site)
    levels = history.withColumns({"weight": weight, "level": F.col("log_kg") - effect})
    recent_kg = F.sum(F.when(F.col("age") < HORIZON_DAYS, F.col("co2_kg")))
    days_since_active = F.expr("min(age) FILTER (WHERE log_kg IS NOT NULL)")
    weekday_weights = [
        F.expr(f"sum(if(weekday = {day}, weight, 0))") for day in range(7)
    ]
    sites = (
        levels.withColumn("past_half", reaches_median)
        .groupBy("location_id")
        .agg(
            safe_ratio(recent_kg, F.lit(HORIZON_DAYS)).alias("baseline_kg"),
            F.expr("min(level) FILTER (WHERE past_half) AS level"),
            F.array(*weekday_weights).alias("open_days"),
            days_since_active.alias("quiet_days"),
        )
    )

    horizon = F.sequence(
        F.lit(cutoff + timedelta(1)), F.lit(cutoff + timedelta(HORIZON_DAYS))
    )
    days = sites.filter("baseline_kg IS NOT NULL").withColumn(
        "full_date", F.explode(horizon)
    )
    # Exclude trailing days with no data for any warehouse, as they are not evidence of a closure.
    inactive_days = F.col("quiet_days") - history.agg(days_since_active).scalar()
    is_operating_day = F.expr(
        f"2 * open_days[weekday(full_date)] + {_WEIGHT_SCALE} >= array_max(open_days)"
    )
    is_open = (inactive_days < CLOSED_AFTER_DAYS) & is_operating_day
    forecast = F.when(is_open, F.exp(F.col("level") + effect)).otherwise(0.0)
    return days.select(
        "location_id", "full_date", "baseline_kg", forecast.alias("forecast_kg")
    )


def forecast_co2(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Forecast each active warehouse's daily CO2 for the four weeks after the latest fact date.

    The forecast is the warehouse's median level times the weekly seasonality of all warehouses,
    both fitted on the full history with recency weighting. It is 0 on weekdays when the warehouse
    is usually closed, and for warehouses that have stopped reporting. ``baseline_kg`` is the
    unweighted daily mean of the last four weeks.
    """
    return _forecast_after(*_aggregate_daily_co2(facts, dates))


def backtest_co2_forecast(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Backtest ``forecast_co2`` on the last four weeks of data, returning forecasts and actuals."""
    daily, last_day = _aggregate_daily_co2(facts, dates)
    cutoff = last_day - timedelta(HORIZON_DAYS)
    actuals = daily.filter(F.col("full_date") > cutoff)
    return join_on(
        _forecast_after(daily, cutoff), actuals, ["location_id", "full_date"]
    ).select(
        "location_id",
        "full_date",
        F.zeroifnull("co2_kg").cast(get_sum_type("co2_kg")).alias("actual_kg"),
        "baseline_kg",
        "forecast_kg",
    )
