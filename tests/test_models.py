"""Tests for models against brute-force results and held-out data, including data leakage checks."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footprint_mart.models import emissions, notes, products, sites
from footprint_mart.quality.names import suggest_sites
from footprint_mart.schemas import (
    DIM_DATE,
    DIM_PRODUCT,
    ENERGY,
    FACT_DAILY,
    WASTE,
    Feeds,
)
from footprint_mart.sources.tables import DataFolder
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def medium(spark, data_root) -> DataFolder:
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def large(spark, data_root) -> DataFolder:
    return DataFolder(spark, str(data_root / "sf0.1"))


def test_waste_effects_match_row_level_pandas_fit(odd):
    facts_pdf = odd.table(FACT_DAILY).toPandas()
    facts_pdf = facts_pdf.dropna(subset=["location_id", "product_id", "waste_kg"])
    facts_pdf = facts_pdf[(facts_pdf.units_sold > 0) & (facts_pdf.waste_kg > 0)]
    y = np.log(facts_pdf.waste_kg.astype(float) / facts_pdf.units_sold)
    y -= y.mean()
    site_effect = 0.0
    for _ in range(10):
        product_effect = (
            (y - site_effect).groupby(facts_pdf.product_id).transform("mean")
        )
        site_effect = (
            (y - product_effect).groupby(facts_pdf.location_id).transform("mean")
        )
    expected = [
        (dimension, int(member_id), len(effects), float(np.exp(effects.iloc[0])))
        for dimension, groups in (
            ("warehouse", site_effect.groupby(facts_pdf.location_id)),
            ("product", product_effect.groupby(facts_pdf.product_id)),
        )
        for member_id, effects in groups
    ]
    assert_same_rows(
        collect_sorted_rows(sites.fit_waste_effects(odd.table(FACT_DAILY))), expected
    )


def test_co2_prediction_halves_median_baseline_error_without_leakage(medium):
    waste_df = medium.feed(WASTE)
    predictions_pdf = emissions.predict_co2(waste_df).toPandas()
    assert (
        np.isfinite(predictions_pdf.predicted_co2_kg).all()
        and (predictions_pdf.predicted_co2_kg >= 0).all()
    )
    test_pdf = predictions_pdf[predictions_pdf.role == "test"]
    errors = (
        test_pdf[["predicted_co2_kg", "baseline_co2_kg"]]
        .sub(test_pdf.co2_kg, axis=0)
        .abs()
        .median()
    )
    assert errors.predicted_co2_kg <= errors.baseline_co2_kg / 2

    perturbed_co2 = F.expr(
        "if(try_cast(right(trans_date, 2) AS INT) % 5 = 0, co2_kg * 9, co2_kg)"
    )
    refit_pdf = emissions.predict_co2(
        waste_df.withColumn("co2_kg", perturbed_co2)
    ).toPandas()
    assert sorted(refit_pdf.predicted_co2_kg) == sorted(
        predictions_pdf.predicted_co2_kg
    )


def test_co2_prediction_uses_product_emission_factor_and_ignores_outliers(spark):
    train_rows = [
        ("20240101", "N", "Kettle", "Kitchen", kg, kg * 2)
        for kg in (1.0, 2.0, 3.0, 4.0)
    ]
    train_rows += [
        ("20240102", "N", "Kettle", None, 1.0, 9e5),
        ("20240102", "N", None, "", 0.0, 1.0),
    ]
    train_rows += [("20240103", "N", "Lamp", "Lighting", 1.0, 7.0)] * 7
    scoring_rows = [
        ("20240105", "wrong category", "Kettle", "Lighting", 10.0, 1.0),
        ("20240101", "new product", "Torch", "Lighting", 10.0, math.nan),
        ("20240101", "no names", None, None, 1.0, None),
        ("20240101", "no waste", "Lamp", "Lighting", 0.0, None),
        ("20240101", "negative", "Lamp", "Lighting", -1.0, None),
    ]
    predictions_df = emissions.predict_co2(
        make_df(spark, WASTE.schema, train_rows + scoring_rows)
    )
    assert dict(collect_sorted_rows(predictions_df, "wh_name", "predicted_co2_kg")) == {
        "wrong category": 20,
        "new product": 70,
        "no names": 7,
        "no waste": 0,
    }


def test_forecast_captures_weekly_seasonality_and_site_closures(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(70)]

    def simulate_co2_kg(site: int, day: date) -> int:
        is_closed = (site == 2 and day.weekday() == 6) or (
            site == 3 and day >= days[56]
        )
        return 0 if is_closed else site * (30 if day.weekday() == 5 else 10)

    rows = [
        (n, site, simulate_co2_kg(site, day))
        for n, day in enumerate(days)
        for site in (1, 2, 3)
    ]
    rows = [row for row in rows if row[2]] + [
        (60, None, 5),
        (None, 1, 5),
        (60, 4, None),
    ]
    facts_df = make_df(spark, "date_id bigint, location_id bigint, co2_kg bigint", rows)
    dates_df = make_df(spark, "date_id bigint, full_date date", enumerate(days))
    forecast_rows = emissions.forecast_co2(facts_df, dates_df).collect()
    assert len(forecast_rows) == 4 * 28
    for site, day, _, forecast_kg in forecast_rows:
        assert day > days[-1]
        assert forecast_kg == pytest.approx(
            0 if site == 4 else simulate_co2_kg(site, day), rel=0.02
        )


def test_forecast_uses_weekly_seasonality_from_older_history(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(210)]
    older_rows = [
        (n, 1, 30 if day.weekday() == 5 else 10) for n, day in enumerate(days[:98])
    ]
    rows = older_rows + [(n, 2, 10) for n in range(196, 210)]
    facts_df = make_df(spark, "date_id bigint, location_id bigint, co2_kg bigint", rows)
    dates_df = make_df(spark, "date_id bigint, full_date date", enumerate(days))
    forecast_rows = emissions.forecast_co2(facts_df, dates_df).collect()
    forecast_by_weekday = {
        row.full_date.weekday(): row.forecast_kg for row in forecast_rows
    }
    assert forecast_by_weekday[5] > 1.5 * forecast_by_weekday[0]


def test_forecast_beats_flat_baseline_without_leakage(medium):
    facts_df = medium.table(FACT_DAILY)
    dates_df = medium.table(DIM_DATE)
    backtest_df = emissions.backtest_co2_forecast(facts_df, dates_df)
    backtest_pdf = backtest_df.toPandas()
    assert (
        np.isfinite(backtest_pdf.forecast_kg).all()
        and (backtest_pdf.forecast_kg >= 0).all()
    )
    errors = (
        backtest_pdf[["forecast_kg", "baseline_kg"]]
        .sub(backtest_pdf.actual_kg.astype(float), axis=0)
        .abs()
    )
    assert errors.forecast_kg.sum() < errors.baseline_kg.sum()

    test_date_ids = [
        row.date_id
        for row in dates_df.collect()
        if row.full_date >= backtest_pdf.full_date.min()
    ]
    masked_df = facts_df.withColumn(
        "co2_kg", F.when(~facts_df.date_id.isin(test_date_ids), facts_df.co2_kg)
    )
    compare_cols = ("location_id", "full_date", "forecast_kg")
    masked_backtest_df = emissions.backtest_co2_forecast(masked_df, dates_df)
    assert collect_sorted_rows(
        masked_backtest_df, *compare_cols
    ) == collect_sorted_rows(backtest_df, *compare_cols)
    forecast_df = emissions.forecast_co2(
        facts_df.where(~facts_df.date_id.isin(test_date_ids)), dates_df
    )
    assert collect_sorted_rows(forecast_df, *compare_cols) == collect_sorted_rows(
        backtest_df, *compare_cols
    )


@pytest.mark.parametrize("scale", ["medium", "large"])
def test_warehouse_clusters_are_compact_and_non_empty(request, scale):
    clusters_pdf = sites.cluster_warehouses(
        request.getfixturevalue(scale).table(FACT_DAILY)
    ).toPandas()
    log_features = np.log(
        clusters_pdf[["units_per_fact", "waste_per_unit", "kwh_per_unit"]]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(sq_distances.argmin(axis=1) == clusters_pdf.segment) >= 0.95
    assert (
        sq_distances[np.arange(len(clusters_pdf)), clusters_pdf.segment].sum()
        <= 0.55 * scaled_features.size
    )


def test_clustering_recovers_synthetic_groups_with_constant_feature(spark):
    profiles = [(10, 1), (10, 50), (1_000, 1), (1_000, 50)]
    rows = [
        (n, units + n, (units + n) * kg, units + n)
        for n, (units, kg) in enumerate(profiles * 3)
    ]
    rows += [(None, 1, 1, 1), (90, 0, 1, 1), (91, 5, None, 1)]
    facts_df = make_df(
        spark, "location_id int, units_sold int, waste_kg int, energy_kwh int", rows
    )
    segments = [
        row[-1] for row in collect_sorted_rows(sites.cluster_warehouses(facts_df))
    ]
    assert sorted(segments[:4]) == [0, 1, 2, 3] and segments == segments[:4] * 3


def test_category_prediction_uses_discriminative_token_or_falls_back_to_majority_class(
    spark,
):
    train_rows = [
        (1, "Red Kettle", "Kitchen"),
        (2, "Big Kettle", "Kitchen"),
        (3, "Mug", "Kitchen"),
    ]
    train_rows += [(4, "Red Maß-Lamp", "Lighting"), (6, "Big Maß-Lamp", "Lighting")]
    scoring_rows = [
        (5, "RED MASS-LAMP", "Secret"),
        (7, "big red kettle", None),
        (8, "", "NaN"),
    ]
    schema = "product_id int, product_name string, category string"
    products_df = make_df(spark, schema, train_rows + scoring_rows)
    assert collect_sorted_rows(
        products.predict_categories(products_df), "product_id", "predicted_category"
    ) == [
        (5, "Lighting"),
        (7, "Kitchen"),
        (8, "Kitchen"),
    ]


def test_category_prediction_uses_only_product_names(large):
    products_df = large.table(DIM_PRODUCT)
    predictions_df = products.predict_categories(products_df)
    test_pdf = predictions_df.where("role = 'test'").toPandas()
    assert (test_pdf.category == test_pdf.predicted_category).mean() >= 0.75

    perturbed_df = products_df.withColumns(
        {
            "product_name": F.expr(
                "if(product_id % 2 = 0, upper(product_name), product_name)"
            ),
            "category": F.expr("if(product_id % 5 = 0, 'Secret', category)"),
        }
    )
    compare_cols = ("product_id", "predicted_category")
    assert collect_sorted_rows(
        products.predict_categories(perturbed_df), *compare_cols
    ) == collect_sorted_rows(predictions_df, *compare_cols)


def test_recovers_synthetic_note_themes_and_flags_only_high_energy_theme(spark):
    # Synthetic notes. "night" occurs in two themes, and the closing remark in all three.
    themes = {
        "cooling": (
            ["Chiller", "Freezer", "Compressor"],
            ["ran all night", "iced up", "tripped"],
        ),
        "staff": (
            ["Night crew", "Packers", "Pickers"],
            ["left early", "worked overtime"],
        ),
        "meter": (
            ["Meter", "Logger", "Display"],
            ["was reset", "was swapped", "read by hand"],
        ),
    }
    rng = random.Random(7)
    rows = []
    for site, baseline_kwh in (("Small", 100.0), ("Large", 5_000.0)):
        rows += [(site, baseline_kwh * rng.uniform(0.9, 1.1), None) for _ in range(300)]
        rows += [(site, baseline_kwh, text) for text in ("", " . ", "42")]
        rows.append((site, None, "Chiller tripped"))
        for theme, (subjects, events) in themes.items():
            for parts in itertools.product(subjects, events, [".", ", ticket raised."]):
                kwh = baseline_kwh * (3 if theme == "cooling" else 1)
                rows.append((site, kwh, "{} {}{}".format(*parts)))
    readings = [("1/1/2024", site, None, kwh, None, note) for site, kwh, note in rows]
    energy_df = make_df(spark, ENERGY.schema, readings)

    themes_pdf = notes.extract_note_themes(energy_df).toPandas()
    (high_energy_row,) = themes_pdf[themes_pdf.goes_with_high_energy].itertuples()
    assert {"chiller", "freezer", "compressor"} <= set(high_energy_row.theme.split())
    assert (high_energy_row.readings, high_energy_row.high_readings) == (36, 36)
    assert (
        themes_pdf.theme.str.contains("meter").any()
        and themes_pdf.theme.str.contains("overtime").any()
    )
    assert list(themes_pdf[themes_pdf.is_closing_remark].typical_phrase) == [
        "ticket raised"
    ]


def test_label_propagation_converges_on_long_chain(spark):
    edges = [
        (f"phrase {n}", f"word {n + offset}") for n in range(7) for offset in (0, 1)
    ]
    labels_df = notes._propagate_labels(
        make_df(spark, "phrase_id string, term string", edges)
    )
    assert collect_sorted_rows(labels_df, "label") == [("word 0",)] * 7


def test_feed_note_themes_flag_refrigeration_as_high_energy(large):
    themes_pdf = notes.extract_note_themes(large.feed(ENERGY)).toPandas()
    assert 3 <= len(themes_pdf) <= 30
    assert "chiller" in " ".join(themes_pdf[themes_pdf.goes_with_high_energy].theme)
    assert "meter" not in " ".join(themes_pdf[themes_pdf.goes_with_high_energy].theme)
    theme_terms = " ".join(themes_pdf[~themes_pdf.is_closing_remark].theme).split()
    assert "chiller" in theme_terms and not {
        "action",
        "signed",
        "recheck",
        "ticket",
    } & set(theme_terms)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_site_suggestions_match_brute_force_edit_distance(spark):
    rng = random.Random(8)
    names = sorted(
        {"".join(rng.choices("abB😀", k=rng.randrange(7))) for _ in range(700)}
    )
    known_sites = rng.sample(names, 90)
    expected = []
    for name in set(names) - set(known_sites):
        distances = pd.Series(
            {site: _edit_distance(name.lower(), site.lower()) for site in known_sites}
        )
        nearest = distances[distances == distances.min()]
        match = (
            (min(nearest.index), nearest.min(), len(nearest))
            if nearest.min() <= 1
            else (None, None, 0)
        )
        expected.append((name, 3, *match))

    names_df = make_df(spark, "name string", zip(names))
    feeds = Feeds(
        names_df.toDF("warehouse_name"),
        names_df.toDF("location"),
        names_df.toDF("wh_name"),
    )
    suggestions_df = suggest_sites(
        feeds, make_df(spark, "warehouse_name string", zip(known_sites))
    )
    assert_same_rows(collect_sorted_rows(suggestions_df), expected)
