"""Tests for reports and quality checks on synthetic tables small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from footprint_mart.catalog import all_queries
from tests.building import write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows

LOCATIONS = [
    (1, "North", None, None, "West"),
    (2, "Pier", None, None, "West"),
    (3, "Dock", None, None, "West"),
    (4, "Hill", None, None, None),
]
PRODUCTS = [(1, "Kettle", "Kitchen", None), (2, "Lamp", None, None)]
PRODUCTS += [(key, f"Product {key}", "Kitchen", None) for key in (3, 4, 5)]
EARLY = datetime(2024, 2, 1)
LATE = datetime(2024, 2, 2)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)


def january_date(day: int) -> date:
    return date(2024, 1, day)


def make_fact(
    day, location=1, product=1, units=None, revenue=None, co2=None, kwh=None, waste=None
):
    amounts = (
        None if value is None else Decimal(value)
        for value in (revenue, co2, kwh, waste)
    )
    return (day, location, product, units, *amounts)


def make_sale(
    day: int, warehouse="North", product="Kettle", warehouse_id=1, product_id=1
):
    return (
        f"2024-01-{day:02}",
        warehouse_id,
        warehouse,
        product_id,
        product,
        1,
        1.0,
        EARLY,
    )


def make_energy_reading(day: int, kwh=1.0, warehouse="North", received=EARLY):
    return (f"{day}/1/2024", warehouse, None, kwh, None, None, received)


def report(
    day: int, kg=1.0, co2=None, category="Kitchen", warehouse="North", product="Kettle"
):
    return (f"202401{day:02}", warehouse, product, category, kg, co2, EARLY)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on the given tables. Date keys are in reverse chronological order."""

    def run_query(name: str, facts=(), **tables) -> list[tuple]:
        date_keys = {row[0]: -row[0].toordinal() for row in facts}
        data_dir = write_tables(
            tmp_path / "data",
            fact_daily=[
                (n, date_keys[day], *rest, EARLY)
                for n, (day, *rest) in enumerate(facts)
            ],
            dim_date=[
                (key, day, None, None, None, None) for day, key in date_keys.items()
            ],
            dim_location=LOCATIONS,
            dim_product=PRODUCTS,
            **tables,
        )
        return collect_sorted_rows(all_queries()[name](spark, data_dir))

    return run_query


def test_rollup_has_twelve_grouping_sets_with_equal_totals(answer):
    facts = [
        make_fact(january_date(5), co2=1),
        make_fact(FEBRUARY, 2, co2=2),
        make_fact(APRIL, 4, co2=4),
    ]
    rows = answer("kpi_rollup", [*facts, make_fact(APRIL, 4, product=99, co2=1_000)])
    grouping_sets = {}
    for (
        location_level,
        time_level,
        region,
        name,
        start,
        count,
        _,
        revenue,
        co2,
        *_,
    ) in rows:
        assert revenue is None
        grouping_sets.setdefault((location_level, time_level), []).append(
            (region, name, start, count, co2)
        )
    assert [sum(row[-1] for row in group) for group in grouping_sets.values()] == [
        7
    ] * 12
    assert grouping_sets["all", "all"] == [(None, None, None, 3, 7)]
    assert grouping_sets["region", "quarter"] == [
        (None, None, APRIL, 1, 4),
        ("West", None, JANUARY, 2, 3),
    ]
    assert grouping_sets["warehouse", "month"][1] == ("West", "North", JANUARY, 1, 1)


def test_tied_intensities_share_a_rank_and_skip_the_next(answer):
    facts = [
        *[make_fact(january_date(1), 1, units=2, revenue=15, co2=5, kwh=3)] * 2,
        make_fact(date(2024, 3, 31), 2, units=-1, revenue=3, co2=1, kwh=9),
        make_fact(january_date(1), 3, units=1, revenue=10),
        make_fact(january_date(1), 4, revenue=8, co2=1),
        make_fact(APRIL, 1, revenue=0, co2=50),
    ]
    assert_same_rows(
        answer("carbon_intensity_ranking", facts),
        [
            (1, JANUARY, "West", 30, 10, 1 / 3, 1.5, 0.0, 1),
            (2, JANUARY, "West", 3, 1, 1 / 3, None, None, 1),
            (3, JANUARY, "West", 10, 0, 0.0, 0.0, 0.0, 3),
            (4, JANUARY, None, 8, 1, 0.125, None, None, 1),
        ],
    )


def test_pareto_band_uses_cumulative_share_of_preceding_products(answer):
    facts = [
        make_fact(JANUARY, product=key, co2=kg)
        for key, kg in enumerate([15, 40, 40, 5, -9], 1)
    ]
    assert_same_rows(
        answer("emission_pareto", facts),
        [
            (2, "Lamp", 40, 1, 0.4, "A"),
            (3, "Product 3", 40, 2, 0.8, "A"),
            (1, "Kettle", 15, 3, 0.95, "B"),
            (4, "Product 4", 5, 4, 1.0, "C"),
        ],
    )


def test_period_change_is_null_when_comparison_month_is_missing(answer):
    facts = [
        make_fact(date(2023, 2, 28), co2=8),
        make_fact(JANUARY),
        make_fact(FEBRUARY, co2=10),
    ]
    facts += [
        make_fact(APRIL, co2=4),
        make_fact(date(2024, 5, 9), co2=1),
        make_fact(APRIL, None, co2=7),
    ]
    assert answer("co2_period_change", facts) == [
        (1, date(2023, 2, 1), 8, None, None, None, None),
        (1, JANUARY, 0, None, None, None, None),
        (1, FEBRUARY, 10, 0, 8, None, 0.25),
        (1, APRIL, 4, None, None, None, None),
        (1, date(2024, 5, 1), 1, 4, None, -0.75, None),
    ]


def test_volume_intensity_and_assortment_effects_sum_to_total_change(answer):
    # Volume: 10 more kettles at a mean 1.5 kg. Intensity: 1 kg more on a mean 15 units. The lamp is dropped.
    facts = [
        make_fact(JANUARY, units=10, co2=10),
        make_fact(FEBRUARY, 2, units=20, co2=40),
    ]
    facts += [
        make_fact(JANUARY, product=2, units=1, co2=7),
        make_fact(FEBRUARY, product=3, units=1, co2=2),
    ]
    assert answer("co2_change_causes", facts) == [
        ("West", FEBRUARY, 25, 15.0, 15.0, -5.0)
    ]


def test_trend_slope_is_per_calendar_day_and_requires_two_days(answer):
    declining_facts = [
        make_fact(january_date(day), co2=kg)
        for day, kg in [(1, 15), (1, 5), (2, 18), (11, None)]
    ]
    flat_facts = [
        make_fact(january_date(day), product=2, co2="0.1") for day in (1, 4, 9)
    ]
    assert_same_rows(
        answer(
            "co2_trend_slope",
            [*declining_facts, *flat_facts, make_fact(JANUARY, 4, co2=3)],
        ),
        [
            ("West", "Kitchen", 3, 38 / 3, -2.0, True),
            ("West", "Electronics", 3, 0.1, 0.0, False),
            (None, "Kitchen", 1, 3.0, None, None),
        ],
    )


def test_rolling_totals_use_calendar_days_and_ytd_resets_each_year(answer):
    days = [
        date(2023, 12, 31),
        january_date(6),
        january_date(7),
        january_date(27),
        january_date(28),
    ]
    assert answer(
        "rolling_site_emissions", [make_fact(d, co2=2**n) for n, d in enumerate(days)]
    ) == [
        (1, days[0], 1, 1, 1, 1),
        (1, days[1], 2, 3, 3, 2),
        (1, days[2], 4, 6, 7, 6),
        (1, days[3], 8, 8, 15, 14),
        (1, days[4], 16, 24, 30, 30),
    ]


def test_missing_readings_are_linearly_interpolated(answer):
    corrected = [
        make_energy_reading(1, 99.0),
        make_energy_reading(1, 10.0, received=LATE),
        make_energy_reading(1, 9.0, received=LATE),
    ]
    readings = [
        *corrected,
        make_energy_reading(2, -1.0),
        make_energy_reading(4, 40.0),
        make_energy_reading(6, math.nan),
    ]
    assert_same_rows(
        answer("energy_gap_fill", energy_feed=readings),
        [
            ("North", january_date(day), 10.0 * day, day in (2, 3))
            for day in (1, 2, 3, 4)
        ],
    )


def test_coverage_gaps_are_maximal_date_ranges_between_first_and_last_sale(answer):
    assert answer(
        "coverage_gaps",
        sales_feed=[
            make_sale(2),
            make_sale(2),
            make_sale(3),
            make_sale(6),
            make_sale(20, product=None),
        ],
        waste_feed=[report(1), report(4, kg=-1.0), report(9)],
        energy_feed=[
            make_energy_reading(2),
            make_energy_reading(6, None),
            make_energy_reading(4, warehouse="north"),
        ],
    ) == [
        ("energy", "North", None, january_date(3), january_date(5), 3),
        ("sales", "North", "Kettle", january_date(4), january_date(5), 2),
        ("waste", "North", "Kettle", january_date(2), january_date(3), 2),
        ("waste", "North", "Kettle", january_date(5), january_date(6), 2),
    ]


def test_expected_co2_range_bounds_are_inclusive(answer):
    values = [
        (5.0, 7.9999),
        (5.0, 8.0),
        (5.0, 12.0),
        (5.0, 12.0001),
        (0.0, 0.0),
        (5.0, math.nan),
    ]
    reports = [report(day, *pair) for day, pair in enumerate(values, 1)]
    reports += [report(7, category="kitchen"), report(8, kg=-1.0), report(32)]
    rows = answer(
        "emission_factor_check", waste_feed=reports, emission_factors=[("Kitchen", 2.0)]
    )
    assert [row[-2:] for row in rows] == [
        *[(10, "low"), (10, "ok"), (10, "ok"), (10, "high")],
        *[(0, "ok"), (10, "not_reported"), (None, "no_factor")],
    ]


# Day 1 has two sales and two reports. Days 2 and 3 have null CO2, with no median to impute day 3.
# Day 4 has only invalid weights and day 5 has no report. The unmatched day 9 report makes the median 3.
RECONCILIATION_TABLES = {
    "sales_feed": [make_sale(day) for day in (1, 1, 2, 3, 4, 5, 32)],
    "energy_feed": [
        make_energy_reading(1),
        make_energy_reading(2),
        make_energy_reading(2),
        make_energy_reading(0),
    ],
    "waste_feed": [
        *[
            report(1, co2=1.0),
            report(1, co2=3.0),
            report(2),
            report(3, category="Lighting"),
        ],
        *[report(4, -1.0, 50.0), report(4, math.nan), report(9, co2=10.0), report(33)],
    ],
}


def test_co2_provenance_groups_totals_by_source(answer):
    assert [row[2:] for row in answer("co2_provenance", **RECONCILIATION_TABLES)] == [
        ("imputed", 1, 3),
        ("no_waste", 1, 0),
        ("rejected", 1, 0),
        ("reported", 4, 8),
        ("unfilled", 1, 0),
    ]


def test_stage_row_counts_reconcile(answer):
    assert answer("stage_row_counts", **RECONCILIATION_TABLES) == [
        (7, 4, 8, 3, 1, 1, 5, 1, 9, 2, 3)
    ]


def test_learned_factor_is_weighted_median_at_any_scale(answer):
    weights_and_ratios = {
        "huge": [(1e15, 1), (1e17, 5)],
        "tiny": [(1e-12, 1), (1e-12, 2), (1e-10, 9)],
        "exactly half": [(0.1, 1), (0.7, 2), (0.8, 4)],
        "far apart": [(1e300, 1), (1e-300, 2)],
    }
    reports = [
        report(0, kg, kg * ratio, category)
        for category, pairs in weights_and_ratios.items()
        for kg, ratio in pairs
    ]
    reports += [
        report(1, 1e-300, 1e300, "overflowing"),
        report(1, 0.0, 1.0, "weightless"),
    ]
    factors = [("huge", 2.0), ("tiny", 0.0)]
    assert_same_rows(
        answer(
            "learned_emission_factors", waste_feed=reports, emission_factors=factors
        ),
        [
            ("huge", 2, 5.0, 2.0, 2.5),
            ("tiny", 3, 9.0, 0.0, None),
            ("exactly half", 3, 2.0, None, None),
            ("far apart", 2, 1.0, None, None),
            ("overflowing", 1, math.inf, None, None),
        ],
    )


def test_unmatched_report_recovery_handles_misspellings_and_renames(answer):
    sales = [
        make_sale(1, "Old Pier", warehouse_id=2),
        make_sale(2, "New Pier", warehouse_id=2),
        make_sale(2),
    ]
    sales += [make_sale(2, "Forth", warehouse_id=3), make_sale(3)]
    names = ["Old Pier", " NORTH", "Worth", "North", "Nowhere", None]
    reports = [
        report(2, product="Ketle"),
        report(2, product="Lamp"),
        report(4, warehouse="north"),
    ]
    readings = [make_energy_reading(2, warehouse=name) for name in names]
    feeds = {"sales_feed": sales, "energy_feed": readings, "waste_feed": reports}
    rows = answer("unmatched_report_recovery", **feeds)
    assert [row[2:4] + row[7:] for row in rows] == [
        (None, None, None, None, "no_sale"),
        (" NORTH", None, 1, None, "covered"),
        ("Nowhere", None, None, None, "no_sale"),
        ("Old Pier", None, 2, None, "recovered"),
        ("Worth", None, None, None, "ambiguous"),
        ("North", "Ketle", 1, 1, "recovered"),
        ("North", "Lamp", None, None, "no_sale"),
        ("north", "Kettle", None, None, "no_sale"),
    ]


def test_stored_facts_are_reconciled_with_feeds_for_the_same_dates(answer):
    sales = [make_sale(1, product_id=key) for key in (1, 2, 3, 4)]
    facts = [
        make_fact(JANUARY, product=key, units=1, revenue=1) for key in (1, 2, 2, None)
    ]
    facts += [
        make_fact(JANUARY, product=3, units=1, revenue="0.75"),
        make_fact(FEBRUARY, units=1),
    ]
    rows = answer("feed_fact_reconciliation", facts, sales_feed=sales)
    assert [(*row[2:7], row[-1]) for row in rows] == [
        (None, 0, 1, -1, -1, "not_in_feeds"),
        (1, 1, 1, 0, 0, "match"),
        (2, 1, 2, -1, -1, "count_differs"),
        (3, 1, 1, 0, Decimal("0.25"), "value_differs"),
        (4, 1, 0, 1, 1, "not_loaded"),
    ]
