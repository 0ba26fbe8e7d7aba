from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from footprint_mart.functions.dates import micros_between, parse_date
from footprint_mart.functions.numbers import (
    finite_or_null,
    overflows,
    parse_number,
    round_half_even,
)
from footprint_mart.functions.text import parse_csv_fields, is_one_of, normalize_name
from footprint_mart.schemas import BIGINT, DOUBLE, INT, MONEY, QUANTITY
from tests.building import make_df, settings


def evaluate_expression(spark, data_type: str, values, expression) -> list:
    df = make_df(spark, f"place int, x {data_type}", enumerate(values))
    return [value for _, value in sorted(df.select("place", expression).collect())]


@pytest.mark.parametrize(
    ("pattern", "good", "bad"),
    [
        (
            "yyyy-MM-dd",
            ["2024-02-09"],
            ["2024-2-9", "2023-02-29", "2024-02-09T00", "1500-02-29"],
        ),
        (
            "d/M/yyyy",
            ["9/2/2024", "09/02/2024"],
            ["9/2/24", "2/13/2024", "009/2/2024", "1/1/0000"],
        ),
        ("yyyyMMdd", ["20240209"], ["2024029", "202402090", "20240230", "00000101"]),
    ],
)
@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date_is_strict(spark, pattern, good, bad, ansi):
    bad = [*bad, None, "", f" {good[0]}", f"{good[0]}\n"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, "string", good + bad, parse_date("x", pattern)
        )
    assert parsed == [date(2024, 2, 9)] * len(good) + [None] * len(bad)


def test_parse_date_accepts_yyyymmdd_integer(spark):
    assert evaluate_expression(
        spark, "bigint", [20251002], parse_date("x", "yyyyMMdd")
    ) == [date(2025, 10, 2)]


def test_micros_between_ignores_dst_transitions(spark):
    start = F.expr("TIMESTAMP_NTZ '2024-03-10 00:00:00'")
    end = datetime(2024, 3, 11, 0, 0, 0, 1)
    assert evaluate_expression(
        spark, "timestamp_ntz", [end], micros_between(start, "x")
    ) == [86_400_000_001]


def test_non_finite_numbers_become_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, "double", values, finite_or_null("x")) == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            INT,
            {
                "10": 10,
                "+10.00": 10,
                "-007": -7,
                "10.5": None,
                "2147483648": None,
                " 1": None,
            },
        ),
        (
            BIGINT,
            {
                "9223372036854775807.0": 2**63 - 1,
                "9223372036854775808": None,
                "1e1": None,
            },
        ),
        (
            DOUBLE,
            {
                "-0.25": -0.25,
                "3": 3.0,
                ".5": None,
                "1e3": None,
                "9" * 400: None,
                "1d": None,
            },
        ),
    ],
)
def test_parse_number_accepts_only_plain_decimals_that_fit_target_type(
    spark, kind, cases
):
    assert evaluate_expression(spark, "string", cases, parse_number("x", kind)) == list(
        cases.values()
    )


def test_round_half_even_matches_numpy_on_ties(spark):
    ties = [(n + 0.5) / 10_000 for n in range(-500, 3_000)]
    rounded = evaluate_expression(
        spark, "double", [*ties, 1e308], round_half_even(F.col("x"), 4)
    )
    assert rounded == [*np.round(ties, 4), 1e308]


def test_decimal_cast_rounds_half_away_from_zero(spark):
    rounded = evaluate_expression(
        spark, "double", [1.005, -2.675], F.col("x").cast(MONEY)
    )
    assert rounded == [Decimal("1.01"), Decimal("-2.68")]


@pytest.mark.parametrize(
    ("kind", "limit"), [(QUANTITY, 999_999.99995), (MONEY, 9_999_999_999.995)]
)
def test_overflow_check_matches_cast_failures_at_boundary(spark, kind, limit):
    boundary_values = [math.nextafter(limit, 0), limit, math.nextafter(limit, math.inf)]
    values = boundary_values + [-value for value in boundary_values]
    overflow_flags = evaluate_expression(spark, "double", values, overflows("x", kind))
    assert overflow_flags == evaluate_expression(
        spark, "double", values, F.col("x").try_cast(kind).isNull()
    )
    assert overflow_flags == [False, True, True] * 2


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a", é\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            spark, "string", buffer.getvalue().splitlines(), parse_csv_fields("x")
        )
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(spark):
    # These synthetic lines are deliberately malformed.
    malformed = ['"open', 'a"b,c', '"a"b', ' "a"', '"a""', 'a,"' + '""' * 20_000]
    assert evaluate_expression(spark, "string", malformed, parse_csv_fields("x")) == [
        None
    ] * len(malformed)


def test_is_one_of_handles_quotes_and_backslashes(spark):
    predicate = F.expr(is_one_of("x", ["\\N", "n'a", ""]))
    assert evaluate_expression(spark, "string", ["\\N", "n'a", "", "N"], predicate) == [
        True,
        True,
        True,
        False,
    ]


def test_normalizes_name_unicode_form_case_and_whitespace(spark):
    spellings = ["Café Süd", " CAFE\u0301\u00a0\tSU\u0308D\n"]
    assert (
        evaluate_expression(spark, "string", spellings, normalize_name("x"))
        == ["café süd"] * 2
    )
