"""Missing values, strict number parsing, rounding and exact sums."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from footprint_mart.schemas import BIGINT, DOUBLE, MEASURES, QUANTITY

_PLAIN_DECIMAL = r"\A[+-]?\d+(?:\.\d+)?\z"
_WHOLE_DECIMAL = r"\A[+-]?\d+(?:\.0+)?\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.expr(f"CASE WHEN abs(`{column}`) < double('Infinity') THEN `{column}` END")


def parse_number(expr: str, data_type: DataType) -> Column:
    """Parse a decimal string as ``data_type``, returning null if it is invalid or out of range.

    ``expr`` is a column name or SQL expression. Only digits with an optional sign and fraction are
    accepted, so ``1e3`` and `` 10`` are rejected. ``10.0`` is a valid integer; ``10.5`` is not.
    """
    if data_type == DOUBLE:
        # Only strings of more than 300 digits can overflow to infinity.
        cast_sql = f"try_cast({expr} AS DOUBLE)"
        is_finite = (
            f"(octet_length({expr}) <= 300 OR abs({cast_sql}) < double('Infinity'))"
        )
        return F.expr(
            f"CASE WHEN {expr} RLIKE r'{_PLAIN_DECIMAL}' AND {is_finite} THEN {cast_sql} END"
        )
    cast_sql = (
        f"try_cast(substring_index({expr}, '.', 1) AS {data_type.simpleString()})"
    )
    return F.expr(f"CASE WHEN {expr} RLIKE r'{_WHOLE_DECIMAL}' THEN {cast_sql} END")


def round_half_even(value: Column, places: int) -> Column:
    """Round to ``places`` decimal places (ties to even) using double-precision arithmetic."""
    scale = 10.0**places
    # Doubles of magnitude 2**52 or more have no fractional part, and scaling them could overflow.
    return F.when(F.abs(value) < 2.0**52, F.rint(value * scale) / scale).otherwise(
        value
    )


def overflows(value: Column | str, data_type: DecimalType) -> Column:
    """Check whether a double overflows ``data_type`` after half-up rounding."""
    limit = 10 ** (data_type.precision - data_type.scale) - Decimal(5).scaleb(
        -data_type.scale - 1
    )
    return F.abs(value) >= float(limit)


def get_sum_type(measure: str) -> DataType:
    """Return the data type of a fact measure's sum."""
    data_type = MEASURES[measure]
    if isinstance(data_type, DecimalType):
        return DecimalType(data_type.precision + 10, data_type.scale)
    return BIGINT


def total(measure: str) -> Column:
    """Sum a fact measure exactly, keeping its name. Return null if there are no values."""
    return F.sum(measure).cast(get_sum_type(measure)).alias(measure)


def total_or_zero(measure: str) -> Column:
    """Sum a fact measure exactly, keeping its name. Return 0 if there are no values."""
    return F.zeroifnull(F.sum(measure)).cast(get_sum_type(measure)).alias(measure)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two exact sums as a double, or null if ``denominator`` is 0.

    Both operands are scaled to integers first, so that equal fractions produce identical doubles.
    """
    scale = Decimal(10**QUANTITY.scale)
    numerator, denominator = (
        (_to_column(operand) * scale).cast("double")
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator, denominator)
