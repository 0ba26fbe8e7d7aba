"""Strict date parsing and calendar arithmetic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each supported date format maps to a validation regex and SQL for its year, month and day.
# Year 0000 is rejected because the calendar has no year 0.
_YEAR = r"(?!0000)\d{4}"
_SLASH_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR}"
_FIRST = "substring_index({0}, '/', 1)"
_SECOND = "split_part({0}, '/', 2)"
_PATTERNS = {
    "yyyy-MM-dd": (rf"{_YEAR}-\d\d-\d\d", ["{0}"]),
    "yyyyMMdd": (
        rf"{_YEAR}\d\d\d\d",
        ["left({0}, 4)", "substr({0}, 5, 2)", "right({0}, 2)"],
    ),
    "d/M/yyyy": (_SLASH_DATE_PATTERN, ["right({0}, 4)", _SECOND, _FIRST]),
    "M/d/yyyy": (_SLASH_DATE_PATTERN, ["right({0}, 4)", _FIRST, _SECOND]),
}


def parse_date(column: str, pattern: str) -> Column:
    """Parse a string or integer column as a date in ``pattern``, returning null if invalid.

    The whole value must match and be a valid date, with no trimming, inference or rollover.
    Parsing uses a cast, so it is independent of the session time zone and time parser policy.
    """
    regex, part_templates = _PATTERNS[pattern]
    text_sql = f"string(`{column}`)"
    iso_sql = " || '-' || ".join(part_templates).format(text_sql)
    return F.expr(
        rf"CASE WHEN {text_sql} RLIKE r'\A{regex}\z' THEN try_cast({iso_sql} AS DATE) END"
    )


def calendar_attributes(date_col: str = "full_date") -> dict[str, Column]:
    """Return the year, month, quarter and full English weekday name of a date column."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.date_format(F.col(date_col).cast("timestamp_ntz"), "EEEE"),
    }


def period_start(unit: str, date_col: str = "full_date") -> Column:
    """Truncate a date to its week (Monday), month, quarter or year, aliased as ``<unit>_start``."""
    return F.trunc(date_col, unit).alias(f"{unit}_start")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds between two ``timestamp_ntz`` values, unaffected by DST."""
    start, end = (F.col(ts) if isinstance(ts, str) else ts for ts in (start, end))
    seconds = (end - start).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")
