"""Column expressions for names, categories and individual CSV records."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from footprint_mart.schemas import DEFAULT_CATEGORY

# One RFC 4180 field. Possessive quantifiers avoid backtracking and stack overflows on long lines.
CSV_QUOTED_TEXT = r'(?:[^"]++|"")*+'
CSV_FIELD = rf'(?:"{CSV_QUOTED_TEXT}"|[^",]*+)'


def split_raw_csv_fields(record_col: str) -> Column:
    """Split a CSV record into raw fields, returning null if it violates RFC 4180 quoting.

    Spark's CSV parser silently repairs invalid quoting, so it cannot detect these malformed lines.
    """
    text = F.col(record_col)
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({CSV_FIELD}),"))
    is_valid = text.rlike(rf"\A{CSV_FIELD}(?:,{CSV_FIELD})*+\z")
    return F.when(~text.contains('"'), F.split(text, ",")).when(is_valid, fields)


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field. An empty, unquoted field becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_csv_fields(record_col: str) -> Column:
    """Parse a CSV record into unquoted fields, returning null if it violates RFC 4180 quoting."""
    return F.transform(
        split_raw_csv_fields(record_col),
        lambda f: F.coalesce(unquote_csv_field(f), F.lit("")),
    )


def is_one_of(expr: str, values: Collection[str]) -> str:
    """Build a SQL predicate that checks whether the expression ``expr`` is in ``values``."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return f"{expr} IN ('" + "', '".join(escaped) + "')" if values else "false"


def normalize_name(name_col: str) -> Column:
    """Normalise a name to lowercase Unicode NFC, collapsing and trimming whitespace."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(name_col)), r"(?U)\s+", " "))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words; a hyphenated code such as ``x9-4n`` is one word."""
    # Uppercase first so that ß matches SS. The trim stops Spark from optimising away upper().
    casefolded = F.lower(F.trim(F.upper(text)))
    return F.regexp_extract_all(casefolded, F.lit(r"(?U)\w++(?:-\w++)*+"), 0)


def category_or_default(default: str = DEFAULT_CATEGORY) -> Column:
    """Return the product category for reporting, falling back to ``default`` if it is null."""
    return F.coalesce("category", F.lit(default)).alias("category")


def category_is_missing(column: str = "category") -> Column:
    """Check whether a category is null or the string ``NaN``, which some loaders write for null."""
    return F.col(column).isNull() | (F.col(column) == "NaN")


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
