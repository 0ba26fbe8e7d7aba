"""Parse loosely typed JSON documents from rows with ``feed`` and ``body`` columns.

Producers encode numbers as strings, dates as integers and missing values in three ways. A typed
schema would silently coerce or null these, while an all-string schema cannot distinguish ``"10"``
from ``10`` and rounds long numbers. Every string and number is therefore rewritten as a string
with a type prefix before parsing, which preserves both its precision and its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from footprint_mart.functions.numbers import parse_number
from footprint_mart.functions.text import first_matching_label, is_one_of
from footprint_mart.operators.cleaning import get_valid_rows
from footprint_mart.runtime import with_codegen_barrier, with_computed_once
from footprint_mart.schemas import UNIFIED_FEED_SCHEMA, DOUBLE, FEEDS, TEXT

_MARK, _NUMBER_MARK = "s", "#"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"?'
_NUMBER = r"-?(?>0|[1-9]\d*)(?>\.\d+)?+(?>[eE][+-]?\d+)?+"
# Matches the next number outside a string. Numeric object keys stay unquoted, and thus invalid.
_NEXT_NUMBER = rf'\G((?:"{_STRING_REST}|[^"\d-]++)*+)({_NUMBER})(?!\s*+:)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Cannot collide with a document field because it has no type prefix.
_SENTINEL = "last"


def _with_parsed_document(documents_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse the type-prefixed body into ``document``; null unless it is a single JSON object."""
    prefixed_body = F.regexp_replace("body", f'"({_STRING_REST})', f'"{_MARK}$1')
    prefixed_body = F.regexp_replace(
        prefixed_body, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"'
    )
    # The parser ignores trailing text after one complete value. Wrap the body in an array to
    # detect this: trailing text prevents the sentinel from being parsed as the second element.
    wrapped_body = F.concat(
        F.lit("["), prefixed_body, F.lit(f',{{"{_SENTINEL}":"yes"}}]')
    )
    items = F.from_json(wrapped_body, f"array<{schema_ddl}>", _STRICT_JSON)
    is_single_object = f"size(items) = 2 AND get(items, 1)['{_SENTINEL}'] IS NOT NULL"
    parsed_df = with_computed_once(documents_df, {"items": items})
    return with_computed_once(
        parsed_df, {"document": F.expr(f"if({is_single_object}, items[0], NULL)")}
    )


def _json_type_sql(value: str) -> str:
    """Return a SQL expression for the JSON type of a type-prefixed value."""
    return f"""CASE left(coalesce({value}, 'null'), 1)
        WHEN '{_MARK}' THEN 'string'
        WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        WHEN '[' THEN 'array'
        WHEN '{{' THEN 'object'
        ELSE if({value} RLIKE '^{_NUMBER_MARK}-?[0-9]+$', 'integer', 'float')
    END"""


def extract_field_types(documents_df: DataFrame) -> DataFrame:
    """Return ``feed``, ``field_name`` and ``json_type`` per top-level field of each valid document.

    Each valid document also produces one row with a null ``field_name``, for counting documents.
    If a document has duplicate keys, the last value is used.
    """
    valid_df = _with_parsed_document(documents_df, "map<string,string>").filter(
        "document IS NOT NULL"
    )
    return (
        valid_df.selectExpr(
            "feed",
            "reverse(map_keys(document)) AS names",
            "reverse(map_values(document)) AS contents",
        )
        .selectExpr(
            "*", "explode(array_append(array_distinct(names), string(NULL))) AS name"
        )
        .selectExpr(
            "feed",
            "name",
            "get(contents, int(array_position(names, name)) - 1) AS value",
        )
        .selectExpr(
            "feed",
            "substr(name, 2) AS field_name",
            f"{_json_type_sql('value')} AS json_type",
        )
    )


def _parse_integer_sql(text: str, data_type: DataType) -> str:
    """Return SQL to parse a JSON number as an exact integer: 1.50e1 is valid, 1e-400 is not."""
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    digits = f"replace({mantissa}, '.')"
    exponent = f"nvl(try_cast(regexp_extract({text}, '[eE](.*)') AS DOUBLE), 0)"
    num_integer_digits = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    num_significant_digits = f"length(trim(TRAILING '0' FROM {digits}))"
    return f"""try_cast(CASE
        WHEN {text} NOT RLIKE '[.eE]' THEN try_cast({text} AS DECIMAL(19))
        WHEN {num_significant_digits} = 0 THEN 0
        WHEN {num_significant_digits} <= {num_integer_digits} THEN try_cast({text} AS DECIMAL(19))
    END AS {data_type.simpleString()})"""


def _cast_json_value(value: str, data_type: DataType) -> Column:
    """Cast a type-prefixed value to ``data_type``, returning null if it cannot be converted."""
    is_string = f"startswith({value}, '{_MARK}')"
    text = f"substr({value}, 2)"
    if data_type == TEXT:
        return F.expr(
            f"if({is_string} OR {_json_type_sql(value)} = 'integer', {text}, NULL)"
        )
    if data_type == DOUBLE:
        number_sql = (
            f"if(abs(double({text})) < double('Infinity'), double({text}), NULL)"
        )
    else:
        number_sql = _parse_integer_sql(text, data_type)
    string_case = F.when(F.expr(is_string), parse_number(text, data_type))
    return string_case.when(F.col(value).startswith(_NUMBER_MARK), F.expr(number_sql))


def _get_field_value(column: StructField, literal_text: bool) -> Column:
    """Return the type-prefixed value for a ``UNIFIED_FEED_SCHEMA`` column, or null if missing."""
    when_clauses = " ".join(
        f"WHEN '{feed.name}' THEN document.{_MARK}{source_name}"
        for feed in FEEDS
        for source_name, unified_name in feed.shared_names.items()
        if unified_name == column.name
    )
    value = f"CASE feed {when_clauses} END"
    preserve_nan = literal_text and column.dataType == TEXT
    return F.expr(value if preserve_nan else f"nullif({value}, '{_MARK}NaN')")


def parse_documents(documents_df: DataFrame, literal_text: bool = False) -> DataFrame:
    """Parse ``body`` into ``UNIFIED_FEED_SCHEMA``; invalid rows get a ``reason`` and ``record``.

    Absent fields, nulls and the string ``NaN`` become null; ``literal_text`` preserves ``NaN`` in
    text columns. Numeric columns accept numbers or plain decimal strings, and text columns accept
    strings or integers. ``_id`` and unknown fields are ignored.
    """
    field_names = [
        _SENTINEL,
        *(_MARK + name for feed in FEEDS for name in feed.columns),
    ]
    df = _with_parsed_document(
        documents_df, "struct<" + ",".join(f"{n}:string" for n in field_names) + ">"
    )
    df = with_codegen_barrier(
        df,
        {
            f"given_{c.name}": _get_field_value(c, literal_text)
            for c in UNIFIED_FEED_SCHEMA
        },
    )
    for data_type in dict.fromkeys(column.dataType for column in UNIFIED_FEED_SCHEMA):
        columns_to_cast = [
            column.name
            for column in UNIFIED_FEED_SCHEMA
            if column.dataType == data_type
        ]
        df = with_codegen_barrier(
            df, {n: _cast_json_value(f"given_{n}", data_type) for n in columns_to_cast}
        )
    cast_failed = " OR ".join(
        f"{n} IS NULL AND given_{n} IS NOT NULL" for n in UNIFIED_FEED_SCHEMA.names
    )
    reason = first_matching_label(
        {
            "unknown_feed": F.expr(
                f"({is_one_of('feed', [f.name for f in FEEDS])}) IS NOT TRUE"
            ),
            "bad_json": F.isnull("document"),
            "bad_value": F.expr(cast_failed),
        }
    )
    passthrough_columns = [name for name in documents_df.columns if name != "body"]
    return df.withColumn("reason", reason).selectExpr(
        *passthrough_columns,
        *UNIFIED_FEED_SCHEMA.names,
        "reason",
        "if(reason IS NULL, NULL, body) AS record",
    )


def filter_valid_documents(documents_df: DataFrame) -> DataFrame:
    """Parse documents with ``parse_documents`` and return only the valid rows."""
    return get_valid_rows(parse_documents(documents_df))
