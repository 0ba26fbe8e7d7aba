"""Round-trip tests for the CSV, lake and database sources. All malformed input is synthetic."""

from __future__ import annotations

import gzip
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from footprint_mart.operators.cleaning import restore_feed_column_names
from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.plans.landing import land_delivery, land_lines, read_landed_lines
from footprint_mart.schemas import DIM_LOCATION, DIM_PRODUCT, ENERGY, WASTE
from footprint_mart.sources.csv_files import (
    Delivery,
    read_csv,
    read_files,
    write_csv,
)
from footprint_mart.sources.database import (
    Database,
    get_configured_database,
    embedded_database,
)
from footprint_mart.sources.documents import (
    filter_valid_documents,
    extract_field_types,
    parse_documents,
)
from footprint_mart.sources.lake import ConnectorLake, Lake
from tests.building import make_df, settings, write_files
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.small_delivery import write_feed_files

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " a\t",
        "NA",
        "NaN",
        "\\N",
        "a\\",
        '\\"',
        '"',
        '""',
        '"a",b',
        "#x",
        "😀",
    ),
    *("a\nb", "a\r\nb", "\r", "a\x00b", "\ufeffx", "long " * 5_000),
]
WASTE_HEADER = ",".join(WASTE.columns)
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 4_000}


def read_feed(spark, input_dir: str, feed, **options):
    df = read_files(spark, {feed.name: input_dir}, Delivery(**options))
    return restore_feed_column_names(df, feed).select(*feed.columns, "reason", "record")


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [(text, n, text) for n, text in enumerate(EDGE_CASE_STRINGS)]
    df = make_df(spark, "first string, n int, last string", rows)
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        collect_sorted_rows(read_csv(spark, str(tmp_path / "out"), df.schema)), rows
    )


def test_read_csv_infers_schema(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "n,x,text\n1,1.5,a\n"})
    assert read_csv(spark, input_dir).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("text", "string"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    swapped_header = WASTE_HEADER.replace("waste_kg,co2_kg", "co2_kg,waste_kg")
    record = "\n20240101,North,Kettle,Kitchen,1,2\n"
    files = {
        "a.csv": WASTE_HEADER + record,
        "b 100%.csv": swapped_header + record,
        "empty.csv": "",
    }
    input_dir = write_files(
        tmp_path, {**files, "c.csv": "trans_date,wh_name\n20240101,North\n"}
    )
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(files["a.csv"].encode()))
    assert collect_sorted_rows(
        read_feed(spark, input_dir, WASTE), "waste_kg", "co2_kg", "reason"
    ) == [
        (None, None, "bad_header"),
        (1, 2, None),
        (1, 2, None),
        (2, 1, None),
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    lines = [
        WASTE_HEADER,
        *(f'20240101,North,"Lamp, red",Kitchen,{n},1' for n in range(1_000)),
    ]
    input_dir = write_files(tmp_path, {"waste.csv": "\n".join(lines)})
    with settings(spark, SMALL_SPLITS_CONF):
        rows = collect_sorted_rows(
            read_feed(spark, input_dir, WASTE).select(
                "waste_kg", F.spark_partition_id()
            )
        )
    assert [kg for kg, _ in rows] == list(range(1_000)) and len(
        {partition_id for _, partition_id in rows}
    ) > 8


def test_unclosed_quote_in_multiline_csv_rejects_only_that_line(spark, tmp_path):
    notes = [
        '"never closed',
        "plain",
        '"two\r\nlines"',
        '"open again',
        "plain",
        'size 12",surplus',
    ]
    lines = [f"1/1/2024,North,Tacoma,{n},0,{note}" for n, note in enumerate(notes)]
    input_dir = write_files(
        tmp_path, {"a.csv": "\r\n".join([",".join(ENERGY.columns), *lines, ""])}
    )
    assert collect_sorted_rows(
        read_feed(spark, input_dir, ENERGY), "energy_kwh", "notes", "reason", "record"
    ) == [
        *((None, None, "bad_quote", lines[n]) for n in (0, 3, 5)),
        (1, "plain", None, None),
        (2, "two\r\nlines", None, None),
        (4, "plain", None, None),
    ]


def test_long_multiline_record_is_reassembled(spark, tmp_path):
    note = "\n".join(f"line {n}" for n in range(25_000))
    lines = [
        f"1/1/2024,North,Tacoma,{n},0,{text}"
        for n, text in enumerate([f'"{note}"', "plain"])
    ]
    input_dir = write_files(
        tmp_path, {"a.csv": "\r\n".join([",".join(ENERGY.columns), *lines, ""])}
    )
    actual = collect_sorted_rows(
        read_feed(spark, input_dir, ENERGY), "energy_kwh", "notes", "reason"
    )
    assert len(actual) == 2
    assert actual == [(0, note, None), (1, "plain", None)]


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": f"\ufeff{WASTE_HEADER}\n20240101,N,K,C,1,2\n"}
    )
    assert read_feed(spark, input_dir, WASTE).first().trans_date == "20240101"


def test_landing_overwrites_collections_and_returns_counts(spark, tmp_path):
    def land_waste_lines(*lines):
        rows = [
            ("w.csv", n, "waste", text)
            for n, text in enumerate([WASTE_HEADER, *lines], 1)
        ]
        schema = "file_name string, line_no bigint, feed string, line_text string"
        return land_lines(lake, make_df(spark, schema, rows))

    lake = Lake(spark, str(tmp_path))
    counts = land_waste_lines("20240101,Old,K,C,1,2", "20240101,Old,K,C,1,2", "too,few")
    assert counts == {"sales": 0, "energy": 0, "waste": 2, "quarantine": 1}
    assert land_waste_lines("someday, New ,K,,1,NA")["quarantine"] == 0
    assert collect_sorted_rows(read_landed_lines(lake), "warehouse_name") == [
        (" New ",)
    ]
    json_files = (tmp_path / lake.current()["waste"]).glob("*.json")
    document = json.loads("".join(path.read_text() for path in json_files))
    assert [document[name] for name in WASTE.columns] == [
        "someday",
        " New ",
        "K",
        None,
        1,
        None,
    ]


def test_failed_landing_leaves_existing_collections_unchanged(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    names = ["energy", "sales", "waste"]
    lake.replace(dict.fromkeys(names, spark.range(1)))
    replacements = dict.fromkeys(names, spark.range(1, 2))
    with pytest.raises(Exception, match="cut off"):
        lake.replace(
            replacements
            | {"waste": spark.range(1).selectExpr("bigint(raise_error('cut off'))")}
        )
    assert collect_sorted_rows(lake.documents()) == [
        (name, '{"id":0}') for name in names
    ]
    lake.replace(replacements)
    assert collect_sorted_rows(lake.documents()) == [
        (name, '{"id":1}') for name in names
    ]
    assert len(lake.unused_folders()) == 6


def test_parse_documents_drops_id_and_flags_malformed_documents(spark, tmp_path):
    text = '{"_id": "a1", "trans_date": 20240101, "category": "NaN", "waste_kg": "2.5"}\n\n'
    files = {
        "own/a.json": text + '{"waste_kg": "heavy"}\n{"cut',
        "sales/a": "",
        "energy/a": "",
    }
    lake = Lake(spark, write_files(tmp_path, files), {"waste": "own"})
    parsed_df = parse_documents(lake.documents())
    assert "_id" not in parsed_df.columns
    assert collect_sorted_rows(
        parsed_df, "date_text", "category", "waste_kg", "reason"
    ) == [
        (None, None, None, "bad_json"),
        (None, None, None, "bad_value"),
        ("20240101", None, 2.5, None),
    ]
    assert collect_sorted_rows(
        parse_documents(lake.documents(), literal_text=True), "category"
    )[-1] == ("NaN",)


def test_json_numbers_are_validated_without_precision_loss(spark):
    expected_ids = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-1.50e1": -15,
        "1200E-2": 12,
        "0e999999999999": 0,
        **dict.fromkeys(
            ["1e-400", "1.000000000000000000001", "9223372036854775808", "1e99"]
        ),
    }
    bodies = [
        f'{{"date":"a-1\\"2","product_id":{number},"x":[1,{{"y":-2}}]}}'
        for number in expected_ids
    ]
    bodies += [
        '{"revenue":1e999}',
        '{"units_sold":1},{}] junk',
        '{"a":1},{"last":"yes"}] junk',
    ]
    bodies += ["{1:2}", '{"a":01}', '{"a":1.}', '{"a":-}', '{"a":1 2}', '{"a":NaN}']
    documents_df = make_df(spark, "n int, body string", enumerate(bodies))
    parsed_df = parse_documents(documents_df.withColumn("feed", F.lit("sales")))
    assert [
        row[1:] for row in collect_sorted_rows(parsed_df, "n", "product_id", "reason")
    ] == [
        *(
            (value, "bad_value" if value is None else None)
            for value in [*expected_ids.values(), None]
        ),
        *[(None, "bad_json")] * 8,
    ]


def test_json_field_types_match_stdlib_parser(spark):
    values = [
        "10",
        "10.0",
        "1e2",
        "-0",
        "1" + "0" * 50,
        "1" + "0" * 20 + ".0",
        "1e999",
        "null",
    ]
    values += [
        '"10"',
        '"null"',
        '""',
        '":"',
        '"a\\":"',
        '"\\\\"',
        "true",
        '["x"]',
        '{"a":1,"a":2}',
    ]
    fields = [f'"f{n}" : {value}' for n, value in enumerate(values)]
    body = (
        "{"
        + ",".join([*fields, '"":1', '"\\u00e9\\"":2', '"twice":1', '"twice":"x"'])
        + "}"
    )
    type_names = {
        int: "integer",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    type_names |= {float: "float", type(None): "null"}
    field_types_df = extract_field_types(
        make_df(spark, "feed string, body string", [("sales", body)])
    )
    assert_same_rows(
        collect_sorted_rows(field_types_df.dropna(), "field_name", "json_type"),
        [(name, type_names[type(value)]) for name, value in json.loads(body).items()],
    )


def test_parse_documents_preserves_edge_case_strings(spark):
    texts = [text for text in EDGE_CASE_STRINGS if text != "NaN"]
    bodies = [
        ("sales", json.dumps({"product_name": text}, ensure_ascii=escaped))
        for text in texts
        for escaped in (True, False)
    ]
    parsed_df = parse_documents(make_df(spark, "feed string, body string", bodies))
    assert_same_rows(
        collect_sorted_rows(parsed_df, "product_name", "reason"),
        [(t, None) for t in texts * 2],
    )


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded:
        yield embedded


def _make_products_df(spark, *categories):
    return make_df(
        spark,
        DIM_PRODUCT.schema,
        [(n, "p", category, None) for n, category in enumerate(categories)],
    )


def test_database_publish_overwrites_table_and_preserves_strings(spark, database):
    database.publish({DIM_PRODUCT: _make_products_df(spark, "old")})
    products_df = _make_products_df(spark, *EDGE_CASE_STRINGS)
    database.publish({DIM_PRODUCT: products_df})
    actual_df = database.query("SELECT * FROM dim_product", key="product_id")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(products_df)
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert collect_sorted_rows(tables_df) == [("DIM_PRODUCT",)]


def test_database_publish_rejects_strings_that_would_be_truncated(spark, database):
    database.publish({DIM_PRODUCT: _make_products_df(spark, "x" * 32_672)})
    with pytest.raises(ConstraintError, match="category has text too long"):
        database.publish({DIM_PRODUCT: _make_products_df(spark, "😀" * 16_337)})
    assert collect_sorted_rows(
        database.query("SELECT * FROM dim_product"), "category"
    ) == [("x" * 32_672,)]


def test_database_publish_is_atomic_across_tables(spark, database):
    database.publish({DIM_PRODUCT: _make_products_df(spark, "old")})
    null_name_df = make_df(spark, DIM_LOCATION.schema, [(1, None, None, None, None)])
    with pytest.raises(Exception, match="NULL"):
        database.publish(
            {DIM_PRODUCT: _make_products_df(spark, "new"), DIM_LOCATION: null_name_df}
        )
    assert collect_sorted_rows(
        database.query("SELECT * FROM dim_product"), "category"
    ) == [("old",)]


def test_database_publish_deduplicates_rows_from_task_retries(
    spark, database, monkeypatch
):
    insert = Database.insert
    monkeypatch.setattr(
        Database, "insert", lambda *args: [insert(*args), insert(*args)]
    )
    database.publish({DIM_PRODUCT: _make_products_df(spark, "a", "b")})
    assert database.query("SELECT * FROM dim_product").count() == 2


def test_connector_lake_round_trips_over_jdbc(spark, database, tmp_path):
    connector = {
        "format": "jdbc",
        "options": {"url": database.url},
        "name_option": "dbtable",
    }
    lake = ConnectorLake(spark, str(tmp_path / "lake"), **connector)
    for _ in range(2):
        counts = land_delivery(lake, write_feed_files(tmp_path))
    assert counts == {"sales": 7, "energy": 4, "waste": 8, "quarantine": 0}
    sales = collect_sorted_rows(
        filter_valid_documents(lake.documents()).filter("feed = 'sales'")
    )
    assert len(sales) == 7 and sales[0][1:8] == (
        "2025-12-31",
        1,
        "North",
        1,
        "Kettle",
        10,
        100.0,
    )


def test_database_reads_session_config_and_hides_password_in_repr(spark):
    assert get_configured_database(spark) is None
    # The URL and password are dummy values.
    jdbc_conf = {
        "spark.footprint.jdbc.url": "jdbc:none:",
        "spark.footprint.jdbc.password": "sesame",
    }
    with settings(spark, jdbc_conf):
        database = get_configured_database(spark)
    assert (database.url, database.properties) == ("jdbc:none:", {"password": "sesame"})
    assert "sesame" not in repr(database)
