"""The command line, from an empty folder to the dashboard's numbers."""

from __future__ import annotations

import pytest

from footprint_mart.cli import main
from footprint_mart.plans.warehouse import shallow_clone
from footprint_mart.schemas import ENERGY
from footprint_mart.sources.database import embedded_database
from tests.building import settings, write_files
from tests.comparing import collect_sorted_rows
from tests.small_delivery import ENERGY_CSV, SALES_CSV, WASTE_CSV, write_feed_files


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Run a command, with ``@name`` for a path in the test's folder, and return its output."""
    write_feed_files(tmp_path / "in")
    write_files(
        tmp_path, {"sites.csv": "warehouse_name,city,region\nNorth,Tacoma,West\n"}
    )

    def run(command: str, *more: str, status: int = 0) -> str:
        words = [word.replace("@", f"{tmp_path}/") for word in command.split()]
        assert main([*words, *more]) == status
        return "".join(capsys.readouterr())

    return run


def test_create_load_query_and_export(spark, cli, tmp_path):
    cli("create --warehouse @wh")
    load = "load --input @in --warehouse @wh --sites @sites.csv --run-id monday"
    assert "Loaded 7 facts; 1 waste rows were negative" in cli(load)
    assert "already published" in cli(load)
    cli("load --input @in --warehouse @wh --sites @sites.csv --mode upsert")
    assert "extract: 7 rows" in cli("export --warehouse @wh --output @out")
    assert "640.00" in cli(
        "sql --warehouse @wh", "SELECT sum(revenue), '{}' FROM fact_daily"
    )

    cli("query revenue_by_warehouse --data @wh --save @revenue")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/revenue")) == [
        ("North", 520),
        ("Pier", 120),
    ]
    with embedded_database(spark) as database:
        with settings(spark, {"spark.footprint.jdbc.url": database.url}):
            cli("publish --warehouse @wh")
        assert database.query("SELECT * FROM fact_daily").count() == 7


def test_a_refused_load_ends_with_an_error_status(cli, tmp_path):
    assert "create them" in cli(
        "load --input @in --warehouse @wh --sites @sites.csv", status=1
    )
    cli("create --warehouse @wh")
    write_feed_files(tmp_path / "in", sales=SALES_CSV + "soon,1,North,1,Kettle,1,1\n")
    errors = cli(
        "load --input @in --warehouse @wh --sites @sites.csv --strict", status=1
    )
    assert "undated" in errors


def test_land_and_refresh(cli):
    cli("create --warehouse @wh")
    assert "waste: 8 documents" in cli("land --input @in --lake @lake")
    report = cli("refresh --lake @lake --warehouse @wh --sites @sites.csv --dry-run")
    assert "Would load 4" in report
    assert "/wh/fact_daily/" in cli("unused @wh")


def test_three_plain_files_are_loaded_and_accounted_for(cli, tmp_path):
    # Two made-up bad sales: one without a date, one without units.
    sales = SALES_CSV + "soon,1,North,1,Kettle,1,1\n2026-01-05,1,North,1,Kettle,,1\n"
    texts = {
        "source1_sales.csv": sales,
        "source2_energy.csv": ENERGY_CSV,
        "bins.txt": WASTE_CSV,
    }
    write_files(tmp_path / "plain", texts)
    cli("create --warehouse @wh")
    report = cli(
        "load --input @plain --waste bins.txt --warehouse @wh --sites @sites.csv"
    )
    assert (
        "Extracted 8 sales, 4 energy, 8 waste.\nMerged 8 rows; quarantined 2." in report
    )
    assert "Loaded 7 facts" in report


def test_land_and_refresh_through_a_connector_with_own_collection_names(spark, cli):
    cli("create --warehouse @wh")
    with embedded_database(spark) as database:
        lake = "--lake @lake --collections till meter bins --format jdbc --name-option dbtable"
        lake += f" --option url={database.url}"
        cli(f"land --input @in {lake}")
        assert "Loaded 4 facts" in cli(
            f"refresh {lake} --warehouse @wh --sites @sites.csv"
        )
        tables = collect_sorted_rows(
            database.query("SELECT tablename FROM sys.systables WHERE tabletype='T'")
        )
    assert [name.split("_")[0] for (name,) in tables] == [
        "BINS",
        "METER",
        "QUARANTINE",
        "TILL",
    ]


def test_stages_and_increments(cli):
    cli("create --warehouse @wh")
    cli("stage-extract --input @in --stages @stages --run monday --warehouse @wh")
    cli("stage-transform --stages @stages --run monday --warehouse @wh")
    target = "--warehouse @wh --sites @sites.csv"
    assert "Loaded 4 facts" in cli(f"stage-load --stages @stages --run monday {target}")
    cli(f"increment --input @in {target}")
    assert " 11|" in cli("sql --warehouse @wh", "SELECT count(*) FROM fact_daily")


def test_the_whole_path_in_one_command(spark, cli, tmp_path):
    write_files(tmp_path, {"out/extract/earlier.csv": ""})
    assert "views: 5 rows" in cli(
        "dashboard --input @in --sites @sites.csv --output @out"
    )
    assert "/out/_extract-superseded-" in cli("unused @out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/views")) == [
        ("co2_by_category", "Electronics", None, None, 3),
        ("co2_by_category", "Lighting", None, None, 0),
        ("co2_trend_by_region", "West", 2025, 12, 0),
        ("co2_trend_by_region", "West", 2026, 1, 3),
        ("revenue_by_warehouse", "North", None, None, 520),
    ]


def test_maintenance_commands(cli, odd):
    warehouse = shallow_clone(odd)
    target = f"--warehouse {warehouse.root}"
    log = collect_sorted_rows(warehouse.read("etl_log"))
    assert "Repaired 2 products" in cli(f"repair-categories {target} --data {odd.path}")
    cli(f"restate-regions {target} --sites {odd.path_of('site_lookup')}")
    assert "East" in cli(f"sql {target}", "SELECT * FROM region_moves")
    version = warehouse.latest_version()
    assert "copies_removed" in cli(f"query fact_deduplicate --data {warehouse.root}")
    assert warehouse.latest_version() == version
    cli(f"deduplicate {target}")
    facts = collect_sorted_rows(warehouse.read("fact_daily"))
    cli(f"compact {target}")
    assert collect_sorted_rows(warehouse.read("fact_daily")) == facts
    assert collect_sorted_rows(warehouse.read("etl_log")) == log


def test_quarantined_sales_and_lost_reports_are_recovered(cli, odd):
    warehouse = shallow_clone(odd)
    target = f"--data {odd.path} --warehouse {warehouse.root} --sites {odd.path_of('site_lookup')}"
    cli(f"backfill {target} --run-id monday")
    assert "Loaded" in cli(f"replay {target} --of-run monday")
    assert (
        collect_sorted_rows(warehouse.read("etl_log"), "log_id", "source")[-1][1]
        == "quarantine_replay"
    )
    assert "no_sale: " in cli(f"recover-reports --data {odd.path} --output @out")


@pytest.mark.parametrize(
    ("job", "table"),
    [("silences", "last_seen"), ("current-readings", "current_readings")],
)
def test_a_stream_fills_a_table_that_sql_can_read(cli, odd, tmp_path, job, table):
    odd.feed(ENERGY).write.parquet(f"{tmp_path}/inbox/energy")
    cli(f"stream {job} --inbox @inbox --output @out")
    select = f"SELECT * FROM {table} WHERE warehouse_name = 'North'"
    assert "North" in cli("sql --warehouse @out", select)


def test_queries_are_listed_and_an_unknown_one_is_refused(cli):
    assert "monthly CO2 per region" in cli("list")
    with pytest.raises(SystemExit):
        cli("query no_such_report --data @in")
