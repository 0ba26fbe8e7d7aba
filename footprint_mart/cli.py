"""Load, repair, export and report on the warehouse. Each job can be scheduled independently."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footprint_mart import catalog
from footprint_mart.operators.constraints import ConstraintError
from footprint_mart.plans import export, jobs, landing, load, maintenance
from footprint_mart.plans.fact_writes import FactWriteMode
from footprint_mart.plans.replay import REPLAY, replay_quarantine
from footprint_mart.plans.staged import StagedLoad
from footprint_mart.plans.warehouse import import_warehouse, create_tables
from footprint_mart.quality.recovery import recover_reports
from footprint_mart.schemas import (
    DEFAULT_CATEGORY,
    ENERGY,
    FACT_DAILY,
    FEEDS,
    MISSING_TOKENS,
    SALES,
    SITE_LOOKUP,
    WASTE,
    Feeds,
)
from footprint_mart.session import build_session
from footprint_mart.sources import csv_files, files
from footprint_mart.sources.csv_files import Delivery
from footprint_mart.sources.csv_lines import Spelling
from footprint_mart.sources.database import SETTINGS_PREFIX, get_configured_database
from footprint_mart.sources.lake import ConnectorLake, Lake
from footprint_mart.sources.store import MissingTableError, TableStore
from footprint_mart.sources.tables import DataFolder
from footprint_mart.streaming import current_tables
from footprint_mart.streaming.loads import IncrementalLoad, restate_facts
from footprint_mart.streaming.matching import WasteMatcher
from footprint_mart.streaming.silence import InactivityDetector

Args = argparse.Namespace
Handler = Callable[[SparkSession, Args], None]

# Maps each streaming job name to its input feeds and the function that starts it.
_STREAM_JOBS = {
    "facts": (
        (SALES, ENERGY, WASTE),
        lambda *feeds, store: restate_facts(Feeds(*feeds), store),
    ),
    "distinct-sales": ((SALES,), current_tables.deduplicate_sales),
    "current-readings": ((ENERGY,), current_tables.upsert_readings),
    "waste-quality": ((WASTE,), current_tables.watch_waste_quality),
    "matches": ((SALES, WASTE), lambda *feeds, store: WasteMatcher(store).run(*feeds)),
    "silences": (
        (ENERGY,),
        lambda energy, store: InactivityDetector(store).run(energy),
    ),
}

_BOOLEAN_FLAG = {"action": "store_true"}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--input": {
        "help": "folder with a subfolder per feed, or with files like *sales*.csv"
    },
    **{
        f"--{f.name}": {"help": f"file, folder or glob of the {f.name} feed"}
        for f in FEEDS
    },
    "--multiline": {
        "nargs": "*",
        "choices": [feed.name for feed in FEEDS],
        "default": Delivery.multiline,
        "help": "the feeds whose quoted values may hold line breaks; by default energy",
    },
    "--collections": {
        "nargs": len(FEEDS),
        "metavar": tuple(feed.name.upper() for feed in FEEDS),
        "default": (),
        "help": "the lake's own names for the three collections",
    },
    "--format": {
        "help": "Spark connector of a document store; by default the lake is JSON files"
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "for --format",
    },
    "--name-option": {
        "default": "collection",
        "help": "the connector's option for a collection",
    },
    "--lake": {"required": True, "help": "root folder of the document lake"},
    "--data": {
        "required": True,
        "help": "folder of <table>.parquet files, or a warehouse",
    },
    "--sites": {
        "required": True,
        "help": "the site lookup: Parquet, or a headered .csv file",
    },
    "--output": {"required": True, "help": "folder to write into"},
    "--stages": {
        "required": True,
        "help": "folder for the tables that the stages hand over",
    },
    "--run": {"required": True, "help": "name of the run, the same for all its stages"},
    "--run-id": {
        "help": "name of the run; one that is already published loads nothing"
    },
    "--of-run": {
        "help": "take only what this run quarantined; by default that of all runs"
    },
    "--copy-from": {"help": "folder of stored tables whose rows to move in"},
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "--mode": {
        "choices": [mode.value for mode in FactWriteMode],
        "help": "fate of the stored facts",
    },
    "--default-category": {
        "default": DEFAULT_CATEGORY,
        "help": "shown where a product has none",
    },
    "--collation": {
        "help": "sort names by this collation, such as UNICODE, not by code point"
    },
    "--strict": {
        **_BOOLEAN_FLAG,
        "help": "fail on a bad row instead of quarantining it",
    },
    "--dry-run": {
        **_BOOLEAN_FLAG,
        "help": "write and check everything, but do not publish",
    },
    "--conserve-energy": {
        **_BOOLEAN_FLAG,
        "help": "share a reading among the rows really sold",
    },
    "--prefer-known-category": {
        **_BOOLEAN_FLAG,
        "help": "skip a new product's rows without category",
    },
    "--literal-text": {
        **_BOOLEAN_FLAG,
        "help": "keep NA, null, None and NaN in text columns as text",
    },
    "--plain-numbers": {
        **_BOOLEAN_FLAG,
        "help": "reject numbers with exponents or spaces",
    },
    "--wide-counts": {
        **_BOOLEAN_FLAG,
        "help": "64-bit counts in the log, for runs of billions of facts",
    },
    "--lines": {
        **_BOOLEAN_FLAG,
        "help": "--input is a Parquet table of numbered CSV lines",
    },
    "--dump": {
        **_BOOLEAN_FLAG,
        "help": "--lake is a Parquet dump with the columns feed and body",
    },
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "folder": {
        "help": "a warehouse, a lake, or the output of an export, dashboard or stream"
    },
    "job": {"choices": list(_STREAM_JOBS), "help": "the table to keep current"},
    "name": {"help": "a name from the list command"},
    "select": {"help": "a SELECT over the published tables"},
}
_CSV_OPTIONS = (
    *("--input", "--sales", "--energy", "--waste"),
    *("--multiline", "--literal-text", "--plain-numbers"),
)
_LAKE_OPTIONS = ("--lake", "--collections", "--format", "--option", "--name-option")
_STAGE_OPTIONS = ("--warehouse", "--stages", "--run")
_PROFILE_OPTIONS = ("--strict", "--conserve-energy", "--prefer-known-category")
_LOAD_OPTIONS = (
    "--warehouse",
    "--sites",
    "--run-id",
    "--mode",
    "--dry-run",
    *_PROFILE_OPTIONS,
)

_commands: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _commands[name] = (handler, options)
        return handler

    return register


def _read_sites(spark: SparkSession, args: Args) -> DataFrame:
    if args.sites.endswith(".csv"):
        return csv_files.read_csv(spark, args.sites, SITE_LOOKUP)
    return spark.read.parquet(args.sites).select(*SITE_LOOKUP.fieldNames())


def _build_delivery(args: Args) -> Delivery:
    paths = {feed.name: path for feed in FEEDS if (path := getattr(args, feed.name))}
    if not args.input and len(paths) < len(FEEDS):
        raise SystemExit("give --input, or all of --sales, --energy and --waste")
    parse_options = Spelling(
        () if args.literal_text else MISSING_TOKENS, args.plain_numbers
    )
    return Delivery(args.input or ".", paths, parse_options, args.multiline)


def _build_lake(spark: SparkSession, args: Args) -> Lake:
    names = {feed.name: name for feed, name in zip(FEEDS, args.collections)}
    if not args.format:
        return Lake(spark, args.lake, names)
    options = dict(option.split("=", 1) for option in args.option)
    return ConnectorLake(
        spark,
        args.lake,
        names,
        format=args.format,
        options=options,
        name_option=args.name_option,
    )


def _build_load_profile(preset: load.LoadProfile, args: Args) -> load.LoadProfile:
    options = vars(args)
    return replace(
        preset,
        mode=FactWriteMode(options.get("mode") or preset.mode),
        strict=options.get("strict", False),
        energy_divisor=(
            None if options.get("conserve_energy") else preset.energy_divisor
        ),
        prefer_known_category=options.get("prefer_known_category", False),
    )


def _print_load_summary(result: load.LoadResult | None, args: Args) -> None:
    if result is None:
        print("This run is already published; nothing was loaded.")
        return
    counts = result.extracted
    verb = "Would load" if vars(args).get("dry_run") else "Loaded"
    print(
        f"Extracted {counts.sales_rows} sales, {counts.energy_rows} energy, {counts.waste_rows} waste."
    )
    print(f"Merged {result.merged_rows} rows; quarantined {result.quarantined}.")
    print(
        f"{verb} {result.facts_loaded} facts; {counts.negative_waste} waste rows were negative."
    )


def _load(
    job: Callable,
    source: object,
    preset: load.LoadProfile,
    spark: SparkSession,
    args: Args,
) -> None:
    warehouse = TableStore(spark, args.warehouse)
    profile = _build_load_profile(preset, args)
    options = {"run_id": args.run_id, "publish": not args.dry_run}
    _print_load_summary(
        job(warehouse, source, _read_sites(spark, args), profile, **options), args
    )


def _save_or_show(result: DataFrame, args: Args) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


@_register_command("create", "--warehouse", "--copy-from", "--wide-counts")
def _create_tables(spark: SparkSession, args: Args) -> None:
    """Create the five warehouse tables if they do not exist."""
    warehouse = create_tables(
        TableStore(spark, args.warehouse), wide_counts=args.wide_counts
    )
    if args.copy_from:
        import_warehouse(warehouse, DataFolder(spark, args.copy_from))


@_register_command("load", *_CSV_OPTIONS, *_LOAD_OPTIONS)
def _load_csv(spark: SparkSession, args: Args) -> None:
    """Clean and join a CSV delivery, and append it to the warehouse."""
    _load(jobs.load_csv, _build_delivery(args), load.CSV_LOAD, spark, args)


@_register_command("land", *_CSV_OPTIONS, "--lines", *_LAKE_OPTIONS)
def _land_csv(spark: SparkSession, args: Args) -> None:
    """Atomically replace the lake's collections with a raw CSV delivery."""
    if args.lines:
        counts = landing.land_lines(
            _build_lake(spark, args), spark.read.parquet(args.input)
        )
    else:
        counts = landing.land_delivery(_build_lake(spark, args), _build_delivery(args))
    for collection, count in counts.items():
        print(f"{collection}: {count} documents")


@_register_command(
    "refresh", *_LAKE_OPTIONS, "--dump", "--literal-text", *_LOAD_OPTIONS
)
def _refresh(spark: SparkSession, args: Args) -> None:
    """Rebuild the facts from the lake, keeping the dimensions and the log."""
    lake = spark.read.parquet(args.lake) if args.dump else _build_lake(spark, args)
    job = partial(jobs.load_lake, literal_text=args.literal_text)
    _load(job, lake, load.LAKE_REFRESH, spark, args)


@_register_command(
    "replay", "--data", "--warehouse", "--sites", "--of-run", "--run-id", "--dry-run"
)
def _replay(spark: SparkSession, args: Args) -> None:
    """Repair quarantined sales from the archived feeds, and load them."""
    job = partial(replay_quarantine, of_run=args.of_run)
    _load(job, DataFolder(spark, args.data).feeds(), REPLAY, spark, args)


@_register_command("upsert", "--data", *_LOAD_OPTIONS)
def _upsert(spark: SparkSession, args: Args) -> None:
    """Upsert the latest rows of the archived feeds into the fact table."""
    _load(
        jobs.load_tables, DataFolder(spark, args.data).feeds(), load.UPSERT, spark, args
    )


@_register_command("backfill", "--data", *_LOAD_OPTIONS)
def _backfill(spark: SparkSession, args: Args) -> None:
    """Backfill the dates covered by the archived feeds."""
    _load(
        jobs.load_tables,
        DataFolder(spark, args.data).feeds(),
        load.BACKFILL,
        spark,
        args,
    )


def _build_staged_load(spark: SparkSession, args: Args) -> StagedLoad:
    warehouse = TableStore(spark, args.warehouse)
    return StagedLoad(
        warehouse, args.stages, args.run, _build_load_profile(load.STAGED_LOAD, args)
    )


@_register_command("stage-extract", *_STAGE_OPTIONS, *_CSV_OPTIONS)
def _stage_extract(spark: SparkSession, args: Args) -> None:
    """First stage of the daily load: read the CSV delivery."""
    _build_staged_load(spark, args).extract(_build_delivery(args))


@_register_command("stage-transform", *_STAGE_OPTIONS, "--conserve-energy")
def _stage_transform(spark: SparkSession, args: Args) -> None:
    """Second stage of the daily load: clean and join."""
    _build_staged_load(spark, args).transform()


@_register_command(
    "stage-load",
    *_STAGE_OPTIONS,
    "--sites",
    "--strict",
    "--prefer-known-category",
    "--dry-run",
)
def _stage_load(spark: SparkSession, args: Args) -> None:
    """Last stage of the daily load: write to the warehouse."""
    _print_load_summary(
        _build_staged_load(spark, args).load(
            _read_sites(spark, args), publish=not args.dry_run
        ),
        args,
    )


@_register_command(
    "increment", *_CSV_OPTIONS, "--warehouse", "--sites", *_PROFILE_OPTIONS
)
def _load_incremental(spark: SparkSession, args: Args) -> None:
    """Incrementally load the files that have arrived since the last run."""
    warehouse = TableStore(spark, args.warehouse)
    profile = _build_load_profile(load.INCREMENTAL_LOAD, args)
    for result in IncrementalLoad(warehouse, _read_sites(spark, args), profile).run(
        _build_delivery(args)
    ):
        _print_load_summary(result, args)


@_register_command("stream", "job", "--inbox", "--output")
def _stream(spark: SparkSession, args: Args) -> None:
    """Update a table from new sales, energy and waste files in the inbox."""
    feeds, job = _STREAM_JOBS[args.job]
    streams = [
        spark.readStream.schema(feed.archive_schema).parquet(
            f"{args.inbox}/{feed.name}"
        )
        for feed in feeds
    ]
    job(*streams, store=TableStore(spark, args.output))


@_register_command("close-matches", "--output")
def _flush_matches(spark: SparkSession, args: Args) -> None:
    """Flush the sales still buffered by the matches stream after its feeds have ended."""
    WasteMatcher(TableStore(spark, args.output)).close()


@_register_command("stream-totals", "--inbox", "--warehouse", "--output")
def _stream_totals(spark: SparkSession, args: Args) -> None:
    """Add new facts from the inbox to the dashboard's monthly totals."""
    facts = spark.readStream.schema(FACT_DAILY.schema).parquet(args.inbox)
    star = DataFolder(spark, args.warehouse).star()._replace(facts=facts)
    current_tables.maintain_dashboard_totals(star, TableStore(spark, args.output))


@_register_command(
    "export", "--warehouse", "--output", "--default-category", "--collation"
)
def _export(spark: SparkSession, args: Args) -> None:
    """Write the sorted CSV extract used by the dashboard."""
    star = DataFolder(spark, args.warehouse).star()
    result = export.export_extract(
        star, args.output, args.default_category, args.collation
    )
    print(f"{result.path}: {result.row_count} rows")


@_register_command("publish", "--warehouse")
def _publish(spark: SparkSession, args: Args) -> None:
    """Replace the star schema in the database that spark.footprint.jdbc.url names."""
    database = get_configured_database(spark)
    if database is None:
        raise SystemExit(f"set {SETTINGS_PREFIX}url to the database to publish to")
    export.publish_star(DataFolder(spark, args.warehouse).star(), database)


@_register_command("dashboard", *_CSV_OPTIONS, "--sites", "--output")
def _dashboard(spark: SparkSession, args: Args) -> None:
    """Run the end-to-end pipeline: create, land, refresh, export, and write the three views."""
    views = export.build_dashboard(
        _build_delivery(args), _read_sites(spark, args), args.output
    )
    print(f"{args.output}/{export.VIEWS_FOLDER}: {views.count()} rows")


@_register_command("deduplicate", "--warehouse")
def _deduplicate(spark: SparkSession, args: Args) -> None:
    """Remove duplicate facts loaded by repeated runs."""
    maintenance.deduplicate_facts(TableStore(spark, args.warehouse))


@_register_command("compact", "--warehouse")
def _compact(spark: SparkSession, args: Args) -> None:
    """Compact every table's files, partitioning the facts by month and day."""
    warehouse = TableStore(spark, args.warehouse)
    for table in warehouse.snapshot().schemas:
        maintenance.compact_table(warehouse, table)


@_register_command("repair-categories", "--warehouse", "--data")
def _repair_categories(spark: SparkSession, args: Args) -> None:
    """Fill missing product categories from the archived waste feed."""
    waste = DataFolder(spark, args.data).feed(WASTE)
    products = maintenance.repair_categories(TableStore(spark, args.warehouse), waste)
    print(f"Repaired {products.filter('repaired').count()} products.")


@_register_command("recover-reports", "--data", "--output")
def _recover_reports(spark: SparkSession, args: Args) -> None:
    """Write the reports that have no matching sale, with recovered sale ids where available."""
    reports = recover_reports(
        DataFolder(spark, args.data).feeds(), TableStore(spark, args.output)
    )
    for status, count in sorted(reports.groupBy("status").count().collect()):
        print(f"{status}: {count} reports")


@_register_command("restate-regions", "--warehouse", "--sites")
def _restate_regions(spark: SparkSession, args: Args) -> None:
    """Update cities and regions from the site lookup."""
    moves = maintenance.restate_regions(
        TableStore(spark, args.warehouse), _read_sites(spark, args)
    )
    print(f"Added {moves.count()} rows to the table region_moves.")


@_register_command("unused", "folder")
def _list_unused_folders(spark: SparkSession, args: Args) -> None:
    """List the folders left by aborted or superseded runs, landings and exports."""
    for root in (args.folder, f"{args.folder}/warehouse", f"{args.folder}/lake"):
        unused = TableStore(spark, root).snapshot().unused_folders()
        for folder in (
            unused
            + Lake(spark, root).unused_folders()
            + files.list_stale_paths(spark, root)
        ):
            print(folder)


@_register_command("sql", "select", "--warehouse", "--save")
def _run_sql(spark: SparkSession, args: Args) -> None:
    """Run SQL on the warehouse, or on the output of a streaming job."""
    _save_or_show(DataFolder(spark, args.warehouse).sql(args.select), args)


@_register_command("query", "name", "--data", "--save")
def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a named report, check, model or simulation."""
    _save_or_show(catalog.all_queries()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footprint_mart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog.all_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    if args.command == "query" and args.name not in catalog.all_queries():
        parser.error(f"there is no query named {args.name}; see the list command")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("footprint_mart").setLevel(logging.INFO)
    handler, _ = _commands[args.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(args.master), args)
    except (ConstraintError, MissingTableError) as error:
        print(f"The run was refused: {error}", file=sys.stderr)
        return 1
    return 0
