"""The command line: `python -m barlake <command> ...`, or the same arguments after spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.assistant.read_only import StatementFailed, StatementRefused, run_statement
from barlake.defaults import LOAD_TIME
from barlake.plans.corrections import apply_corrections
from barlake.plans.evening import run_evening
from barlake.plans.load import RowsRejected, build_load_report, run_load
from barlake.plans.repairs import repair_from_provider
from barlake.plans.weekday_loads import run_weekday_loads
from barlake.quality.integrity import build_integrity_report
from barlake.session import build_session
from barlake.sources.folders import Folders
from barlake.sources.inputs import read_bars, read_tickers
from barlake.sources.lease import Busy, LeaseLost
from barlake.sources.provider_files import import_files
from barlake.sources.scratch import new_scratch_path
from barlake.sources.table import UnfinishedWrite
from barlake.sources.warehouse import MIN_BUCKETS, Warehouse
from barlake.streaming.deliveries import read_landing_stream
from barlake.streaming.ingest import ingest

QUERY_PACKAGES = (
    "plans",
    "analytics",
    "quality",
    "features",
    "models",
    "monitoring",
    "assistant",
    "streaming",
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and show its result or write it to --out. Returns the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.run(_open(spark, args) if "warehouse" in args else spark, args)
    except (
        Busy,
        FileNotFoundError,
        LeaseLost,
        RowsRejected,
        StatementRefused,
        StatementFailed,
        UnfinishedWrite,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of all `queries` modules, by name."""
    modules = [
        import_module(f"barlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open(spark: SparkSession, args: Arguments) -> Warehouse:
    """A mistyped folder must not pass for an empty warehouse, which a load would fill with all history."""
    warehouse = Warehouse(spark, args.warehouse, getattr(args, "buckets", MIN_BUCKETS))
    if args.run is not _init and not Folders(spark, warehouse.root).exists(
        warehouse.calendar.path
    ):
        raise FileNotFoundError(
            f"there is no warehouse in {warehouse.root}; create one with init"
        )
    return warehouse


def _init(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Create the missing tables and calendar days; stored rows are left alone."""
    warehouse.set_up()
    if args.import_from:
        spark = warehouse.spark
        warehouse.import_tables(
            read_tickers(spark, args.import_from), read_bars(spark, args.import_from)
        )
    return warehouse.row_counts()


def _rebuild(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Discard all tickers and bars, and seed the calendar anew."""
    warehouse.rebuild(discard_all_rows=args.discard_all_rows)
    return warehouse.row_counts()


def _load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Bring every watched symbol up to the run day."""
    if args.downloads:
        staging = new_scratch_path(warehouse.spark, "import")
        landed = import_files(warehouse.spark, args.downloads, staging).landed_rows()
        print(
            f"unreadable lines and failed files are listed in {staging}",
            file=sys.stderr,
        )
    else:
        landed = _read_landed_bars(warehouse, args)
    run_at = datetime.combine(args.run_day, LOAD_TIME)
    run_load(
        warehouse, _read_watchlist(warehouse, args), landed, run_at, strict=args.strict
    )
    return build_load_report(warehouse, run_at).orderBy("symbol")


def _evening(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load, predict with the live models, and put each user's notification in the outbox."""
    versions = warehouse.spark.read.schema(schemas.MODEL_VERSIONS_SCHEMA).parquet(
        args.versions
    )
    lookups = warehouse.spark.read.schema(schemas.PRICE_LOOKUPS_SCHEMA).parquet(
        args.lookups
    )
    run_at = datetime.combine(args.run_day, LOAD_TIME)
    return run_evening(
        warehouse,
        _read_watchlist(warehouse, args),
        _read_landed_bars(warehouse, args),
        versions,
        lookups,
        run_at,
    )


def _catch_up(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run the evening loads of a span of weekdays in order, retrying each if it fails."""
    run_weekday_loads(
        warehouse,
        _read_watchlist(warehouse, args),
        _read_landed_bars(warehouse, args),
        args.first,
        args.last,
    )
    return (
        warehouse.load_outcomes.read(args.first, args.last)
        .groupBy("run_at", "status")
        .count()
        .orderBy("run_at")
    )


def _ingest(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load the files that have landed since the last time."""
    landing = read_landing_stream(
        warehouse.spark, args.landing, schemas.RAW_BARS_SCHEMA
    )
    ingest(
        landing,
        warehouse,
        _read_watchlist(warehouse, args),
        datetime.combine(args.run_day, LOAD_TIME),
        args.state,
    )
    return warehouse.row_counts()


def _correct(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Upsert corrected bars."""
    apply_corrections(
        warehouse,
        warehouse.spark.read.schema(schemas.CORRECTIONS_SCHEMA).parquet(
            args.corrections
        ),
    )
    return warehouse.applied_corrections.read().groupBy("outcome").count()


def _repair(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Fill holes and replace restated bars from what the provider sent late."""
    return repair_from_provider(warehouse, _read_landed_bars(warehouse, args))


def _compact(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Merge the small files that loads have left in the fact table."""
    warehouse.compact()
    return warehouse.row_counts()


def _check(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Count the stored rows that break each constraint."""
    return build_integrity_report(*warehouse.star().values())


def _sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Check one statement against the read-only policy and run it."""
    return run_statement(
        warehouse.spark, warehouse.star(), args.statement, today=args.today
    )


def _import_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage the bars in a folder of comma-separated downloads, and report on each file."""
    return import_files(spark, args.downloads, args.staging).files


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return discover_queries()[args.name](spark, args.data_dir)


def _read_watchlist(warehouse: Warehouse, args: Arguments) -> DataFrame:
    reader = warehouse.spark.read.schema(schemas.WATCHLIST_SCHEMA)
    is_csv = args.watchlist.endswith(".csv")
    return (
        reader.csv(args.watchlist, header=True, enforceSchema=False)
        if is_csv
        else reader.parquet(args.watchlist)
    )


def _read_landed_bars(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return warehouse.spark.read.schema(schemas.RAW_BARS_SCHEMA).parquet(args.landed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="A warehouse of daily price bars on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, on_warehouse: bool = True, loads: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument(
            "--out", help="write the whole result to this new folder as Parquet"
        )
        options.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="otherwise print this many rows",
        )
        if on_warehouse:
            options.add_argument("warehouse", help="the warehouse's folder")
        if loads:
            options.add_argument(
                "--watchlist",
                required=True,
                help="symbols and names, as Parquet or a .csv file",
            )
        return options

    day = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
    landed = {"help": "the provider's rows, as Parquet"}
    downloads = {
        "help": "a folder with one subfolder of comma-separated files per symbol"
    }

    options = command(_init)
    options.add_argument(
        "--buckets",
        type=int,
        default=MIN_BUCKETS,
        help="about one per gigabyte of bars expected",
    )
    options.add_argument(
        "--import-from",
        metavar="DATA_DIR",
        help="also store this folder's tickers and bars",
    )
    command(_rebuild).add_argument(
        "--discard-all-rows", action="store_true", required=True
    )

    options = command(_load, loads=True)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--landed", **landed)
    source.add_argument("--downloads", **downloads)
    options.add_argument("--run-day", **day)
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail, writing nothing, if any row is refused",
    )

    options = command(_evening, loads=True)
    options.add_argument("--landed", required=True, **landed)
    options.add_argument(
        "--versions", required=True, help="the register of model versions, as Parquet"
    )
    options.add_argument(
        "--lookups", required=True, help="the log of price lookups, as Parquet"
    )
    options.add_argument("--run-day", **day)

    options = command(_catch_up, loads=True)
    options.add_argument("--landed", required=True, **landed)
    options.add_argument("--first", **day)
    options.add_argument("--last", **day)

    options = command(_ingest, loads=True)
    options.add_argument(
        "--landing",
        required=True,
        help="the folder that Parquet files of provider rows land in",
    )
    options.add_argument(
        "--state",
        required=True,
        help="the folder in which the stream keeps its progress",
    )
    options.add_argument("--run-day", **day)

    command(_correct).add_argument(
        "--corrections", required=True, help="the corrected bars, as Parquet"
    )
    command(_repair).add_argument("--landed", required=True, **landed)
    command(_compact)
    command(_check)

    options = command(_sql)
    options.add_argument("statement")
    options.add_argument(
        "--today",
        **day | {"required": False},
        help="the day that CURRENT_DATE stands for",
    )

    options = command(_import_files, on_warehouse=False)
    options.add_argument("downloads", **downloads)
    options.add_argument(
        "staging", help="a new folder for the bars, the unreadable lines and the report"
    )

    options = command(_query, on_warehouse=False)
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options.add_argument("data_dir")
    return parser
