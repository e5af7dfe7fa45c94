"""The command line. Each command exits with 1 if its job, or a check that it runs, fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockside.catalog import Catalog
from dockside.feeds import FEEDS
from dockside.functions.dates import today
from dockside.ingestion.job import run_ingestion
from dockside.ingestion.report import IngestionFailed, report_table
from dockside.plans.daily_flow import run_days
from dockside.plans.model import Mode
from dockside.plans.run import ModelJob, select_models
from dockside.quality.declared import GOLD_TESTS, SOURCE_TESTS, log_failures, run_tests
from dockside.quality.freshness import freshness
from dockside.registry import QUERIES
from dockside.session import build_session, run_concurrently
from dockside.settings import Settings
from dockside.sources.files import Location
from dockside.sources.landing import LandingZone
from dockside.sources.table import Table
from dockside.streaming.alert_board import AlertBoard
from dockside.streaming.hourly_scans import HourlyScans
from dockside.streaming.ingest import ShippingIngest
from dockside.streaming.live_rates import LiveRates
from dockside.streaming.stalls import StallAlarms

_TESTS = SOURCE_TESTS | GOLD_TESTS
_STREAMS = {
    "ingest-shipping": ShippingIngest,
    "stock-alerts": AlertBoard,
    "ndd-rates": LiveRates,
    "hourly-scans": HourlyScans,
    "stalled-shipments": StallAlarms,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"dockside {args.command}")
    return args.run(spark, args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load landed files into the raw tables."""
    zones = _get_landing_zones(spark, args)
    lake = Location(spark, args.lake)
    try:
        reports, exit_code = (
            run_ingestion(sorted(args.dates), zones, lake, _build_settings(args)),
            0,
        )
    except IngestionFailed as failure:
        reports, exit_code = failure.reports, 1
    rows = report_table(spark, reports)
    rows.show(len(reports) * len(zones), truncate=False, vertical=True)
    return exit_code


def _flow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load landed files, and carry all that they change through to the gold tables."""
    days = sorted(set(args.dates))
    lake = Location(spark, args.lake)
    warehouses = _read_warehouses(Catalog(spark, args.inputs or args.lake))
    flows = [
        partial(run_days, zone, lake, days, warehouses, _build_settings(args))
        for zone in _get_landing_zones(spark, args)
    ]
    return int(
        not all(
            day.succeeded
            for reports in run_concurrently(spark, flows)
            for day in reports
        )
    )


def _models(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring the bronze, silver and gold tables up to date."""
    inputs = Catalog(spark, args.inputs or args.lake)
    raw_tables = {
        model.reads for model in select_models(args.select) if model.layer == "bronze"
    }
    job = ModelJob(
        lake=Location(spark, args.lake),
        raw={name: inputs.source(name) for name in raw_tables},
        run_date=args.date,
        warehouses=_read_warehouses(inputs),
        settings=_build_settings(args),
    )
    job.run(args.mode, args.select, resume=args.resume)
    job.row_counts(args.select).show(truncate=False)
    return 0


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared tests on the raw and gold tables."""
    inputs = Catalog(spark, args.inputs or args.lake)
    lake = Location(spark, args.lake)
    failed = 0
    for name in args.select:
        rows = inputs.read(name) if name in SOURCE_TESTS else Table(lake / name).read()
        failed += log_failures(name, run_tests(rows, _TESTS[name]))
    print(f"{failed} tests failed")
    return int(failed > 0)


def _freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell whether each raw table's last load is fresh, late or too old."""
    inputs = Catalog(spark, args.inputs or args.lake)
    statuses = []
    for feed in FEEDS:
        check = freshness(
            inputs.feed(feed), datetime.now(UTC), _build_settings(args)
        ).first()
        age = (
            "never loaded"
            if check.age_hours is None
            else f"{check.age_hours:.1f} hours old"
        )
        print(f"{feed.table}: {check.status} ({age})")
        statuses.append(check.status)
    return int("ERROR" in statuses)


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named report, check or model on a data folder."""
    _output_result(QUERIES[args.name](spark, args.data), args)
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a Spark SQL query, with each table of a data folder as a view of its name."""
    Catalog(spark, args.data).create_views()
    _output_result(spark.sql(args.statement), args)
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Start or resume a streaming job."""
    job = _STREAMS[args.name](Location(spark, args.output), _build_settings(args))
    job.start(
        Location(spark, args.inbox), args.every, args.max_files
    ).awaitTermination()
    return 0


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _get_landing_zones(
    spark: SparkSession, args: argparse.Namespace
) -> list[LandingZone]:
    feeds = (feed for feed in FEEDS if not args.feed or feed.name in args.feed)
    return [
        LandingZone(Location(spark, args.landing) / feed.name, feed) for feed in feeds
    ]


def _read_warehouses(inputs: Catalog) -> DataFrame | None:
    return inputs.read("warehouse_master") if inputs.has("warehouse_master") else None


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{setting.name: getattr(args, setting.name) for setting in fields(Settings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    settings, lake, inputs, landing, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    group = settings.add_argument_group("settings")
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        usual = setting.default
        group.add_argument(
            flag, type=setting.type, default=usual, help="default: %(default)s"
        )
    lake.add_argument("--lake", required=True, help="folder of the stored tables")
    inputs.add_argument(
        "--inputs", help="folder of the raw and master tables; default: the lake"
    )
    landing.add_argument(
        "--landing", required=True, help="folder with one subfolder per feed"
    )
    landing.add_argument("--feed", nargs="+", choices=[feed.name for feed in FEEDS])
    landing.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        default=[today()],
        help="default: today",
    )
    result.add_argument(
        "--data", required=True, help="a lake, or a folder of Parquet inputs"
    )
    result.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )

    parser = argparse.ArgumentParser("dockside", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_ingest, landing, lake, settings)
    command(_flow, landing, lake, inputs, settings)

    models = command(_models, lake, inputs, settings)
    models.add_argument(
        "--date", type=date.fromisoformat, default=today(), help="default: today"
    )
    models.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.DAILY)
    models.add_argument(
        "--select", nargs="+", default=[], help="model, layer or feed names"
    )
    models.add_argument(
        "--resume", action="store_true", help="skip what this run has finished"
    )

    test = command(_test, lake, inputs)
    test.add_argument("--select", nargs="+", choices=list(_TESTS), default=list(_TESTS))

    command(_freshness, lake, inputs, settings)
    command(_sql, result).add_argument("statement")
    query = command(_query, result)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )

    stream = command(_stream, settings)
    stream.add_argument("name", choices=list(_STREAMS))
    stream.add_argument(
        "--inbox", required=True, help="folder in which the input files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoint"
    )
    stream.add_argument(
        "--every", help="interval such as '1 minute'; default: catch up and stop"
    )
    stream.add_argument("--max-files", type=int, help="most files to read in one batch")
    return parser
