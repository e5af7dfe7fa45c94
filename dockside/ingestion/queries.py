"""Queries that replay ingestion on a data folder, writing files and tables to scratch space."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockside.catalog import Catalog
from dockside.feeds import FEEDS, SHIPPING, STOCK, Feed
from dockside.ingestion.drift import schema_drift
from dockside.ingestion.drill import interrupt_run
from dockside.operators.joins import union_all
from dockside.reports.audit import build_audit_trail
from dockside.session import run_concurrently
from dockside.sources.archive import FILE_ID_EXPR, FOLDER_DATE_EXPR
from dockside.sources.files import Location
from dockside.sources.landing import LandingZone, scan
from dockside.sources.layout import PartitionLayout
from dockside.sources.scratch import create_scratch_folder
from dockside.sources.table import Table

# Scan event fields that the fixed shipping schema ignores, plus those that identify a scan.
_SCAN_DETAILS = (
    "shipment_id string, order_id string, event_timestamp timestamp, units_shipped int, "
    "shipping_cost double, dest_region string, scan struct<hub: string, attempt: int>, "
    "driver_note string"
)


def scan_stock_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed stock exports, skipping files with an invalid header."""
    return _scan_feed(Catalog(spark, data_dir), STOCK)


def scan_shipping_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed carrier events, ignoring fields that aren't in the schema."""
    return _scan_feed(Catalog(spark, data_dir), SHIPPING)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines to a quarantine table with their source file and rejection reason."""
    rejected = _inspect_archived_files(
        Catalog(spark, data_dir), lambda zone: scan(zone).rejected
    )
    table = Table(
        create_scratch_folder(spark, "lake") / "quarantine",
        PartitionLayout("folder_date"),
    )
    return table.overwrite(rejected).read()


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, dropped, renamed or reordered columns for each landed file."""
    return _inspect_archived_files(Catalog(spark, data_dir), schema_drift)


def _scan_feed(catalog: Catalog, feed: Feed) -> DataFrame:
    return scan(catalog.landing_zone(feed)).records.selectExpr(
        FOLDER_DATE_EXPR, *feed.fields
    )


def _inspect_archived_files(
    catalog: Catalog, inspect: Callable[[LandingZone], DataFrame]
) -> DataFrame:
    def inspect_feed(feed: Feed) -> DataFrame:
        source_columns = (f"'{feed.name}' AS feed", FOLDER_DATE_EXPR, FILE_ID_EXPR)
        return (
            inspect(catalog.landing_zone(feed))
            .selectExpr(*source_columns, "*")
            .drop("source_file")
        )

    return union_all(
        run_concurrently(catalog.spark, [partial(inspect_feed, feed) for feed in FEEDS])
    )
