"""Entry points that replay a data folder through each streaming job, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from dockside.catalog import Catalog
from dockside.feeds import SHIPPING
from dockside.sources.scratch import create_scratch_folder
from dockside.streaming.alert_board import AlertBoard
from dockside.streaming.hourly_scans import HourlyScans
from dockside.streaming.ingest import ShippingIngest
from dockside.streaming.job import StreamJob
from dockside.streaming.live_rates import LiveRates
from dockside.streaming.replay import (
    estimate_stream_partitions,
    replay_files,
    replay_loads,
)
from dockside.streaming.stalls import StallAlarms


def stream_ingest_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest carrier files as they arrive, keeping the latest scan per shipment and order."""
    archive_df = Catalog(spark, data_dir).read(SHIPPING.archive)
    return replay_files(
        ShippingIngest(create_scratch_folder(spark, "stream")), archive_df
    )


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the active low-stock alerts as records and corrections stream in."""
    return _run_replay(AlertBoard, Catalog(spark, data_dir))


def stream_ndd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain next-day delivery rates, counting only each shipment's latest status."""
    return _run_replay(LiveRates, Catalog(spark, data_dir))


def stream_hourly_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct scans per event hour, carrier and status."""
    return _run_replay(HourlyScans, Catalog(spark, data_dir))


def stream_stalled_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a shipment in a non-terminal status has no scans for over three days."""
    return _run_replay(StallAlarms, Catalog(spark, data_dir))


def _run_replay(kind: type[StreamJob], catalog: Catalog) -> DataFrame:
    raw_df = catalog.feed(kind.feed)
    job = kind(
        create_scratch_folder(catalog.spark, "stream"),
        partitions=estimate_stream_partitions(raw_df),
    )
    return replay_loads(job, raw_df)
