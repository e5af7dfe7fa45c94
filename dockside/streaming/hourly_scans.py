"""Distinct scans per hour, carrier and status, to detect exception spikes and inactive carriers."""

from pyspark.sql import DataFrame

from dockside.feeds import SHIPPING
from dockside.functions.dates import MICROS_PER_HOUR, micros_between, utc_hour
from dockside.functions.expressions import alias_exprs
from dockside.functions.text import SHIPMENT_STATUSES, normalize_columns, normalize_code
from dockside.operators.upsert import upsert
from dockside.sources.table import Table
from dockside.streaming.job import StreamJob

# A valid scan's event time is at most this many hours before (late) or after (early) ingestion.
MAX_HOURS_LATE = 168
MAX_HOURS_EARLY = 24

_KEY = ("hour_start", "carrier_id", "shipment_status_normalized")


class HourlyScans(StreamJob):
    """Deduplicates and counts valid scans from a stream of raw scans in ingestion order.

    A scan stays in Spark's state store only as long as a valid duplicate can still arrive.
    """

    feed = SHIPPING
    columns = (
        "shipment_id",
        "carrier_id",
        "shipment_status",
        "event_timestamp",
        "_ingested_at",
    )

    @property
    def counts(self) -> Table:
        """Scan counts per hour, carrier and status. Its metadata holds the last merged batch ID."""
        return self._table("counts", "hour_start")

    def result(self) -> DataFrame:
        return self.counts.read()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        delay = micros_between("event_timestamp", "_ingested_at")
        min_delay = -MAX_HOURS_EARLY * MICROS_PER_HOUR
        max_delay = MAX_HOURS_LATE * MICROS_PER_HOUR
        valid_df = stream_df.filter(
            f"shipment_id IS NOT NULL AND {delay} BETWEEN {min_delay} AND {max_delay}"
        )
        scans_df = valid_df.selectExpr(
            *normalize_columns(["shipment_id", "carrier_id"]),
            "event_timestamp",
            f"{normalize_code('shipment_status', SHIPMENT_STATUSES)} AS shipment_status_normalized",
        )
        # Clock skew can push the watermark ahead, so its delay must cover both tolerances.
        watermark_delay = f"{MAX_HOURS_LATE + MAX_HOURS_EARLY + 1} hours"
        # Unlike dropDuplicates, an aggregation deduplicates before the shuffle. current_timestamp()
        # is constant within a micro-batch, so a scan is new if it has only one `seen_at` value.
        return (
            scans_df.withWatermark("event_timestamp", watermark_delay)
            .selectExpr("*", "current_timestamp() AS seen_at")
            .groupBy(*scans_df.columns)
            .agg(*alias_exprs(is_new="min(seen_at) = max(seen_at)"))
            .filter("is_new")
        )

    def condense(self, changes_df: DataFrame) -> DataFrame:
        hourly_df = changes_df.selectExpr(
            "*", f"{utc_hour('event_timestamp')} AS hour_start"
        )
        return hourly_df.groupBy(*_KEY).agg(*alias_exprs(scans="count(*)"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.counts.recover()
        if not stored or stored.notes["batch_id"] != batch_id:
            upsert(
                self.counts.noting(batch_id=batch_id),
                batch,
                _KEY,
                combine=_merge_scan_counts,
            )


def _merge_scan_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        stored.unionByName(batch).groupBy(*_KEY).agg(*alias_exprs(scans="sum(scans)"))
    )
