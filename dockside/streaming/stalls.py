"""Alerts for shipments that become inactive before reaching a terminal status."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from dockside.feeds import SHIPPING
from dockside.functions.dates import MICROS_PER_HOUR
from dockside.functions.delivery import HAS_TERMINAL_STATUS
from dockside.functions.expressions import all_not_null, alias_exprs
from dockside.functions.text import SHIPMENT_STATUSES, normalize_columns, normalize_code
from dockside.operators.upsert import replace_keys
from dockside.operators.windows import OrderedGroups, lead_row
from dockside.sources.scratch import stage, stage_with_metrics
from dockside.sources.table import Table
from dockside.streaming.job import StreamJob

MAX_INACTIVE_HOURS = 72

_SCAN_KEY = ("shipment_id", "scanned_at")


class StallAlarms(StreamJob):
    """Detects inactivity gaps after non-terminal scans in an unordered stream of raw scans.

    A late scan can fall into any earlier gap, so all scan times are retained, as table rows rather
    than one array per shipment. The job's clock is the maximum ingestion time seen so far.
    """

    feed = SHIPPING
    columns = ("shipment_id", "shipment_status", "event_timestamp", "_ingested_at")

    @property
    def scans(self) -> Table:
        """State table holding each distinct scan and the time of the shipment's next scan."""
        return self._table("scans", "scanned_at", ids=["shipment_id"])

    @property
    def alarms(self) -> Table:
        """One row per stall: `shipment_id`, `silent_since` and `resumed_at`.

        The table metadata holds the job's clock.
        """
        return self._table("alarms", "silent_since", ids=["shipment_id"])

    def result(self) -> DataFrame:
        return self.alarms.read()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            *normalize_columns(["shipment_id"]),
            "event_timestamp AS scanned_at",
            f"{normalize_code('shipment_status', SHIPMENT_STATUSES)} AS shipment_status_normalized",
            "unix_micros(_ingested_at) AS loaded",
        )

    def condense(self, changes_df: DataFrame) -> DataFrame:
        agg_exprs = alias_exprs(
            is_final=f"bool_or({HAS_TERMINAL_STATUS})", loaded="max(loaded)"
        )
        return changes_df.groupBy(*_SCAN_KEY).agg(*agg_exprs)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        by_shipment_df = batch.groupBy("shipment_id").agg(
            *alias_exprs(loaded="max(loaded)")
        )
        shipments_df, metrics = stage_with_metrics(by_shipment_df, loaded="max(loaded)")
        incoming_df = batch.filter(all_not_null(*_SCAN_KEY)).selectExpr(
            *_SCAN_KEY, "is_final", "timestamp(NULL) AS next_scanned_at"
        )
        scans_table = replace_keys(
            self.scans,
            shipments_df.drop("loaded"),
            incoming_df,
            _recompute_next_scan_times,
        )

        # Shipments with no new scans can also time out as the clock advances.
        stored = self.alarms.recover()
        prev_clock = stored.notes["clock"] if stored else 0
        clock = max(prev_clock, metrics["loaded"] or 0)
        recent_df = scans_table.read(
            scans_table.partitions(since=_get_stall_cutoff_date(prev_clock))
        )
        timed_out_df = recent_df.filter(
            f"{_build_stalled_condition(clock)} AND NOT {_build_stalled_condition(prev_clock)}"
        )
        affected_keys_df = stage(
            timed_out_df.select("shipment_id")
            .union(shipments_df.drop("loaded"))
            .distinct()
        )
        stalls_df = scans_table.lookup(affected_keys_df).filter(
            _build_stalled_condition(clock)
        )
        alerts_df = stalls_df.select(*_SCAN_KEY, "next_scanned_at").toDF(
            "shipment_id", "silent_since", "resumed_at"
        )
        replace_keys(
            self.alarms.noting(clock=clock), affected_keys_df, stage(alerts_df)
        )


def _recompute_next_scan_times(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    combined_df = stored.unionByName(arrived)
    scans_df = combined_df.groupBy(*_SCAN_KEY).agg(
        *alias_exprs(is_final="bool_or(is_final)")
    )
    shipment_window = OrderedGroups.sized_on(
        combined_df, ["shipment_id"], ["scanned_at"]
    )
    with_next_df = shipment_window.annotate(scans_df, next=lead_row("scanned_at"))
    return with_next_df.selectExpr(
        *scans_df.columns, "next.scanned_at AS next_scanned_at"
    )


def _build_stalled_condition(clock_micros: int) -> str:
    gap_expr = f"coalesce(unix_micros(next_scanned_at), {clock_micros}) - unix_micros(scanned_at)"
    return f"(NOT is_final AND {gap_expr} > {MAX_INACTIVE_HOURS * MICROS_PER_HOUR})"


def _get_stall_cutoff_date(clock_micros: int) -> date:
    return date(1970, 1, 1) + timedelta(
        microseconds=clock_micros, hours=-MAX_INACTIVE_HOURS
    )
