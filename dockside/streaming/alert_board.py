"""A streaming job that maintains a table of active low-stock alerts."""

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.stock import NO_ALERT
from dockside.models.alerts import ALERT_KEY, build_low_stock_alerts
from dockside.models.silver_stock import (
    LATEST_SNAPSHOT_ORDER,
    clean_stock_records,
    drop_null_keys,
)
from dockside.operators.latest import get_latest_with_aggregates, with_normalized_ids
from dockside.operators.upsert import replace_keys
from dockside.sources.table import Table
from dockside.streaming.job import StreamJob

_ALERT_COLUMNS = (
    "alert_tier",
    "units_available",
    "suggested_reorder_qty",
    "revenue_at_risk",
)


class AlertBoard(StreamJob):
    """Computes alerts from each position's latest snapshot in a stream of raw stock records.

    A position that returns to OK is deleted from the alerts table, but its record stays in Spark's
    state store, so an older snapshot cannot reactivate the alert.
    """

    feed = STOCK
    columns = (*STOCK.fields, "_ingested_at")

    @property
    def board(self) -> Table:
        """Active alerts: one row per stock position in the CRITICAL, WARNING or WATCH tier."""
        return self._table("board", by_period_of=None, ids=STOCK.ids)

    def result(self) -> DataFrame:
        return self.board.read()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        stock_df = with_normalized_ids(drop_null_keys(stream_df), STOCK.ids)
        return get_latest_with_aggregates(stock_df, STOCK.ids, LATEST_SNAPSHOT_ORDER)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        replace_keys(self.board, batch.select(*STOCK.ids), self._alerts(batch))

    def _alerts(self, stock_df: DataFrame) -> DataFrame:
        alerts_df = build_low_stock_alerts(
            clean_stock_records(stock_df), settings=self.settings
        )
        return alerts_df.filter(f"alert_tier != '{NO_ALERT}'").selectExpr(
            *ALERT_KEY, *_ALERT_COLUMNS
        )
