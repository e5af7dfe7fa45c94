"""Materialized models for the stock feed: bronze, silver and alerts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.models.alerts import ALERT_KEY, diff_alerts, build_low_stock_alerts
from dockside.models.bronze import select_top_ranked, rank_stock_records
from dockside.models.silver_stock import (
    clean_stock_records,
    silver_stock,
    deduplicate_key_variants,
)
from dockside.operators.latest import get_latest_per_key
from dockside.operators.upsert import replace_keys, upsert
from dockside.plans.model import (
    DailyBatchModel,
    Model,
    drop_metadata_columns,
    keep_trusted,
)
from dockside.sources.scratch import stage
from dockside.sources.table import StoredTable, Table


class BronzeStock(Model):
    """Raw stock records. A full refresh ranks them all; other modes keep only rank 1 per key."""

    name = "bronze_stock"
    layer = "bronze"
    feed = STOCK
    reads = STOCK.table
    partitioned_by = "stock_snapshot_date"

    def _refresh(self, table: Table) -> StoredTable:
        ranked = rank_stock_records(self.upstream.read())
        return table.overwrite(self._stamped(ranked), gather=False)

    def _create(self, table: Table) -> StoredTable:
        latest = rank_stock_records(self.upstream.read()).filter("_row_num = 1")
        return table.overwrite(self._stamped(latest), gather=False)

    def _update(self, table: Table) -> StoredTable:
        recent_records = self._recent("_ingestion_date", self.settings.lookback_days)
        batch = stage(self._first_per_key(recent_records))
        return upsert(table, batch, STOCK.key, partial(keep_trusted, STOCK))

    def _restate(self, table: Table, since: date) -> StoredTable:
        changed_keys = stage(
            self.upstream.since("_ingestion_date", since).select(*STOCK.key).distinct()
        )
        latest = self._first_per_key(self.upstream.lookup(changed_keys))
        return replace_keys(table, changed_keys, latest, gather=False)

    def _first_per_key(self, records: DataFrame) -> DataFrame:
        latest = get_latest_per_key(records, STOCK.key, STOCK.trusted_by)
        return self._stamped(latest.selectExpr("*", "1 AS _row_num"))


class SilverStock(DailyBatchModel):
    """Cleaned snapshots. The lookback uses snapshot date, so older corrections need restating."""

    name = "silver_stock"
    layer = "silver"
    feed = STOCK
    reads = BronzeStock.name
    partitioned_by = dated_by = "stock_snapshot_date"

    def _derive(self, df: DataFrame) -> DataFrame:
        candidates = select_top_ranked(df, STOCK)
        if "_row_num" in df.columns:
            return self._stamped(
                clean_stock_records(deduplicate_key_variants(candidates))
            )
        return self._stamped(silver_stock(candidates))

    def _update(self, table: Table) -> StoredTable:
        records = self._recent("stock_snapshot_date", self.settings.lookback_days)
        return upsert(table, stage(self._derive(records)), STOCK.key)


class LowStockAlerts(DailyBatchModel):
    """Low-stock alerts. Daily runs leave earlier alerts unchanged; a restatement corrects them."""

    name = "low_stock_alerts"
    layer = "gold"
    feed = STOCK
    reads = SilverStock.name
    partitioned_by = "alert_date"
    dated_by = "stock_snapshot_date"

    def correct(self, snapshots: DataFrame) -> DataFrame:
        """Recompute alerts for these silver rows only; return those added, changed or removed."""
        keys = snapshots.selectExpr(*STOCK.key).toDF(*ALERT_KEY)
        alerts = self._derive(snapshots)
        existing_alerts = self.table.recover().lookup(keys)
        changes = stage(
            diff_alerts(
                drop_metadata_columns(existing_alerts), drop_metadata_columns(alerts)
            )
        )
        replace_keys(self.table, keys, alerts)
        return changes

    def _derive(self, df: DataFrame) -> DataFrame:
        return self._stamped(build_low_stock_alerts(df, self.warehouses, self.settings))

    def _update(self, table: Table) -> StoredTable:
        snapshots = self._recent(
            "stock_snapshot_date", self.settings.alert_lookback_days
        )
        return upsert(table, stage(self._derive(snapshots)), ALERT_KEY)
