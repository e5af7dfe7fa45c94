"""Next-day delivery rates, updated incrementally from the scan stream."""

from pyspark.sql import DataFrame

from dockside.feeds import SHIPPING
from dockside.functions.delivery import IS_NEXT_DAY
from dockside.functions.text import normalize_columns
from dockside.models.delivery_rates import build_delivery_rates
from dockside.models.silver_shipping import clean_shipping_scans, deduplicate_scans
from dockside.operators.joins import anti_join
from dockside.operators.latest import get_latest_per_key_unskewed
from dockside.operators.upsert import replace_keys, upsert
from dockside.sources.scratch import stage, stage_all
from dockside.sources.source import DataFrameSource
from dockside.sources.table import Table
from dockside.streaming.job import StreamJob

_SHIPMENT_KEY = ["shipment_id"]
_LANE_KEY = ("warehouse_id", "carrier_id", "region")
_MEASURES = (
    "ndd_total",
    "ndd_on_time_count",
    "ndd_late_count",
    "ndd_exception_count",
    "ndd_success_rate_pct",
    "ndd_performance_tier",
)


class LiveRates(StreamJob):
    """Computes delivery rates from the latest scan per shipment in a stream of raw scans.

    Rates are recomputed for every group in which a shipment was added, updated or removed.
    """

    feed = SHIPPING
    columns = (*SHIPPING.fields, "_ingested_at")

    @property
    def shipments(self) -> Table:
        """State table holding the latest scan per shipment."""
        return self._table("shipments", "ship_date", ids=_SHIPMENT_KEY)

    @property
    def rates(self) -> Table:
        """One row per ship date, warehouse, carrier and region."""
        return self._table("rates", "ship_date")

    def result(self) -> DataFrame:
        return self.rates.read()

    def condense(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate_scans(changes_df)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.shipments.recover() or DataFrameSource(batch.limit(0))
        batch_keys_df = batch.select(*_SHIPMENT_KEY)
        versions_df = stage(stored.lookup(batch_keys_df).unionByName(batch))
        latest_df, affected_groups_df = stage_all(
            get_latest_per_key_unskewed(
                versions_df, _SHIPMENT_KEY, SHIPPING.trusted_by, series=_SHIPMENT_KEY
            ),
            versions_df.selectExpr(
                "ship_date", *normalize_columns(_LANE_KEY)
            ).distinct(),
        )
        unchanged_df = anti_join(
            stored.lookup(affected_groups_df, ids=_LANE_KEY), batch_keys_df
        )
        # Write rates first: a retried batch needs the old state to find shipments' previous groups.
        replace_keys(
            self.rates,
            affected_groups_df,
            self._scored(unchanged_df.unionByName(latest_df)),
        )
        upsert(self.shipments, latest_df, _SHIPMENT_KEY)

    def _scored(self, scans_df: DataFrame) -> DataFrame:
        rates_df = build_delivery_rates(
            clean_shipping_scans(scans_df).filter(IS_NEXT_DAY), self.settings
        )
        return rates_df.select("ship_date", *_LANE_KEY, *_MEASURES)
