"""Continuous ingestion of carrier files."""

from functools import partial

from pyspark.sql import DataFrame

from dockside.feeds import SHIPPING
from dockside.operators.latest import get_latest_per_key
from dockside.operators.upsert import upsert_if_newer
from dockside.session import run_concurrently
from dockside.sources.files import Location
from dockside.sources.landing import (
    LandingZone,
    parse_for_loading,
    get_rejected_lines,
    get_valid_records,
)
from dockside.sources.layout import PartitionLayout
from dockside.sources.scratch import stage
from dockside.sources.table import Table
from dockside.streaming.job import StreamJob


class ShippingIngest(StreamJob):
    """Upserts the latest scan per shipment and order from incoming JSON files.

    Files can arrive out of order, so a stored scan is only replaced by a newer one.
    """

    feed = SHIPPING
    columns = SHIPPING.fields

    @property
    def scans(self) -> Table:
        """One row per shipment and order."""
        return self._table("scans", SHIPPING.recency, ids=["shipment_id"])

    @property
    def quarantine(self) -> Table:
        """Malformed lines, partitioned by batch ID."""
        return Table(self.folder / "tables/quarantine", PartitionLayout("batch_id"))

    def result(self) -> DataFrame:
        return self.scans.read()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return parse_for_loading(stream_df, SHIPPING)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rejected_df = get_rejected_lines(batch).selectExpr(
            "*", f"bigint({batch_id}) AS batch_id"
        )
        write_quarantine = partial(
            self.quarantine.replace_partitions, rejected_df, [f"batch_id={batch_id}"]
        )
        run_concurrently(
            self.folder.spark,
            [write_quarantine, partial(self._store, get_valid_records(batch))],
        )

    def _store(self, valid_df: DataFrame) -> None:
        key, order_by = SHIPPING.key, [SHIPPING.recency]
        latest_df = get_latest_per_key(
            valid_df.selectExpr(*self.columns), key, order_by
        )
        upsert_if_newer(self.scans, stage(latest_df), key, order_by)

    def _arrivals(
        self, input_dir: Location, max_files_per_batch: int | None = None
    ) -> DataFrame:
        return LandingZone(input_dir, SHIPPING).stream_lines(max_files_per_batch)
