"""Catalog for looking up a data folder's tables by name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType

from dockside.feeds import (
    DATE,
    FEEDS,
    INTEGER,
    MONEY,
    SHIPPING,
    STOCK,
    TEXT,
    TIMESTAMP,
    Feed,
    build_schema,
)
from dockside.functions.dates import days_before, today
from dockside.functions.text import normalize_columns
from dockside.models.alerts import build_low_stock_alerts
from dockside.models.delivery_rates import build_delivery_rates
from dockside.models.silver_shipping import daily_demand, order_lines, silver_shipping
from dockside.models.silver_stock import (
    clean_stock_records,
    get_current_records,
    drop_null_keys,
    silver_stock,
)
from dockside.operators.joins import build_pushdown_filter, semi_join
from dockside.operators.latest import get_latest_per_key
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.archive import ARCHIVE_SCHEMA, restore_landing_zone
from dockside.sources.files import Location
from dockside.sources.landing import LandingZone
from dockside.sources.scratch import stage
from dockside.sources.source import DataFrameSource, Source
from dockside.sources.splits import read_parquet
from dockside.sources.table import StoredTable, Table

INPUT_SCHEMAS = {
    **{feed.table: feed.raw_schema for feed in FEEDS},
    **{feed.archive: ARCHIVE_SCHEMA for feed in FEEDS},
    "warehouse_master": build_schema(
        warehouse_id=TEXT, warehouse_name=TEXT, region=TEXT
    ),
    "product_master": build_schema(
        sku_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        supplier_id=TEXT,
        unit_weight_kg=DoubleType(),
        replaced_by=TEXT,
    ),
    "customer_accounts": build_schema(
        customer_id=TEXT,
        account_name=TEXT,
        region=TEXT,
        account_manager=TEXT,
        is_key_account=BooleanType(),
    ),
    "disputes": build_schema(
        dispute_id=INTEGER,
        kind=TEXT,
        opened_at=TIMESTAMP,
        customer_id=TEXT,
        shipment_id=TEXT,
        warehouse_id=TEXT,
        sku_id=TEXT,
        disputed_date=DATE,
        note=TEXT,
    ),
    "purchase_orders": build_schema(
        po_id=INTEGER,
        supplier_id=TEXT,
        warehouse_id=TEXT,
        sku_id=TEXT,
        order_date=DATE,
        promised_date=DATE,
        receipt_date=DATE,
        cancelled_date=DATE,
        units_ordered=INTEGER,
        units_received=INTEGER,
        unit_cost=MONEY,
    ),
}


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    """Drop the lineage columns from raw rows.

    They only break ties between otherwise identical rows. If the output doesn't include them,
    dropping them leaves the result unchanged and reduces the data to sort and shuffle.
    """
    return df.drop("_ingestion_date", "_source_name", "_run_id")


class Catalog:
    """A folder of Parquet inputs (`<name>.parquet`) and tables written by the jobs (`<name>/`).

    A silver or gold table is read from the folder if it is stored there, and is otherwise derived
    from the feeds within the same Spark plan.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.settings = settings
        self._sources: dict[str, Source] = {}
        self._cleaned: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether `name` exists as a Parquet input or a stored table."""
        return (self.folder / f"{name}.parquet").exists() or self._stored(
            name
        ) is not None

    def source(self, name: str) -> Source:
        """Return the named stored table, falling back to the Parquet input."""
        if name not in self._sources:
            self._sources[name] = self._stored(name) or self._plain_input(name)
        return self._sources[name]

    def create_views(self) -> list[str]:
        """Register each input and stored table as a temporary view and return the view names."""
        views = []
        for name in sorted(
            {entry.removesuffix(".parquet") for entry in self.folder.names()}
        ):
            if name in INPUT_SCHEMAS or self._stored(name):
                self.read(name).createOrReplaceTempView(name)
                views.append(name)
        return views

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.source(name).read()

    def feed(self, feed: Feed, *, lineage: bool = True) -> DataFrame:
        """Read a feed's raw table, with or without the lineage columns."""
        raw_df = self.read(feed.table)
        return raw_df if lineage else drop_lineage_columns(raw_df)

    def history(self, feed: Feed, *, lineage: bool = True) -> DataFrame:
        """Read every ingested record, including those superseded in a stored raw table."""
        if not self._stored(feed.table):
            return self.feed(feed, lineage=lineage)
        history_df = Table(self.folder / feed.history_table).read()
        return history_df if lineage else drop_lineage_columns(history_df)

    def last_load_date(self, feed: Feed) -> date:
        """Return the feed's latest ingestion date, or today if none. Used as the report date."""
        return self.source(feed.table).last_date("_ingestion_date") or today()

    def horizon_start(self, feed: Feed) -> date:
        """Return the first date covered by a full build of the feed's gold table."""
        return days_before(self.last_load_date(feed), self.settings.horizon_days)

    def landing_zone(self, feed: Feed) -> LandingZone:
        """Restore a feed's archived files to a new landing zone in scratch space."""
        return restore_landing_zone(self.read(feed.archive), feed)

    def clean_once(self, feed: Feed) -> DataFrame:
        """Materialize a feed's silver rows once, for reuse by tables derived afterwards."""
        if feed.name not in self._cleaned:
            self._cleaned[feed.name] = stage(self._silver_of(feed, lineage=True))
        return self._cleaned[feed.name]

    def snapshots(self, *, lineage: bool = False) -> DataFrame:
        """Return the silver stock table. Set `lineage` to guarantee all four audit columns."""
        stored = self._stored("silver_stock")
        return stored.read() if stored else self._silver_of(STOCK, lineage)

    def snapshots_of(self, positions: DataFrame) -> DataFrame:
        """Return the silver stock rows for the given distinct (`warehouse_id`, `sku_id`) pairs."""
        if stored := self._stored("silver_stock"):
            return semi_join(stored.read(), stage(positions))
        return silver_stock(semi_join(self.feed(STOCK), stage(positions), STOCK.ids))

    def available_units(self) -> DataFrame:
        """Return `units_available` from the latest snapshot per warehouse and product."""
        columns = (*STOCK.key, "units_available")
        if stored := self._stored("silver_stock"):
            history_df = drop_null_keys(stored.read()).selectExpr(*columns)
            return get_latest_per_key(history_df, STOCK.ids, ["stock_snapshot_date"])
        return clean_stock_records(
            get_current_records(self.feed(STOCK, lineage=False))
        ).selectExpr(*columns)

    def shipments(self, *, lineage: bool = False) -> DataFrame:
        """Return the silver shipping table. Set `lineage` to guarantee all four audit columns."""
        stored = self._stored("silver_shipping")
        return stored.read() if stored else self._silver_of(SHIPPING, lineage)

    def order_lines(self) -> DataFrame:
        """Return one cleaned row per shipment and order."""
        return order_lines(self.feed(SHIPPING, lineage=False))

    def demand(self, since: date | None = None) -> DataFrame:
        """Return units shipped per warehouse, product and day, optionally starting at `since`."""
        if since is None:
            return daily_demand(self.order_lines())
        # A later scan can change the ship date, so all scans for the candidate keys are needed.
        scans = self.feed(SHIPPING, lineage=False)
        is_recent = f"ship_date >= DATE'{since}'"
        candidate_keys = stage(
            scans.filter(is_recent)
            .selectExpr(*normalize_columns(SHIPPING.key))
            .distinct()
        )
        keyed_scans = scans.selectExpr(
            "struct(*) AS scan", *normalize_columns(SHIPPING.key)
        )
        candidate_scans = keyed_scans.filter(
            build_pushdown_filter(candidate_keys)
        ).select("scan.*")
        return daily_demand(order_lines(candidate_scans).filter(is_recent))

    def alerts(
        self, *, with_regions: bool = False, since: date | None = None
    ) -> DataFrame:
        """Return low-stock alerts starting at `since`, which defaults to the horizon start."""
        start_date = since or self.horizon_start(STOCK)
        if stored := self._stored("low_stock_alerts"):
            return stored.since("alert_date", start_date)
        warehouses = self.read("warehouse_master") if with_regions else None
        recent_snapshots = self.snapshots().filter(
            f"stock_snapshot_date >= DATE'{start_date}'"
        )
        return build_low_stock_alerts(recent_snapshots, warehouses, self.settings)

    def rates(self, *, since: date | None = None) -> DataFrame:
        """Return delivery rates starting at `since`, which defaults to the horizon start."""
        start_date = since or self.horizon_start(SHIPPING)
        if stored := self._stored("ndd_success_rates"):
            return stored.since("ship_date", start_date)
        recent_shipments = self.shipments().filter(f"ship_date >= DATE'{start_date}'")
        return build_delivery_rates(recent_shipments, self.settings)

    def rates_on(self, ship_date: date) -> DataFrame:
        """Return delivery rates for a single ship date."""
        date_filter = f"ship_date = DATE'{ship_date}'"
        if stored := self._stored("ndd_success_rates"):
            return stored.since("ship_date", ship_date).filter(date_filter)
        # A later scan can change the ship date, so all scans of the day's shipments are needed.
        scans = self.feed(SHIPPING, lineage=False)
        join_keys = ["shipment_id"]
        candidate_keys = stage(
            scans.filter(date_filter)
            .selectExpr(*normalize_columns(join_keys))
            .distinct()
        )
        shipments = silver_shipping(semi_join(scans, candidate_keys, ids=join_keys))
        return build_delivery_rates(shipments.filter(date_filter), self.settings)

    def _silver_of(self, feed: Feed, lineage: bool) -> DataFrame:
        if feed.name in self._cleaned:
            return self._cleaned[feed.name]
        transform = silver_stock if feed is STOCK else silver_shipping
        return transform(self.feed(feed, lineage=lineage))

    def _stored(self, name: str) -> StoredTable | None:
        return Table(self.folder / name).open()

    def _plain_input(self, name: str) -> Source:
        path = f"{self.folder}/{name}.parquet"
        return DataFrameSource(read_parquet(self.spark, INPUT_SCHEMAS[name], path))
