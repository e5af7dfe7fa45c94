"""Queries that run the data quality checks and profiles on a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockside.catalog import Catalog
from dockside.feeds import FEEDS, SHIPPING, STOCK, Feed
from dockside.functions.dates import as_date
from dockside.models.delivery_rates import build_delivery_rates
from dockside.models.silver_shipping import SHIPPING_FLAGS
from dockside.models.silver_stock import STOCK_DQ_FLAGS
from dockside.operators.joins import union_all, union_with_labels
from dockside.quality import profiles

_MASTER_TABLE_BY_ID = {
    "warehouse_id": "warehouse_master",
    "sku_id": "product_master",
    "customer_id": "customer_accounts",
}
_OTHER_TABLES = ("purchase_orders", "product_master", "customer_accounts", "disputes")
_NOT_NULL_COLUMNS = (
    "warehouse_id",
    "sku_id",
    "supplier_id",
    "customer_id",
    "promised_date",
    "unit_weight_kg",
    "is_key_account",
)


def ndd_success_rates_nullsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate table, counting excluded shipments even in groups with a null key."""
    catalog = Catalog(spark, data_dir)
    recent = catalog.shipments().filter(
        f"ship_date >= DATE'{catalog.horizon_start(SHIPPING)}'"
    )
    return build_delivery_rates(recent, null_safe=True)


def ndd_excluded_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all shipments excluded from the delivery rates for a missing date."""
    return profiles.summarize_excluded_shipments(Catalog(spark, data_dir).shipments())


def dq_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the six silver data quality flags per warehouse and ingestion date."""
    catalog = Catalog(spark, data_dir)
    summaries = {
        "silver_stock": profiles.summarize_dq_flags(
            catalog.snapshots(lineage=True), STOCK_DQ_FLAGS
        ),
        "silver_shipping": profiles.summarize_dq_flags(
            catalog.shipments(lineage=True), SHIPPING_FLAGS
        ),
    }
    return union_with_labels("model", summaries)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carrier codes that fall outside the controlled vocabularies."""
    return profiles.unmapped_codes(Catalog(spark, data_dir).feed(SHIPPING))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the warehouse, product and customer ids missing from the master tables."""
    catalog = Catalog(spark, data_dir)
    master_tables = {
        column: catalog.read(name) for column, name in _MASTER_TABLE_BY_ID.items()
    }
    orphans = {
        feed.table: profiles.find_orphan_ids(
            catalog.feed(feed),
            {c: master for c, master in master_tables.items() if c in feed.fields},
        )
        for feed in FEEDS
    }
    return union_with_labels("source_table", orphans)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag to check whether the lookback windows are long enough."""
    catalog, arrivals = Catalog(spark, data_dir), {}
    for feed in FEEDS:
        history = catalog.history(feed)
        business_date = f"{as_date(history, feed.business_time)} AS business_date"
        arrivals[feed.name] = history.selectExpr("_ingestion_date", business_date)
    return profiles.profile_ingestion_lag(union_with_labels("feed", arrivals))


def alerts_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alert tiers that the daily update gets wrong due to late-arriving data."""
    return profiles.detect_alert_drift(Catalog(spark, data_dir).history(STOCK))


def _run_check_per_feed(
    catalog: Catalog, check: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_with_labels(
        "feed", {f.name: check(catalog.history(f), f) for f in FEEDS}
    )
