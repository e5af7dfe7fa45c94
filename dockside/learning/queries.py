"""Queries that fit and run the models on a data directory, as of the feed's latest load date."""

from pyspark.sql import DataFrame, SparkSession

from dockside.catalog import Catalog
from dockside.feeds import SHIPPING, STOCK
from dockside.learning.carrier_effects import fit_miss_factors
from dockside.learning.demand import forecast_last_week
from dockside.learning.freight_cost import audit_freight
from dockside.learning.late_delivery import score_late_delivery_risk
from dockside.learning.reorder_points import tune_reorder_points
from dockside.learning.stockout_risk import score_stockout_risk
from dockside.learning.transit_times import estimate_delivery_curves
from dockside.reports.procurement import find_on_order_periods


def carrier_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's late next-day deliveries with the number expected on its lanes."""
    catalog = Catalog(spark, data_dir)
    return fit_miss_factors(catalog.shipments(), catalog.last_load_date(SHIPPING))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent shipment's probability of late delivery from dispatch-time features."""
    catalog = Catalog(spark, data_dir)
    warehouses = catalog.read("warehouse_master")
    today = catalog.last_load_date(SHIPPING)
    return score_late_delivery_risk(catalog.shipments(), warehouses, today)


def transit_time_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the transit time CDF per carrier and service, for setting promised dates."""
    catalog = Catalog(spark, data_dir)
    return estimate_delivery_curves(
        catalog.shipments(), catalog.last_load_date(SHIPPING)
    )


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each in-stock product's probability of a stockout within a week."""
    catalog = Catalog(spark, data_dir)
    return score_stockout_risk(catalog.snapshots(), catalog.last_load_date(STOCK))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's forecast and actual shipped units per warehouse and product."""
    catalog = Catalog(spark, data_dir)
    return forecast_last_week(catalog.demand(), catalog.last_load_date(SHIPPING))


def shipping_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recent shipment's expected cost and flag charges over twice that amount."""
    catalog = Catalog(spark, data_dir)
    master_tables = catalog.read("product_master"), catalog.read("warehouse_master")
    return audit_freight(
        catalog.shipments(), *master_tables, catalog.last_load_date(SHIPPING)
    )


def reorder_point_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest reorder points and quantities where settings are missing or stockouts recur."""
    catalog = Catalog(spark, data_dir)
    return tune_reorder_points(
        catalog.snapshots(),
        catalog.demand(),
        find_on_order_periods(catalog.feed(STOCK)),
        catalog.last_load_date(STOCK),
    )
