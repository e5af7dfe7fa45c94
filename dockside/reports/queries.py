"""Report entry points that run on a data directory. "Today" is the feed's latest load date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockside.catalog import Catalog
from dockside.feeds import SHIPPING, STOCK
from dockside.functions.dates import days_before
from dockside.reports import (
    audit,
    carriers,
    dashboards,
    disputes,
    finance,
    inventory,
    movements,
    order_book,
    order_review,
    procurement,
    shipments,
    sketches,
)


def monitor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's alert count and revenue at risk per tier."""
    catalog = Catalog(spark, data_dir)
    today = catalog.last_load_date(STOCK)
    return dashboards.summarize_alerts_by_tier(catalog.alerts(since=today), today)


def monitor_ndd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's next-day delivery results, worst first."""
    catalog = Catalog(spark, data_dir)
    yesterday = days_before(catalog.last_load_date(SHIPPING), 1)
    return dashboards.rank_worst_next_day_lanes(catalog.rates_on(yesterday), yesterday)


def alerts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all alerts by severity, then by revenue at risk."""
    return dashboards.rank_alerts(Catalog(spark, data_dir).alerts())


def ndd_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all delivery rates by latest ship date, then by lowest next-day rate."""
    return dashboards.rank_rates(Catalog(spark, data_dir).rates())


def po_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily purchase list of CRITICAL products, ranked by revenue at risk."""
    return procurement.build_purchase_list(Catalog(spark, data_dir).alerts())


def supplier_order_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each daily purchase list into one draft order per supplier and warehouse."""
    return procurement.build_order_drafts(po_suggestions(spark, data_dir))


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each supplier's lead time from the units on order."""
    return procurement.compute_lead_times(
        procurement.find_on_order_periods(Catalog(spark, data_dir).feed(STOCK))
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarterly on-time in-full orders, fill rate, lateness and spend per supplier."""
    return order_book.supplier_scorecard(
        Catalog(spark, data_dir).read("purchase_orders")
    )


def duplicate_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncancelled duplicate purchase orders, for cancellation or invoice review."""
    return order_review.find_duplicate_orders(
        Catalog(spark, data_dir).read("purchase_orders")
    )


def overdue_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overdue open orders to expedite or follow up, and those with an unrecorded receipt."""
    catalog = Catalog(spark, data_dir)
    orders = catalog.read("purchase_orders")
    stock_records = catalog.feed(STOCK, lineage=False)
    return order_review.find_overdue_orders(
        orders, stock_records, catalog.last_load_date(STOCK)
    )


def supplier_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly supplier spend and changes from each product's last agreed price."""
    return order_review.compute_price_changes(
        Catalog(spark, data_dir).read("purchase_orders")
    )


def on_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose units on order differ from the order book, with the tier impact."""
    catalog = Catalog(spark, data_dir)
    return order_book.reconcile_on_order(
        catalog.snapshots(), catalog.read("purchase_orders")
    )


def fifo_cost_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate supplier deliveries to shipped order lines in FIFO order and compute their cost."""
    catalog = Catalog(spark, data_dir)
    orders = catalog.read("purchase_orders")
    return order_book.compute_fifo_costs(
        catalog.order_lines(), catalog.snapshots(), orders
    )


def replenishment_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each open supplier order's arrival date and the unit shortfall until then."""
    catalog = Catalog(spark, data_dir)
    today = catalog.last_load_date(STOCK)
    periods = procurement.find_on_order_periods(catalog.feed(STOCK))
    return procurement.estimate_arrivals(
        periods, _load_days_of_cover(catalog, today), today
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that cover CRITICAL shortages from other warehouses' surplus."""
    return procurement.build_transfer_plan(Catalog(spark, data_dir).snapshots())


def working_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inventory value at cost: in total, per warehouse and per category."""
    return finance.working_capital(Catalog(spark, data_dir).snapshots())


def revenue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue at risk per day, warehouse region and alert tier."""
    return finance.revenue_exposure(Catalog(spark, data_dir).alerts(with_regions=True))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inventory turnover per warehouse and category."""
    catalog = Catalog(spark, data_dir)
    return finance.inventory_turnover(catalog.snapshots(), catalog.demand())


def excess_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock exceeding 60 days of demand and the capital tied up in it."""
    catalog = Catalog(spark, data_dir)
    today = catalog.last_load_date(STOCK)
    extra_columns = ("reorder_point", "unit_cost")
    return finance.excess_stock(_load_days_of_cover(catalog, today, also=extra_columns))


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each stock position's on-hand units by age, for write-downs."""
    catalog = Catalog(spark, data_dir)
    return movements.compute_stock_ageing(
        catalog.snapshots(), catalog.last_load_date(STOCK)
    )


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly stock losses and gains not explained by shipments or deliveries."""
    catalog = Catalog(spark, data_dir)
    return movements.compute_shrinkage(catalog.feed(STOCK), catalog.demand())


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their share of shipped revenue."""
    catalog = Catalog(spark, data_dir)
    return finance.assign_abc_classes(catalog.snapshots(), catalog.demand())


def stock_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily stock series, forward-filling gaps of up to a week."""
    catalog = Catalog(spark, data_dir)
    return inventory.forward_fill_snapshots(
        catalog.snapshots(), catalog.last_load_date(STOCK)
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stockout with its duration and preceding alert."""
    return inventory.stockout_episodes(Catalog(spark, data_dir).snapshots())


def alert_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts that escalate, persist or clear from one day to the next, per warehouse."""
    return inventory.count_tier_transitions(Catalog(spark, data_dir).snapshots())


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each alert tier was followed by a stockout within a week."""
    catalog = Catalog(spark, data_dir)
    return inventory.alert_backtest(catalog.snapshots(), catalog.last_load_date(STOCK))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days until stockout for each position, based on the last four weeks of demand."""
    catalog = Catalog(spark, data_dir)
    return _load_days_of_cover(catalog, catalog.last_load_date(STOCK))


def sku_successor_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current successor and the total stock of its replacement family."""
    catalog = Catalog(spark, data_dir)
    return inventory.aggregate_stock_by_successor(
        catalog.read("product_master"), catalog.available_units()
    )


def stock_as_of(spark: SparkSession, data_dir: str, days_ago: int = 7) -> DataFrame:
    """Return stock positions as known `days_ago` days ago, with the effect of later corrections."""
    catalog = Catalog(spark, data_dir)
    audit_date = days_before(catalog.last_load_date(STOCK), days_ago)
    return audit.stock_as_of(catalog.history(STOCK), audit_date)


def ndd_rates_as_of(spark: SparkSession, data_dir: str, days_ago: int = 7) -> DataFrame:
    """Compare each carrier's daily next-day rate as known `days_ago` days ago and today."""
    catalog = Catalog(spark, data_dir)
    audit_date = days_before(catalog.last_load_date(SHIPPING), days_ago)
    return audit.get_rates_as_of(
        catalog.history(SHIPPING), catalog.shipments(), audit_date
    )


def stock_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stock count with its validity period."""
    return audit.build_correction_history(Catalog(spark, data_dir).history(STOCK))


def stock_settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of unchanged cost, price and reorder settings per warehouse and product."""
    return audit.build_settings_history(Catalog(spark, data_dir).snapshots())


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's status history and the time spent in each status."""
    return audit.build_status_history(
        Catalog(spark, data_dir).history(SHIPPING, lineage=False)
    )


def stock_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each disputed product was in stock at the given warehouse and date."""
    catalog = Catalog(spark, data_dir)
    dispute_records = catalog.read("disputes")
    snapshots = catalog.snapshots_of(disputes.get_disputed_positions(dispute_records))
    return disputes.evaluate_stock_disputes(dispute_records, snapshots)


def delivery_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each disputed delivery met its promise, as known at the time and today."""
    catalog = Catalog(spark, data_dir)
    scans = catalog.history(SHIPPING, lineage=False)
    return disputes.evaluate_delivery_disputes(catalog.read("disputes"), scans)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarterly next-day success, on-time delivery, exceptions and cost per carrier."""
    return carriers.build_carrier_scorecard(Catalog(spark, data_dir).rates())


def regional_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly delivery performance and the worst next-day carrier per destination region."""
    return carriers.regional_delivery(Catalog(spark, data_dir).rates())


def chronic_ndd_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier and warehouse pairs that were RED for at least three consecutive weeks."""
    return carriers.find_chronic_failures(Catalog(spark, data_dir).rates())


def ndd_rolling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day next-day success rates per warehouse and carrier."""
    return carriers.compute_rolling_rates(Catalog(spark, data_dir).rates())


def lane_carrier_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most reliable next-day carrier per lane and the misses it would avoid."""
    return carriers.find_best_carriers(Catalog(spark, data_dir).rates())


def key_account_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List key accounts whose carrier is underperforming in their region, per week."""
    catalog = Catalog(spark, data_dir)
    return carriers.key_account_notices(
        catalog.shipments(), catalog.read("customer_accounts")
    )


def shipment_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shipment and order, with its units and cost."""
    return Catalog(spark, data_dir).order_lines()


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fulfilment per order. An order is on time only if all of its shipments are."""
    return shipments.order_fulfilment(Catalog(spark, data_dir).order_lines())


def shipments_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned shipments with warehouse, product and customer attributes."""
    catalog = Catalog(spark, data_dir)
    dimensions = map(
        catalog.read, ("warehouse_master", "product_master", "customer_accounts")
    )
    return shipments.enrich_shipments(catalog.shipments(), *dimensions)


def stockout_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether shipments of low-stock products miss their promised date more often."""
    catalog = Catalog(spark, data_dir)
    today = catalog.last_load_date(SHIPPING)
    return shipments.compute_stockout_impact(
        catalog.shipments(), catalog.snapshots(), today
    )


def open_shipment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue shipments per day, warehouse and carrier."""
    catalog = Catalog(spark, data_dir)
    today = catalog.last_load_date(SHIPPING)
    start_date = days_before(today, catalog.settings.horizon_days)
    return shipments.compute_open_backlog(catalog.shipments(), start_date, today)


def order_shipment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shipments that are connected by split or consolidated orders."""
    return shipments.cluster_shipments_by_order(Catalog(spark, data_dir).feed(SHIPPING))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per carrier and week, with totals."""
    return sketches.estimate_customer_reach(Catalog(spark, data_dir).history(SHIPPING))


def approx_carrier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 transit days and cost per carrier and service level."""
    return sketches.estimate_carrier_quantiles(Catalog(spark, data_dir).shipments())


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of a warehouse's shipping scans."""
    return sketches.find_frequent_products(Catalog(spark, data_dir).history(SHIPPING))


def _load_days_of_cover(
    catalog: Catalog, today: date, also: tuple[str, ...] = ()
) -> DataFrame:
    demand = catalog.demand(since=days_before(today, inventory.DEMAND_LOOKBACK_DAYS))
    return inventory.days_of_cover(catalog.snapshots(), demand, today, also)
