"""Shipment operations and order fulfilment reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from dockside.feeds import SHIPPING, STOCK
from dockside.functions.dates import utc_date
from dockside.functions.delivery import HAS_TERMINAL_STATUS
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.ratios import percentage, ratio
from dockside.functions.stock import alert_tier
from dockside.functions.text import normalize_columns
from dockside.models.silver_stock import filter_valid_counts
from dockside.operators.graph import connected_components
from dockside.operators.skew import salted_join, join_dimensions
from dockside.session import run_concurrently
from dockside.sources.scratch import stage


def order_fulfilment(order_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order. An order is on time only if all of its shipments are."""
    outcome_expr = """CASE
        WHEN NOT every(is_delivered) THEN 'INCOMPLETE'
        WHEN every(delivery_met_promise) THEN 'ON_TIME'
        WHEN some(actual_delivery > promised_delivery) THEN 'LATE'
        ELSE 'NO_PROMISE'
    END"""
    return order_lines.groupBy("order_id").agg(
        *alias_exprs(
            shipments="count(*)",
            warehouse_count="count(DISTINCT warehouse_id)",
            units_shipped="sum(units_shipped)",
            shipping_cost="sum(shipping_cost)",
            first_ship_date="min(ship_date)",
            completed_on="if(every(is_delivered), max(actual_delivery), NULL)",
            outcome=outcome_expr,
        )
    )


def enrich_shipments(
    shipments: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Join warehouse, product and customer attributes to shipments, with nulls where unmatched.

    The dimension tables grow, so no broadcast is forced. Skewed warehouse, product and customer
    keys, including nulls, are distributed across several tasks.
    """
    facts = shipments.selectExpr(
        "shipment_id",
        "warehouse_id",
        "sku_id",
        "customer_id",
        "carrier_id",
        "region",
        "ship_date",
        "units_shipped",
        "delivery_met_promise",
    )
    dimensions = {
        "warehouse_id": warehouses.withColumnRenamed("region", "warehouse_region"),
        "sku_id": products,
        "customer_id": accounts.drop("region"),
    }
    return join_dimensions(
        stage(facts), dimensions, spread_by=["shipment_id"]
    ).selectExpr(
        *facts.columns,
        "warehouse_name",
        "warehouse_region",
        "product_name",
        "category",
        "account_name",
        "account_manager",
        "units_shipped * unit_weight_kg AS weight_kg",
        "region != warehouse_region AS is_cross_region",
    )


def compute_stockout_impact(
    shipments: DataFrame, snapshots: DataFrame, today: date
) -> DataFrame:
    """Compute on-time performance by warehouse and the product's alert tier on the ship date.

    Only shipments due before `today` are included.
    """
    tiers = filter_valid_counts(snapshots).selectExpr(
        *STOCK.ids, "stock_snapshot_date AS ship_date", f"{alert_tier()} AS tier"
    )
    # Pre-aggregate to one row per join key so that popular products don't skew the join.
    join_keys = [*STOCK.ids, "ship_date"]
    due_shipments = shipments.filter(
        f"ship_date IS NOT NULL AND promised_delivery < DATE'{today}'"
    )
    daily_totals = due_shipments.groupBy(*join_keys).agg(
        *alias_exprs(
            sent="count(*)",
            on_time="count_if(delivery_met_promise)",
            late="count_if(days_late > 0)",
            days_late="sum(greatest(days_late, 0))",
        )
    )
    metrics = alias_exprs(
        shipments="sum(sent)",
        on_time_count="sum(on_time)",
        on_time_rate_pct=percentage("sum(on_time)", "sum(sent)"),
        avg_days_late=ratio("sum(days_late)", "sum(late)"),
    )
    tier = alias_exprs(stock_tier="coalesce(tier, 'NO_COUNT')")
    return (
        daily_totals.join(tiers, join_keys, "left")
        .groupBy("warehouse_id", *tier)
        .agg(*metrics)
    )


def compute_open_backlog(
    shipments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count open and overdue shipments per day, warehouse and carrier.

    Each shipment emits a positive delta when it opens and a negative one when it closes. A running
    sum of the daily deltas gives the backlog without exploding shipments to one row per open day.
    """
    group_keys = ("warehouse_id", "carrier_id")
    end_exclusive = f"DATE'{end_date}' + 1"
    close_date_expr = f"""CASE
        WHEN is_delivered THEN actual_delivery
        WHEN {HAS_TERMINAL_STATUS} THEN coalesce({utc_date("event_timestamp")}, ship_date)
    END"""
    intervals = shipments.filter(all_not_null("ship_date")).selectExpr(
        "*",
        f"greatest(ship_date, DATE'{start_date}') AS opens",
        f"least({close_date_expr}, {end_exclusive}) AS closes",
        "if(promised_delivery < closes, 1, 0) AS overdue",
    )

    measures = ("open_shipments", "open_units", "overdue_shipments")
    deltas_expr = f"""stack(3,
        opens, 1, units_shipped, 0,
        greatest(promised_delivery, opens), 0, 0L, overdue,
        closes, -1, -units_shipped, -overdue
    ) AS (day, {comma_separated(measures)})"""
    daily_deltas = (
        intervals.filter("opens < closes")
        .selectExpr(*group_keys, deltas_expr)
        .filter(f"day < {end_exclusive}")
        .groupBy(*group_keys, "day")
        .agg(*alias_exprs(**{name: f"sum({name})" for name in measures}))
    )

    window = f"OVER (PARTITION BY {comma_separated(group_keys)} ORDER BY day)"
    running_totals = daily_deltas.selectExpr(
        *group_keys,
        "day",
        f"lead(day, 1, {end_exclusive}) {window} - 1 AS unchanged_until",
        *(f"sum({name}) {window} AS {name}" for name in measures),
    )
    return running_totals.filter("open_shipments > 0").selectExpr(
        "explode(sequence(day, unchanged_until)) AS backlog_date",
        *group_keys,
        *measures,
    )


def cluster_shipments_by_order(scans: DataFrame) -> DataFrame:
    """Group shipments into connected components, linked directly or transitively by orders."""
    links = stage(
        scans.filter(all_not_null(*SHIPPING.key))
        .selectExpr(*normalize_columns(SHIPPING.key))
        .distinct()
    )
    # Link to each order's minimum shipment ID (its anchor): one edge per shipment, not per pair.
    anchor_exprs = alias_exprs(anchor="min(shipment_id)", is_split="count(*) > 1")
    orders = stage(links.groupBy("order_id").agg(*anchor_exprs))
    split_links = salted_join(
        links, orders.filter("is_split"), ["order_id"], spread_by=["shipment_id"]
    )
    edges = split_links.filter("shipment_id != anchor").selectExpr(
        "shipment_id AS a", "anchor AS b"
    )

    # Count each order once, on its anchor shipment.
    node_weights = links.selectExpr("shipment_id AS node", "0 AS orders").union(
        orders.selectExpr("anchor", "1")
    )
    order_counts = node_weights.groupBy("node").agg(*alias_exprs(orders="sum(orders)"))
    labels, shipments = run_concurrently(
        scans.sparkSession,
        [partial(connected_components, edges), partial(stage, order_counts)],
    )

    labelled = shipments.join(labels, "node", "left")
    members = stage(
        labelled.selectExpr(
            "node AS shipment_id", "orders", "coalesce(label, node) AS label"
        )
    )
    metrics = alias_exprs(
        cluster_id="min(shipment_id)",
        cluster_shipments="count(*)",
        cluster_orders="sum(orders)",
    )
    clusters = members.groupBy("label").agg(*metrics).filter("cluster_shipments > 1")
    return salted_join(
        members, clusters, ["label"], ["shipment_id"], "left"
    ).selectExpr(
        "shipment_id",
        "coalesce(cluster_id, shipment_id) AS cluster_id",
        "coalesce(cluster_shipments, 1) AS cluster_shipments",
        "coalesce(cluster_orders, orders) AS cluster_orders",
    )
