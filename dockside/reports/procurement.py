"""Procurement reports: purchase lists, order drafts, lead times, arrivals and warehouse transfers."""

from datetime import date

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.dates import days_between
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.stock import alert_tier, revenue_at_risk
from dockside.functions.text import normalize_columns
from dockside.models.silver_stock import (
    DAILY_SNAPSHOT_WINDOW,
    filter_valid_counts,
    drop_null_keys,
    deduplicate_records,
)
from dockside.operators.runs import collapse_consecutive_rows
from dockside.operators.windows import OrderedGroups, row_number
from dockside.reports.inventory import DEMAND_LOOKBACK_DAYS
from dockside.sources.scratch import stage, stage_all


def build_purchase_list(alerts: DataFrame) -> DataFrame:
    """List each day's CRITICAL products with order cost and a `priority` rank by revenue at risk."""
    purchase_lines = stage(
        alerts.filter(
            f"alert_tier = 'CRITICAL' AND {all_not_null(*STOCK.ids)}"
        ).selectExpr(
            "alert_date",
            *STOCK.ids,
            "product_name",
            "supplier_id",
            "units_available",
            "suggested_reorder_qty",
            "revenue_at_risk",
            "suggested_reorder_qty * unit_cost AS order_cost",
        )
    )
    priority_window = OrderedGroups.sized_on(
        purchase_lines, ["alert_date"], ["revenue_at_risk DESC", *STOCK.ids]
    )
    return priority_window.annotate(purchase_lines, priority=row_number())


def build_order_drafts(purchases: DataFrame) -> DataFrame:
    """Aggregate a purchase list into one draft order per day, supplier and warehouse.

    `sku_ids` lists the order's products by priority. Its size is bounded by the supplier's catalogue.
    """
    aggs = alias_exprs(
        line_count="count(*)",
        total_units="sum(suggested_reorder_qty)",
        total_cost="sum(order_cost)",
        total_revenue_at_risk="sum(revenue_at_risk)",
        top_priority="min(priority)",
        sku_ids="sort_array(collect_list(struct(priority, sku_id))).sku_id",
    )
    order_lines = purchases.filter("suggested_reorder_qty > 0")
    return order_lines.groupBy("alert_date", "supplier_id", "warehouse_id").agg(*aggs)


def find_on_order_periods(records: DataFrame) -> DataFrame:
    """Return each continuous period with units on order, from `ordered_on` to `received_on`.

    `ordered_on` is null if the position's history starts mid-period, and `received_on` is null while
    the period is open. Takes raw stock records because the silver layer doesn't distinguish a null
    order quantity from zero.
    """
    deduplicated = deduplicate_records(
        drop_null_keys(records).selectExpr(*STOCK.deciding("units_on_order"))
    )
    order_status = deduplicated.filter("units_on_order >= 0").selectExpr(
        *STOCK.key,
        *normalize_columns(["supplier_id"]),
        "units_on_order > 0 AS is_on_order",
    )
    periods = collapse_consecutive_rows(
        order_status, DAILY_SNAPSHOT_WINDOW, ["is_on_order"]
    )
    return periods.filter("is_on_order").selectExpr(
        *STOCK.ids,
        "supplier_id",
        "if(row_before IS NULL, NULL, stock_snapshot_date) AS ordered_on",
        "run_last AS last_seen_on",
        "next_start AS received_on",
        f"{days_between('ordered_on', 'next_start')} AS lead_days",
    )


def compute_lead_times(order_periods: DataFrame) -> DataFrame:
    """Compute each supplier's mean, median and maximum lead time over completed order periods.

    `order_periods` is the output of `find_on_order_periods`.
    """
    # Compute the exact median from a histogram with one row per supplier and distinct lead time.
    completed_periods = order_periods.filter(all_not_null("lead_days"))
    histogram = completed_periods.groupBy("supplier_id", "lead_days").agg(
        *alias_exprs(orders="count(*)")
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(orders) OVER (PARTITION BY supplier_id) AS total",
        "sum(orders) OVER (PARTITION BY supplier_id ORDER BY lead_days) AS through",
    )
    lower_median = "min(lead_days) FILTER (WHERE 2 * through >= total)"
    upper_median = "min(lead_days) FILTER (WHERE 2 * through > total)"
    return cumulative_counts.groupBy("supplier_id").agg(
        *alias_exprs(
            replenishments="sum(orders)",
            avg_lead_days="sum(lead_days * orders) / sum(orders)",
            median_lead_days=f"({lower_median} + {upper_median}) / 2",
            max_lead_days="max(lead_days)",
        )
    )


def estimate_arrivals(
    order_periods: DataFrame, cover: DataFrame, today: date, stale_after_days: int = 7
) -> DataFrame:
    """Estimate the arrival date and shortfall for each open period from `find_on_order_periods`.

    An order is DUE after its supplier's median lead time; an OVERDUE order is expected tomorrow.
    `units_short` is the demand until arrival, at the rate from `days_of_cover`, in excess of
    the latest available stock. No forecast is made if `last_seen_on` is more than `stale_after_days`
    ago (LEFT_FEED), the order date is unknown (START_UNKNOWN), or the supplier has no lead time
    history (NO_LEAD_TIME).
    """
    order_periods, cover = stage_all(order_periods, cover)
    lead_times = stage(
        compute_lead_times(order_periods).select("supplier_id", "median_lead_days")
    )
    expected_arrival = "ordered_on + int(ceil(median_lead_days))"
    status = f"""CASE
        WHEN last_seen_on < DATE'{today}' - {stale_after_days} THEN 'LEFT_FEED'
        WHEN ordered_on IS NULL THEN 'START_UNKNOWN'
        WHEN median_lead_days IS NULL THEN 'NO_LEAD_TIME'
        WHEN {expected_arrival} <= DATE'{today}' THEN 'OVERDUE'
        ELSE 'DUE'
    END"""
    can_forecast = all_not_null("due_on", "units_available")
    days_to_arrival = (
        f"datediff(greatest(due_on, DATE'{today}' + 1), stock_snapshot_date)"
    )
    shortfall = f"ceil(units_shipped_28d * {days_to_arrival} / {DEMAND_LOOKBACK_DAYS}) - units_available"
    return (
        order_periods.filter("received_on IS NULL")
        .join(lead_times, "supplier_id", "left")
        .join(cover, list(STOCK.ids), "left")
        .selectExpr(
            *STOCK.ids,
            "supplier_id",
            "ordered_on",
            "last_seen_on",
            "units_available",
            "days_of_cover",
            f"{status} AS status",
            f"if(status IN ('DUE', 'OVERDUE'), {expected_arrival}, NULL) AS due_on",
            f"if({can_forecast}, greatest({shortfall}, 0), NULL) AS units_short",
        )
    )


def build_transfer_plan(snapshots: DataFrame) -> DataFrame:
    """Plan daily transfers to cover CRITICAL shortages from other warehouses' surplus of the product.

    A destination's shortage is the quantity needed to reach its reorder point. A source's surplus
    is its stock above twice its own reorder point. Destinations with the most revenue at risk are
    served first, from the sources with the largest surplus.

    Shortages and surpluses are mapped to intervals of cumulative units. Each segment between
    consecutive end offsets matches one source to one destination and becomes one transfer. This
    avoids a cross join of sources and destinations, so each window partition has one row per
    warehouse.
    """
    partition_cols = ["stock_snapshot_date", "sku_id"]
    shortage = "reorder_point - units_available"
    surplus = "units_available - 2 * reorder_point"
    candidates = (
        filter_valid_counts(snapshots)
        .filter("reorder_point > 0")
        .selectExpr(
            *partition_cols,
            "warehouse_id",
            f"{alert_tier()} = 'CRITICAL' AS receives",
            f"if(receives, {shortage}, {surplus}) AS units",
            f"if(receives, {revenue_at_risk()}, units) AS claim",
        )
        .filter("units > 0")
        .repartition(*partition_cols)
    )
    priority_window = f"PARTITION BY {comma_separated(partition_cols)}, receives ORDER BY claim DESC, warehouse_id"
    end_offsets = candidates.selectExpr(
        "*", f"sum(units) OVER ({priority_window}) AS reach"
    )

    # The default RANGE frame includes ties, so a source and destination with equal end offsets match.
    reverse_window = (
        f"OVER (PARTITION BY {comma_separated(partition_cols)} ORDER BY reach DESC)"
    )
    transfers = end_offsets.selectExpr(
        *partition_cols,
        f"last(if(receives, NULL, warehouse_id), true) {reverse_window} AS from_warehouse_id",
        f"last(if(receives, warehouse_id, NULL), true) {reverse_window} AS to_warehouse_id",
        f"reach - lead(reach, 1, 0) {reverse_window} AS units",
    )
    return transfers.filter(
        f"units > 0 AND {all_not_null('from_warehouse_id', 'to_warehouse_id')}"
    )
