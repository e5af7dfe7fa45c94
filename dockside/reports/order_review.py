"""Purchase order exception reports: duplicate orders, overdue orders and price changes."""

from datetime import date

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.dates import days_before, days_between
from dockside.functions.expressions import all_not_null, alias_exprs
from dockside.functions.ratios import ratio
from dockside.functions.text import normalize_columns
from dockside.models.silver_stock import (
    clean_stock_records,
    drop_null_keys,
    deduplicate_records,
)
from dockside.operators.latest import get_latest_per_key
from dockside.operators.skew import salted_join
from dockside.operators.windows import OrderedGroups, lag_row, running_sum
from dockside.sources.scratch import stage

_ID_COLUMNS = ("supplier_id", *STOCK.ids)


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return orders that duplicate another's supplier, warehouse, product, date and quantity.

    The original in each group is the order with the lowest `po_id`, preferring received orders.
    Open duplicates can be cancelled (CANCEL), while received ones may have been paid twice
    (CHECK_INVOICE). Cancelled orders and orders with a null in any of the five columns are ignored.
    """
    dedup_key = (*_ID_COLUMNS, "order_date", "units_ordered")
    candidates = _filter_valid_orders(orders).filter(all_not_null(*dedup_key))
    groups = candidates.groupBy(*dedup_key).agg(
        *alias_exprs(
            duplicate_of="min(struct(receipt_date IS NULL, po_id)).po_id",
            entries="count(*)",
        )
    )
    duplicates = salted_join(
        candidates, groups.filter("entries > 1"), dedup_key, spread_by=["po_id"]
    )
    return duplicates.filter("po_id != duplicate_of").selectExpr(
        "po_id",
        "duplicate_of",
        *dedup_key,
        "units_ordered * unit_cost AS order_value",
        "if(receipt_date IS NULL, 'CANCEL', 'CHECK_INVOICE') AS action",
    )


def find_overdue_orders(
    orders: DataFrame, records: DataFrame, today: date, stale_after_days: int = 14
) -> DataFrame:
    """Return open orders promised before `today`, each with a recommended action.

    Uses each position's latest snapshot with non-null units on hand and on order. Its units on
    order are allocated to the newest open orders first. `action` is the first matching rule:

    - REVIEW: there is no such snapshot in the last `stale_after_days`.
    - CONFIRM_RECEIPT: the snapshot no longer includes the order, so its receipt may be unrecorded.
    - EXPEDITE: available stock is depleted, or at or below the reorder point.
    - CHASE: all other orders.

    Args:
        records: raw or bronze stock records.
    """
    recent_records = records.filter(
        f"stock_snapshot_date >= DATE'{days_before(today, stale_after_days)}'"
    )
    valid_records = drop_null_keys(deduplicate_records(recent_records)).filter(
        all_not_null("units_on_hand", "units_on_order")
    )
    snapshot_cols = (
        "stock_snapshot_date",
        "units_available",
        "units_on_order",
        "reorder_point",
    )
    snapshots = clean_stock_records(valid_records).select(*STOCK.ids, *snapshot_cols)
    latest_stock = get_latest_per_key(snapshots, STOCK.ids, ["stock_snapshot_date"])

    open_orders = _filter_valid_orders(orders).filter("receipt_date IS NULL")
    orders_with_stock = stage(
        salted_join(open_orders, latest_stock, STOCK.ids, ["po_id"], "left")
    )
    is_after_snapshot = "order_date > stock_snapshot_date"
    expected_on_order = f"if({is_after_snapshot}, 0, units_ordered)"
    allocation_window = OrderedGroups.sized_on(
        orders_with_stock, STOCK.ids, ["order_date DESC", "po_id"]
    )
    action = f"""CASE
        WHEN stock_snapshot_date IS NULL THEN 'REVIEW'
        WHEN ({is_after_snapshot}) IS NOT TRUE AND claimed - units_ordered >= units_on_order
            THEN 'CONFIRM_RECEIPT'
        WHEN units_available <= greatest(reorder_point, 0) THEN 'EXPEDITE'
        ELSE 'CHASE'
    END"""
    return (
        allocation_window.annotate(
            orders_with_stock, claimed=running_sum(expected_on_order)
        )
        .filter(f"promised_date < DATE'{today}'")
        .selectExpr("*", f"DATE'{today}' AS today")
        .selectExpr(
            "po_id",
            *_ID_COLUMNS,
            "promised_date",
            f"{days_between('promised_date', 'today')} AS days_overdue",
            "units_ordered",
            *snapshot_cols,
            f"{action} AS action",
        )
    )


def compute_price_changes(orders: DataFrame) -> DataFrame:
    """Compare each supplier's monthly spend with the cost of the same goods at previous prices.

    A product's previous price is its quantity-weighted average in the most recent earlier month it
    was ordered from that supplier. Products without one count toward `spend` only, so product mix
    changes aren't mistaken for price changes. Orders without a date or positive cost are excluded.
    """
    product_key = ["supplier_id", "sku_id"]
    monthly_totals = (
        _filter_valid_orders(orders)
        .filter("order_date IS NOT NULL AND unit_cost > 0")
        .groupBy(*product_key, *alias_exprs(month_start="trunc(order_date, 'month')"))
        .agg(
            *alias_exprs(
                units="sum(units_ordered)", paid="sum(units_ordered * unit_cost)"
            )
        )
    )
    baseline_spend = f"units * {ratio('former.paid', 'former.units')}"
    totals_with_baseline = (
        OrderedGroups(product_key, ["month_start"])
        .annotate(monthly_totals, former=lag_row("units", "paid"))
        .selectExpr(
            "*", f"if({all_not_null(*product_key)}, {baseline_spend}, NULL) AS formerly"
        )
    )
    comparable_spend = "sum(paid) FILTER (WHERE formerly IS NOT NULL)"
    return totals_with_baseline.groupBy("month_start", "supplier_id").agg(
        *alias_exprs(
            spend="sum(paid)",
            products_compared="count(formerly)",
            comparable_spend=comparable_spend,
            spend_at_former_prices="sum(formerly)",
            price_index=ratio(comparable_spend, "sum(formerly)"),
        )
    )


def _filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return non-cancelled orders with a positive quantity, normalizing their ID columns."""
    valid_orders = orders.filter("units_ordered > 0 AND cancelled_date IS NULL")
    return valid_orders.selectExpr(*normalize_columns(orders.columns, only=_ID_COLUMNS))
