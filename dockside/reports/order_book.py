"""Order book reports: supplier performance, on-order reconciliation and FIFO cost of goods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockside.feeds import SHIPPING, STOCK
from dockside.functions.dates import days_between
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.ratios import ratio
from dockside.functions.stock import alert_tier
from dockside.functions.text import normalize_text, normalize_columns
from dockside.models.silver_stock import (
    DAILY_SNAPSHOT_WINDOW,
    filter_valid_counts,
    drop_null_keys,
)
from dockside.operators.latest import get_latest_per_key
from dockside.operators.skew import salted_join
from dockside.operators.windows import OrderedGroups, running_max, running_sum
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.scratch import stage

_DATE_COLUMN = "stock_snapshot_date"


def supplier_scorecard(orders: DataFrame) -> DataFrame:
    """Compute on-time delivery, fill rate and spend per quarter and supplier.

    Orders are grouped by the quarter of their promised date. Cancelled orders and orders not yet
    due as of the latest order date are excluded.
    """
    latest_order_date = orders.select(F.max("order_date")).scalar()
    due_orders = (
        orders.filter("units_ordered > 0 AND cancelled_date IS NULL")
        .filter(col("promised_date") < latest_order_date)
        .selectExpr(
            "*",
            "if(receipt_date IS NULL, 0, greatest(units_received, 0)) AS delivered",
            f"{days_between('promised_date', 'receipt_date')} AS days_late",
        )
    )
    on_time_in_full = "count_if(days_late <= 0 AND delivered >= units_ordered)"
    group_cols = alias_exprs(
        quarter_start="trunc(promised_date, 'quarter')",
        supplier_id=normalize_text("supplier_id"),
    )
    return due_orders.groupBy(*group_cols).agg(
        *alias_exprs(
            order_count="count(*)",
            unreceived_count="count_if(receipt_date IS NULL)",
            on_time_count="count_if(days_late <= 0)",
            on_time_in_full_count=on_time_in_full,
            on_time_in_full_rate=ratio(on_time_in_full, "count(*)"),
            fill_rate=ratio(
                "sum(least(delivered, units_ordered))", "sum(units_ordered)"
            ),
            avg_days_late="avg(days_late) FILTER (WHERE days_late > 0)",
            spend="sum(delivered * coalesce(unit_cost, 0BD))",
        )
    )


def reconcile_on_order(
    snapshots: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return snapshots whose units on order differ from the order book, with each source's tier.

    An order increases the open balance on its order date and decreases it when received or
    cancelled. A running sum of these deltas avoids a range join between orders and snapshots.
    """
    order_periods = (
        orders.filter(f"units_ordered > 0 AND {all_not_null('order_date', *STOCK.ids)}")
        .selectExpr("*", "least(receipt_date, cancelled_date) AS closed_on")
        .filter("(order_date < closed_on) IS NOT FALSE")
    )
    unpivot_expr = f"""stack(2, order_date, 1L, units_ordered, closed_on, -1L, -units_ordered)
        AS ({_DATE_COLUMN}, orders, units)"""
    deltas = order_periods.selectExpr(
        *normalize_columns(STOCK.ids), unpivot_expr
    ).filter(all_not_null(_DATE_COLUMN))
    counts = drop_null_keys(snapshots).selectExpr(
        *STOCK.key,
        "0L AS orders",
        "0L AS units",
        "struct(units_available, reorder_point, units_on_order) AS snapshot",
    )
    daily_deltas = (
        deltas.unionByName(counts, allowMissingColumns=True)
        .groupBy(*STOCK.key)
        .agg(
            *alias_exprs(
                orders="sum(orders)", units="sum(units)", snapshot="max(snapshot)"
            )
        )
    )
    balances = DAILY_SNAPSHOT_WINDOW.annotate(
        daily_deltas,
        open_orders=running_sum("orders"),
        units_on_book=running_sum("units"),
    )
    return (
        balances.filter("snapshot.units_on_order != units_on_book")
        .selectExpr("*", "snapshot.*")
        .selectExpr(
            *STOCK.key,
            "units_on_order",
            "open_orders",
            "units_on_book",
            f"{alert_tier(settings)} AS alert_tier",
            f"{alert_tier(settings, on_order='units_on_book')} AS tier_by_book",
        )
    )


def compute_fifo_costs(
    shipment_lines: DataFrame, snapshots: DataFrame, orders: DataFrame
) -> DataFrame:
    """Allocate each shipment line to inventory lots in FIFO order and compute the cost.

    A position's lots are its first count (OPENING) and subsequent receipts (RECEIPT). Any shortfall
    on the ship date is UNCOVERED and is not filled from later receipts.

    Lots and the covered portions of shipment lines are mapped to intervals of cumulative units.
    Each segment between consecutive start offsets matches one lot to one line. Only running sums
    and maxima are used, so a skewed product with many lines can be split across tasks.
    """
    demand_events = shipment_lines.filter(
        f"units_shipped > 0 AND {all_not_null('ship_date', *STOCK.ids)}"
    ).selectExpr(
        *STOCK.ids,
        *SHIPPING.key,
        "ship_date AS day",
        "units_shipped AS wanted",
        "0L AS added",
    )
    events = stage(
        _build_inventory_lots(snapshots, orders).unionByName(
            demand_events, allowMissingColumns=True
        )
    )
    # Lots have null shipment keys and nulls sort first, so lots precede same-day shipment lines.
    event_window = OrderedGroups.sized_on(
        events, STOCK.ids, ["day", *SHIPPING.key, "po_id"]
    )
    running_totals = event_window.annotate(
        event_window.tag(events),
        supply=running_sum("added"),
        demand=running_sum("wanted"),
    )
    # Cumulative uncovered demand equals the running maximum of the shortfall.
    shortfalls = event_window.annotate(
        running_totals,
        lacked=running_max("greatest(demand - supply, 0)"),
        lacked_before=running_max("greatest(demand - wanted - (supply - added), 0)"),
    )
    intervals = shortfalls.selectExpr(
        "*",
        "if(added > 0, supply - added, demand - wanted - lacked_before) AS start",
        "if(added > 0, supply, demand - lacked) AS stop",
    )
    offset_window = OrderedGroups(
        STOCK.ids, ["start", "wanted"], event_window.large_groups
    )
    line_struct = f"struct(stop, {comma_separated(SHIPPING.key)}, day)"
    matched = offset_window.annotate(
        intervals,
        lot=running_max("if(added > 0, struct(stop, po_id, unit_cost), NULL)"),
        line=running_max(f"if(wanted > 0 AND stop > start, {line_struct}, NULL)"),
    )
    allocation_expr = f"""stack(2,
        line, if(lot.po_id IS NULL, 'OPENING', 'RECEIPT'), lot,
            if(stop > start, least(lot.stop, coalesce(line.stop, 0)) - start, 0),
        {line_struct}, 'UNCOVERED', NULL, lacked - lacked_before
    ) AS (line, source, lot, units)"""
    return (
        matched.selectExpr(*STOCK.ids, allocation_expr)
        .filter("units > 0")
        .selectExpr(
            *(f"line.{name}" for name in SHIPPING.key),
            "source",
            "lot.po_id",
            *STOCK.ids,
            "line.day AS ship_date",
            "units",
            "units * lot.unit_cost AS cost",
        )
    )


def _build_inventory_lots(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    counts = filter_valid_counts(snapshots).selectExpr(
        *STOCK.ids, f"{_DATE_COLUMN} AS day", "units_on_hand AS added", "unit_cost"
    )
    counts_with_age = counts.selectExpr("*", "-unix_date(day) AS age")
    opening_lots = stage(
        get_latest_per_key(counts_with_age, STOCK.ids, ["age"]).drop("age")
    )
    receipts = orders.filter(all_not_null("receipt_date", *STOCK.ids)).selectExpr(
        *normalize_columns(STOCK.ids),
        "receipt_date AS day",
        "units_received AS added",
        "unit_cost",
        "po_id",
    )
    opening_dates = opening_lots.selectExpr(*STOCK.ids, "day AS opened_on")
    receipt_lots = salted_join(
        receipts, opening_dates, STOCK.ids, ["po_id"], "left"
    ).filter("(day > opened_on) IS NOT FALSE")
    lots = receipt_lots.drop("opened_on").unionByName(
        opening_lots, allowMissingColumns=True
    )
    return lots.filter("added > 0").selectExpr("*", "0L AS wanted")
