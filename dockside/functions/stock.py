"""SQL expressions for silver stock: alert tier, suggested order quantity and revenue at risk."""

from dockside.functions.expressions import quoted
from dockside.functions.ratios import rounded_ratio
from dockside.settings import DEFAULT_SETTINGS, Settings

# Alert tiers, most severe first. A position with no alert is OK.
ALERT_TIERS = ("CRITICAL", "WARNING", "WATCH")
NO_ALERT = "OK"

# A reorder point is set and available stock is at or below it.
_IS_LOW = "reorder_point >= greatest(units_available, 1)"


def alert_tier(
    settings: Settings = DEFAULT_SETTINGS, on_order: str = "units_on_order"
) -> str:
    """Return the alert tier, using `on_order` as the expression for units on order.

    CRITICAL is out of stock or below the reorder point with nothing on order, WARNING is low stock
    with an open order, and WATCH is just above the reorder point. Stock exactly at the reorder
    point with nothing on order matches none of these, so it is OK.
    """
    has_shortage = "units_available < greatest(reorder_point, 1)"
    watch_threshold = f"reorder_point * {settings.watch_multiplier}BD"
    return f"""CASE
        WHEN {has_shortage} AND {on_order} = 0 THEN 'CRITICAL'
        WHEN {_IS_LOW} AND {on_order} > 0 THEN 'WARNING'
        WHEN reorder_point < units_available AND units_available <= {watch_threshold} THEN 'WATCH'
        ELSE '{NO_ALERT}'
    END"""


def suggested_quantity() -> str:
    """Return units to order: the reorder quantity or, if 0, a top-up to twice the reorder point."""
    return _low_stock_order_quantity(if_unset="2 * reorder_point - units_available")


def revenue_at_risk() -> str:
    """Return the sales value of the reorder quantity, falling back to the reorder point if 0."""
    return f"({_low_stock_order_quantity(if_unset='reorder_point')} * unit_price)"


def coverage_ratio() -> str:
    """Return available units divided by the reorder point, or null if no reorder point is set."""
    return rounded_ratio("units_available", "greatest(reorder_point, 0)")


def severity_rank(tier: str) -> str:
    """Return a tier's dashboard sort order, from 1 for CRITICAL to 4 for OK."""
    return f"array_position(array({quoted(*ALERT_TIERS, NO_ALERT)}), {tier})"


def _low_stock_order_quantity(if_unset: str) -> str:
    return f"if({_IS_LOW}, if(reorder_quantity = 0, {if_unset}, reorder_quantity), 0)"
