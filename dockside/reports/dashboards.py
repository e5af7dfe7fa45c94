"""Ranked views of the gold tables for dashboards, and health checks for after a daily run."""

from datetime import date

from pyspark.sql import DataFrame

from dockside.functions.delivery import IS_NEXT_DAY
from dockside.functions.expressions import alias_exprs
from dockside.functions.stock import severity_rank
from dockside.models.alerts import ALERT_KEY
from dockside.models.delivery_rates import RATE_KEY
from dockside.operators.windows import with_rank

_RATE_COLUMN = "ndd_success_rate_pct"


def summarize_alerts_by_tier(alerts: DataFrame, alert_date: date) -> DataFrame:
    """Return the alert count and total revenue at risk per tier for `alert_date`."""
    totals = alias_exprs(
        alert_count="count(*)", total_revenue_at_risk="sum(revenue_at_risk)"
    )
    return (
        alerts.filter(f"alert_date = DATE'{alert_date}'")
        .groupBy("alert_tier")
        .agg(*totals)
    )


def rank_worst_next_day_lanes(rates: DataFrame, ship_date: date) -> DataFrame:
    """Rank the next-day lanes for `ship_date`, with `worst_rank` 1 for the lowest rate."""
    lanes = rates.filter(f"{IS_NEXT_DAY} AND ship_date = DATE'{ship_date}'").selectExpr(
        "carrier_id", "warehouse_id", "region", _RATE_COLUMN, "ndd_performance_tier"
    )
    return with_rank(lanes, "worst_rank", [_RATE_COLUMN])


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Assign `alert_rank`: most severe tier first, then highest revenue at risk."""
    with_severity = alerts.selectExpr(
        *ALERT_KEY,
        "alert_tier",
        "revenue_at_risk",
        f"{severity_rank('alert_tier')} AS severity",
    )
    return with_rank(
        with_severity, "alert_rank", ["severity", "revenue_at_risk DESC"]
    ).drop("severity")


def rank_rates(rates: DataFrame) -> DataFrame:
    """Assign `report_rank`: latest ship date first, then lowest rate (nulls first)."""
    return with_rank(
        rates.selectExpr(*RATE_KEY, _RATE_COLUMN),
        "report_rank",
        ["ship_date DESC", _RATE_COLUMN],
    )
