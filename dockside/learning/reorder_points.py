"""Tune reorder settings from demand and replenishment history."""

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.expressions import all_not_null, alias_exprs
from dockside.functions.ratios import ratio
from dockside.models.silver_stock import (
    DAILY_SNAPSHOT_WINDOW,
    drop_null_keys,
    join_daily_demand,
)
from dockside.operators.windows import lead_row, lag_row, running_max, running_sum
from dockside.sources.scratch import stage, stage_all

_DAY = "stock_snapshot_date"


@dataclass(frozen=True)
class ReorderPolicy:
    """Targets, thresholds and defaults for tuning reorder settings.

    Attributes:
        service_level: target fraction of replenishments that arrive before a stockout.
        order_cycle_days: minimum days of demand that one order should cover.
        min_stockouts: minimum stockouts required to retune existing settings.
        min_deliveries: minimum deliveries required to use a position's or supplier's lead time.
        default_lead_days: fallback lead time when there is no delivery history at all.
    """

    service_level: float = 0.95
    order_cycle_days: int = 14
    min_stockouts: int = 2
    min_deliveries: int = 3
    default_lead_days: float = 7.0


DEFAULT_POLICY = ReorderPolicy()


def tune_reorder_points(
    snapshots: DataFrame,
    demand: DataFrame,
    orders: DataFrame,
    today: date,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Suggest reorder settings for positions with missing settings or repeated stockouts.

    The reorder point is the expected lead-time demand plus safety stock for variability in both
    demand and lead time. Settings are never lowered for a position that has had a stockout.
    `current_service_level` and `suggested_service_level` are backtested: each is the fraction of
    historical lead-time windows whose demand that reorder point would have covered.

    Uses all history up to `today` and each position's latest valid settings. Positions that have
    never shipped anything get the reason NO_DEMAND and no suggestion.
    """
    has_settings = "reorder_point > 0 AND reorder_quantity > 0"
    reason_expr = f"""CASE
        WHEN {has_settings} AND stockouts < {policy.min_stockouts} THEN NULL
        WHEN daily_demand = 0 THEN 'NO_DEMAND'
        WHEN {has_settings} THEN 'REPEATED_STOCKOUTS'
        ELSE 'MISSING_SETTINGS'
    END"""
    history = _aggregate_position_history(_build_date_spine(snapshots, demand, today))
    flagged = history.selectExpr("*", f"{reason_expr} AS reason").filter(
        all_not_null("reason")
    )
    received_orders = orders.filter(
        f"lead_days IS NOT NULL AND received_on <= DATE'{today}'"
    )
    positions, deliveries = stage_all(flagged, received_orders)

    demand_stddev = (
        "sqrt(wait * demand_variance + pow(daily_demand, 2) * lead_time.variance)"
    )
    cycle_demand = f"ceil(daily_demand * greatest(wait, {policy.order_cycle_days}))"
    tuned = _with_lead_time(positions, deliveries, policy).selectExpr(
        "*",
        # Stock is reviewed daily, so an order may be placed a day after the reorder point is hit.
        "lead_time.days + 1 AS wait",
        f"ceil({demand_stddev} * {NormalDist().inv_cdf(policy.service_level)}D) AS safety_stock",
        f"{_floor_at_current_if_stockouts('reorder_point', 'ceil(daily_demand * wait) + safety_stock')} AS point",
        f"{_floor_at_current_if_stockouts('reorder_quantity', cycle_demand)} AS quantity",
        f"{_rolling_sums('units_so_far', 'int(ceil(wait))')} AS needs",
    )
    return tuned.selectExpr(
        *STOCK.ids,
        "supplier_id",
        "reason",
        "stockouts",
        "daily_demand",
        "lead_time.days AS lead_days",
        "lead_time.basis AS lead_time_basis",
        "reorder_point",
        "reorder_quantity",
        "safety_stock",
        "if(daily_demand > 0, point, NULL) AS suggested_reorder_point",
        "if(daily_demand > 0, quantity, NULL) AS suggested_reorder_quantity",
        f"{_achieved_service_level('reorder_point')} AS current_service_level",
        f"{_achieved_service_level('point')} AS suggested_service_level",
    )


def _build_date_spine(
    snapshots: DataFrame, demand: DataFrame, today: date
) -> DataFrame:
    """Return one row per position and day, from its first snapshot or shipment to its last."""
    stock_levels = drop_null_keys(snapshots).selectExpr(
        *STOCK.key,
        "struct(supplier_id, reorder_point, reorder_quantity) AS settings",
        "if(dq_flag_null_units_on_hand, NULL, units_available) AS available",
    )
    history = DAILY_SNAPSHOT_WINDOW.tag(
        join_daily_demand(stock_levels, demand).filter(f"{_DAY} <= DATE'{today}'")
    )
    date_range_expr = (
        f"explode(sequence({_DAY}, coalesce(next.{_DAY} - 1, {_DAY}))) AS day"
    )
    filled = DAILY_SNAPSHOT_WINDOW.annotate(history, next=lead_row(_DAY)).selectExpr(
        "*", date_range_expr
    )
    return filled.selectExpr(
        *history.drop(_DAY, "units").columns,
        f"if(day = {_DAY}, coalesce(units, 0), 0) AS units",
        f"day AS {_DAY}",
    )


def _aggregate_position_history(date_spine: DataFrame) -> DataFrame:
    """Return one row per position with snapshots. `units_so_far` holds its daily running totals."""
    last_known_stock = running_max(
        f"if(available IS NULL, NULL, struct({_DAY}, available))"
    )
    series = DAILY_SNAPSHOT_WINDOW.annotate(
        date_spine, shelf=last_known_stock, so_far=running_sum("units")
    )
    series = DAILY_SNAPSHOT_WINDOW.annotate(series, before=lag_row("shelf"))
    # Demand is censored on out-of-stock days with no shipments, so exclude them.
    observed_demand = "if(shelf.available = 0 AND units = 0, NULL, units)"
    latest_setting = (
        f"max_by(settings.{{0}}, {_DAY}) FILTER (WHERE settings.{{0}} {{1}})".format
    )
    positions = series.groupBy(*STOCK.ids).agg(
        *alias_exprs(
            snapshots="count(settings)",
            supplier_id=latest_setting("supplier_id", "IS NOT NULL"),
            reorder_point=f"coalesce({latest_setting('reorder_point', '> 0')}, 0)",
            reorder_quantity=f"coalesce({latest_setting('reorder_quantity', '> 0')}, 0)",
            stockouts="count_if(shelf.available = 0 AND before.shelf.available > 0)",
            daily_demand=f"coalesce(avg({observed_demand}), 0)",
            demand_variance=f"coalesce(var_samp({observed_demand}), 0)",
            units_so_far="array_prepend(sort_array(collect_list(so_far)), 0L)",
        )
    )
    return positions.filter("snapshots > 0")


def _with_lead_time(
    df: DataFrame, deliveries: DataFrame, policy: ReorderPolicy
) -> DataFrame:
    """Add each position's `lead_time`, falling back to the supplier, then the overall estimate."""

    def build_estimate(basis: str) -> str:
        return f"""struct(
            coalesce(avg(lead_days), {policy.default_lead_days}) AS days,
            coalesce(var_samp(lead_days), 0) AS variance,
            if(count(*) > 0, '{basis}', 'DEFAULT') AS basis
        )"""

    for basis, keys in (("POSITION", list(STOCK.ids)), ("SUPPLIER", ["supplier_id"])):
        agg_expr = (
            f"if(count(*) >= {policy.min_deliveries}, {build_estimate(basis)}, NULL)"
        )
        estimates = deliveries.groupBy(*keys).agg(
            *alias_exprs(**{f"by_{basis.lower()}": agg_expr})
        )
        df = df.join(stage(estimates), keys, "left")
    overall_estimate = deliveries.selectExpr(build_estimate("OVERALL")).scalar()
    return df.withColumn("overall", overall_estimate).selectExpr(
        "*", "coalesce(by_position, by_supplier, overall) AS lead_time"
    )


def _floor_at_current_if_stockouts(current_col: str, suggested_expr: str) -> str:
    return f"greatest({suggested_expr}, if(stockouts > 0, {current_col}, NULL))"


def _rolling_sums(running_totals: str, window_size: str) -> str:
    end_totals = f"slice({running_totals}, {window_size} + 1, size({running_totals}))"
    return f"transform({end_totals}, (total, start) -> total - {running_totals}[start])"


def _achieved_service_level(reorder_point_col: str) -> str:
    return ratio(
        f"size(filter(needs, need -> need <= {reorder_point_col}))", "size(needs)"
    )
