"""Inventory reports: stock history, stockouts, alert performance and days of cover."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.dates import days_between
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.ratios import percentage, ratio
from dockside.functions.stock import alert_tier
from dockside.models.silver_stock import (
    DAILY_SNAPSHOT_WINDOW,
    filter_valid_counts,
    drop_null_keys,
)
from dockside.operators.graph import chain_ends
from dockside.operators.latest import get_latest_per_key
from dockside.operators.runs import collapse_consecutive_rows
from dockside.operators.windows import lead_row
from dockside.session import run_concurrently
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.scratch import stage

# Lookback period for average daily demand.
DEMAND_LOOKBACK_DAYS = 28

_DATE_COLUMN = "stock_snapshot_date"


def forward_fill_snapshots(
    snapshots: DataFrame, end_date: date, max_fill_days: int = 7
) -> DataFrame:
    """Return daily rows per position through `end_date`, forward-filling up to `max_fill_days`."""
    value_cols = ("units_on_hand", "units_available", "total_inventory_value")
    end_literal = f"DATE'{end_date}'"
    counts = (
        filter_valid_counts(snapshots)
        .filter(f"{_DATE_COLUMN} <= {end_literal}")
        .selectExpr(*STOCK.key, *value_cols)
    )
    fill_until = f"least(next.{_DATE_COLUMN} - 1, {_DATE_COLUMN} + {max_fill_days}, {end_literal})"
    filled = DAILY_SNAPSHOT_WINDOW.annotate(
        counts, next=lead_row(_DATE_COLUMN)
    ).selectExpr(
        "*", f"explode(sequence(0, datediff({fill_until}, {_DATE_COLUMN}))) AS carried"
    )
    return filled.selectExpr(
        *STOCK.ids,
        f"{_DATE_COLUMN} + carried AS stock_date",
        *value_cols,
        "bigint(carried) AS days_carried",
    )


def stockout_episodes(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each stockout period with its start, end and recovery dates and the prior alert tier."""
    stock_status = filter_valid_counts(snapshots).selectExpr(
        *STOCK.key, "units_available = 0 AS is_out", f"{alert_tier(settings)} AS tier"
    )
    periods = collapse_consecutive_rows(
        stock_status, DAILY_SNAPSHOT_WINDOW, ["is_out"], recall=["tier"]
    )
    return periods.filter("is_out").selectExpr(
        *STOCK.ids,
        f"{_DATE_COLUMN} AS start_date",
        "run_last AS end_date",
        "run_rows AS snapshots",
        "next_start AS recovered_on",
        "row_before.tier AS prior_tier",
    )


def count_tier_transitions(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count alert tier transitions between consecutive calendar days, per warehouse."""
    daily_tiers = drop_null_keys(snapshots).selectExpr(
        *STOCK.key, f"{alert_tier(settings)} AS tier"
    )
    transitions = (
        DAILY_SNAPSHOT_WINDOW.annotate(daily_tiers, next=lead_row(_DATE_COLUMN, "tier"))
        .filter(f"{days_between(_DATE_COLUMN, f'next.{_DATE_COLUMN}')} = 1")
        .groupBy("warehouse_id", *alias_exprs(from_tier="tier", to_tier="next.tier"))
        .agg(*alias_exprs(transitions="count(*)"))
    )
    from_tier_total = "sum(transitions) OVER (PARTITION BY warehouse_id, from_tier)"
    return transitions.selectExpr(
        "*", f"{ratio('transitions', from_tier_total)} AS share_of_from"
    )


def alert_backtest(
    snapshots: DataFrame,
    today: date,
    horizon_days: int = 7,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure how often in-stock positions ran out within `horizon_days`, per warehouse and tier.

    `stockout_pct` is the precision of a tier's alerts. `share_of_stockouts` for the OK tier is the
    miss rate of the thresholds in `settings`. Only snapshots whose horizon has elapsed are evaluated.
    """
    window_spec = f"PARTITION BY {comma_separated(STOCK.ids)} ORDER BY {_DATE_COLUMN}"
    horizon_window = (
        f"OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {horizon_days} FOLLOWING)"
    )
    outcomes = filter_valid_counts(snapshots).selectExpr(
        "*",
        f"{alert_tier(settings)} AS alert_tier",
        f"min(units_available) {horizon_window} AS lowest",
    )
    is_evaluable = (
        f"lowest IS NOT NULL AND {_DATE_COLUMN} <= DATE'{today}' - {horizon_days}"
    )
    tier_counts = (
        outcomes.filter(f"units_available > 0 AND {is_evaluable}")
        .groupBy("warehouse_id", "alert_tier")
        .agg(*alias_exprs(snapshots="count(*)", stockouts="count_if(lowest = 0)"))
    )
    warehouse_stockouts = "sum(stockouts) OVER (PARTITION BY warehouse_id)"
    return tier_counts.selectExpr(
        "*",
        f"{percentage('stockouts', 'snapshots')} AS stockout_pct",
        f"{ratio('stockouts', warehouse_stockouts)} AS share_of_stockouts",
    )


def days_of_cover(
    snapshots: DataFrame,
    demand: DataFrame,
    as_of_date: date,
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Compute days of cover per position from average demand in the 28 days before `as_of_date`.

    Cover is null if there was no demand. `extra_cols` lists additional columns to include from the
    position's latest valid snapshot.
    """
    counts = filter_valid_counts(snapshots).filter(
        f"{_DATE_COLUMN} <= DATE'{as_of_date}'"
    )
    stock_levels = counts.selectExpr(
        *STOCK.key, "units_available", "units_on_order", *extra_cols
    )
    latest_stock = get_latest_per_key(stock_levels, STOCK.ids, [_DATE_COLUMN])
    recent_demand = (
        demand.filter(
            f"ship_date BETWEEN DATE'{as_of_date}' - {DEMAND_LOOKBACK_DAYS} AND DATE'{as_of_date}' - 1"
        )
        .groupBy(*STOCK.ids)
        .agg(*alias_exprs(units="sum(units)"))
    )
    return latest_stock.join(recent_demand, list(STOCK.ids), "left").selectExpr(
        *latest_stock.columns,
        "coalesce(units, 0) AS units_shipped_28d",
        f"units_shipped_28d / {DEMAND_LOOKBACK_DAYS} AS daily_demand",
        f"{ratio('units_available', 'daily_demand')} AS days_of_cover",
    )


def aggregate_stock_by_successor(
    products: DataFrame, available_stock: DataFrame
) -> DataFrame:
    """Resolve each product's final successor and sum available units over products that share it."""
    is_replaced = all_not_null("replaced_by")
    edges = products.filter(is_replaced).selectExpr(
        "sku_id AS node", "replaced_by AS target"
    )
    units_by_sku = available_stock.groupBy("sku_id").agg(
        *alias_exprs(units="sum(units_available)")
    )
    successors, stock = run_concurrently(
        products.sparkSession,
        [partial(chain_ends, edges), partial(stage, units_by_sku)],
    )
    resolved_products = stage(
        products.join(successors.withColumnRenamed("node", "sku_id"), "sku_id", "left")
        .join(stock, "sku_id", "left")
        .selectExpr(
            "sku_id",
            f"if({is_replaced}, chain_end, sku_id) AS final_sku_id",
            f"if({is_replaced}, hops, 0) AS hops",
            f"{is_replaced} AND chain_end IS NULL AS is_looped",
            "coalesce(units, 0) AS units_available",
        )
    )
    family_aggs = alias_exprs(family_units_available="sum(units_available)")
    family_totals = stage(resolved_products.groupBy("final_sku_id").agg(*family_aggs))
    joined = resolved_products.join(family_totals, "final_sku_id", "left")
    return joined.selectExpr(*resolved_products.columns, "family_units_available")
