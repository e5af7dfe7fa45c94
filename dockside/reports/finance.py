"""Finance reports: working capital, inventory turnover, excess stock and revenue analysis."""

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.expressions import all_not_null, alias_exprs
from dockside.functions.ratios import ratio
from dockside.models.silver_stock import drop_null_keys
from dockside.operators.as_of import as_of_join
from dockside.operators.windows import OrderedGroups, row_number, running_sum
from dockside.sources.scratch import stage_with_metrics

_DATE_COLUMN = "stock_snapshot_date"


def working_capital(snapshots: DataFrame) -> DataFrame:
    """Compute daily inventory value and day-over-day change at total, warehouse and category level."""
    group_cols = [_DATE_COLUMN, "warehouse_id", "category"]
    measures = {
        "positions": "count(*)",
        "inventory_value": "sum(total_inventory_value)",
        "unvalued_positions": "count_if(dq_flag_missing_cost OR dq_flag_null_units_on_hand)",
    }
    category_totals = (
        snapshots.filter(all_not_null(_DATE_COLUMN))
        .groupBy(*group_cols)
        .agg(*alias_exprs(**measures))
    )
    report_level = """CASE
        WHEN grouping(warehouse_id) = 1 THEN 'TOTAL'
        WHEN grouping(category) = 1 THEN 'WAREHOUSE'
        ELSE 'CATEGORY'
    END"""
    rollup = category_totals.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(
        *alias_exprs(
            report_level=report_level, **{name: f"sum({name})" for name in measures}
        )
    )

    window = f"OVER (PARTITION BY report_level, warehouse_id, category ORDER BY {_DATE_COLUMN})"
    change = f"inventory_value - lag(inventory_value) {window}"
    return rollup.selectExpr(
        _DATE_COLUMN,
        "report_level",
        "warehouse_id",
        "category",
        *measures,
        f"if(datediff({_DATE_COLUMN}, lag({_DATE_COLUMN}) {window}) = 1, {change}, NULL) AS value_change",
    )


def revenue_exposure(alerts: DataFrame) -> DataFrame:
    """Aggregate revenue at risk by day, region and tier.

    Unpriced products contribute no revenue at risk, so they are reported in `unpriced_count`.
    """
    exposure = alerts.groupBy("alert_date", "region", "alert_tier").agg(
        *alias_exprs(
            alert_count="count(*)",
            unpriced_count="count_if(unit_price = 0)",
            total_revenue_at_risk="sum(revenue_at_risk)",
        )
    )
    day_total = "sum(total_revenue_at_risk) OVER (PARTITION BY alert_date)"
    return exposure.selectExpr(
        "*", f"{ratio('total_revenue_at_risk', day_total)} AS share_of_day"
    )


def inventory_turnover(snapshots: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute monthly turnover (cost shipped / average inventory value) per warehouse and category."""
    daily_aggs = alias_exprs(
        units="sum(units)",
        cost="sum(units * unit_cost)",
        value="sum(total_inventory_value)",
    )
    daily_totals = (
        drop_null_keys(snapshots)
        .join(
            demand.withColumnRenamed("ship_date", _DATE_COLUMN), list(STOCK.key), "left"
        )
        .fillna(0, ["units"])
        .groupBy(_DATE_COLUMN, "warehouse_id", "category")
        .agg(*daily_aggs)
    )
    average_value = ratio("sum(value)", "count(*)")
    month = alias_exprs(month_start=f"trunc({_DATE_COLUMN}, 'month')")
    return daily_totals.groupBy(*month, "warehouse_id", "category").agg(
        *alias_exprs(
            units_shipped="sum(units)",
            cost_shipped="sum(cost)",
            avg_inventory_value=average_value,
            turns=f"if(sum(value) > 0, {ratio('sum(cost)', average_value)}, NULL)",
        )
    )


def excess_stock(cover: DataFrame, max_cover_days: int = 60) -> DataFrame:
    """Return positions whose stock exceeds both their reorder point and `max_cover_days` of demand.

    `cover` is the output of `days_of_cover`, including `reorder_point` and `unit_cost`.
    """
    required_units = (
        f"greatest(ceil(units_shipped_28d * {max_cover_days} / 28), reorder_point)"
    )
    return cover.selectExpr(
        *STOCK.key,
        "units_available",
        "units_on_order",
        "days_of_cover",
        "units_shipped_28d = 0 AS is_idle",
        f"units_available - {required_units} AS excess_units",
        "excess_units * unit_cost AS excess_value",
    ).filter("excess_units > 0")


def assign_abc_classes(
    snapshots: DataFrame,
    demand: DataFrame,
    a_share_pct: int = 80,
    b_share_pct: int = 95,
) -> DataFrame:
    """Classify products by shipped revenue, pricing each day's demand at the last known price.

    Products are ranked by descending revenue. A product is class A if higher-ranked products make
    up less than `a_share_pct` of total revenue, B if less than `b_share_pct`, and C otherwise.
    """
    prices = snapshots.filter("unit_price > 0").selectExpr(
        *STOCK.ids,
        f"{_DATE_COLUMN} AS ship_date",
        f"struct({_DATE_COLUMN}, unit_price) AS price",
    )
    priced_demand = as_of_join(
        demand, prices, STOCK.ids, "ship_date", "price", unbounded=[]
    )
    sales_aggs = alias_exprs(
        units_shipped="sum(units)", revenue="sum(units * nvl(price.unit_price, 0BD))"
    )
    products, totals = stage_with_metrics(
        priced_demand.groupBy("sku_id").agg(*sales_aggs),
        products="count(*)",
        revenue="nvl(sum(revenue), 0)",
    )

    revenue_window = OrderedGroups.whole_table(
        products, totals["products"], ["revenue DESC", "sku_id"]
    )
    ranked = revenue_window.annotate(
        products, revenue_rank=row_number(), cumulative_revenue=running_sum("revenue")
    )
    scaled_preceding_revenue = "(cumulative_revenue - revenue) * 100"
    total_revenue = f"{totals['revenue']:f}BD"
    abc_class = f"""CASE
        WHEN {scaled_preceding_revenue} < {total_revenue} * {a_share_pct} THEN 'A'
        WHEN {scaled_preceding_revenue} < {total_revenue} * {b_share_pct} THEN 'B'
        ELSE 'C'
    END"""
    return ranked.selectExpr("*", f"{abc_class} AS abc_class")
