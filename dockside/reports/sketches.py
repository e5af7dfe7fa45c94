"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame

from dockside.functions.dates import days_between, week_start
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.text import normalize_text, normalize_columns

_PERCENTILES = (50, 95, 99)


def estimate_customer_reach(scans: DataFrame, log2_sketch_size: int = 14) -> DataFrame:
    """Estimate distinct customers and orders per week and carrier, with totals under null keys.

    Totals are merged from the weekly theta sketches. Counts are exact up to the sketch size;
    beyond that, the default size has a standard error of 0.8%.
    """

    def build_sketch_expr(column: str) -> str:
        # Sketches ignore empty strings, which are valid IDs here, so prefix every value.
        return f"theta_sketch_agg('#' || {normalize_text(column)}, {log2_sketch_size})"

    def build_estimate_expr(sketch_column: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({sketch_column}, {log2_sketch_size}))"

    weekly_sketches = (
        scans.filter(all_not_null("ship_date", "carrier_id"))
        .groupBy(
            *alias_exprs(
                week_start=week_start("ship_date"),
                carrier_id=normalize_text("carrier_id"),
            )
        )
        .agg(
            *alias_exprs(
                scans="count(*)",
                customers=build_sketch_expr("customer_id"),
                orders=build_sketch_expr("order_id"),
            )
        )
    )
    metrics = {
        "row_count": "sum(scans)",
        "approx_customers": build_estimate_expr("customers"),
        "approx_orders": build_estimate_expr("orders"),
    }
    totals = weekly_sketches.cube("week_start", "carrier_id").agg(
        *alias_exprs(**metrics)
    )
    # A cube over empty input has no grand total row, so add a zero-valued fallback.
    zero_totals = scans.sparkSession.range(1).selectExpr(
        "NULL", "NULL", *["0L"] * len(metrics)
    )
    max_exprs = alias_exprs(**{name: f"max({name})" for name in metrics})
    return totals.union(zero_totals).groupBy("week_start", "carrier_id").agg(*max_exprs)


def estimate_carrier_quantiles(
    shipments: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate transit-day and cost percentiles of delivered shipments per carrier and service.

    Each estimate is a value from the group, with a relative rank error of at most 1 / `accuracy`.
    """
    group_keys = ("carrier_id", "service_level_normalized")
    measures = {
        "transit": days_between("ship_date", "actual_delivery"),
        "cost": "shipping_cost",
    }
    fractions = comma_separated(str(percentile / 100) for percentile in _PERCENTILES)
    quantile_exprs = {
        name: f"percentile_approx({expr}, array({fractions}), {accuracy})"
        for name, expr in measures.items()
    }
    percentile_columns = (
        f"{name}[{index}] AS {name}_p{percentile}"
        for name in measures
        for index, percentile in enumerate(_PERCENTILES)
    )
    return (
        shipments.filter(
            "is_delivered AND ship_date <= actual_delivery AND shipping_cost > 0"
        )
        .groupBy(*group_keys)
        .agg(*alias_exprs(shipments="count(*)", **quantile_exprs))
        .selectExpr(*group_keys, "shipments", *percentile_columns)
    )


def find_frequent_products(scans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products that account for at least `min_share` of a warehouse's scans.

    The frequent-items sketch is sized to keep the error below 10% of `min_share`. A cutoff at 75%
    of `min_share` therefore gives no false negatives and excludes products below half of it.
    """
    cutoff = 0.75 * min_share
    max_results = int(1 / cutoff) + 1
    max_items_tracked = int(40 / min_share)
    top_k_expr = f"approx_top_k(sku_id, {2 * max_results}, {max_items_tracked})"
    return (
        scans.filter(all_not_null("warehouse_id", "sku_id"))
        .selectExpr(*normalize_columns(["warehouse_id", "sku_id"]))
        .groupBy("warehouse_id")
        .agg(*alias_exprs(warehouse_rows="count(*)", top=top_k_expr))
        .selectExpr(
            "warehouse_id", "warehouse_rows", "inline(top) AS (sku_id, approx_rows)"
        )
        .filter(f"approx_rows >= warehouse_rows * {cutoff}")
        .selectExpr("warehouse_id", "sku_id", "warehouse_rows", "approx_rows")
    )
