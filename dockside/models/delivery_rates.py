"""Gold delivery rates: on-time performance by carrier, day and lane."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions.delivery import IS_NEXT_DAY, IS_SCORABLE, rates_from_counts
from dockside.functions.expressions import all_not_null, alias_exprs
from dockside.settings import DEFAULT_SETTINGS, Settings

RATE_KEY = (
    "ship_date",
    "warehouse_id",
    "carrier_id",
    "region",
    "service_level_normalized",
)

_ADDITIVE_MEASURES = (
    "total_shipments",
    "total_shipping_cost",
    "delivered_count",
    "exception_count",
    "on_time_delivered_count",
    "ndd_total",
    "ndd_on_time_count",
)


def build_delivery_rates(
    shipments: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Compute volumes, rates and tier for each group with at least one scorable silver shipment.

    Shipments still in progress count against the rates. Unscorable shipments are counted in
    `dq_excluded_shipment_count` in the same aggregation. For groups with a null key, that count is
    reported as 0 unless `null_safe` is set.
    """
    volume_aggs = {
        "total_shipments": "count_if(scored)",
        "total_units_shipped": "sum(units_shipped) FILTER (WHERE scored)",
        "total_shipping_cost": "sum(shipping_cost) FILTER (WHERE scored)",
        "delivered_count": "count_if(scored AND is_delivered)",
        "in_transit_count": "count_if(scored AND status = 'IN_TRANSIT')",
        "exception_count": "count_if(scored AND status = 'EXCEPTION')",
        "pending_count": "count_if(scored AND status = 'PENDING')",
        "on_time_delivered_count": "count_if(scored AND delivery_met_promise)",
    }
    lateness_aggs = {
        "avg_days_late": "avg(days_late) FILTER (WHERE scored AND days_late > 0)",
        "max_days_late": "max(days_late) FILTER (WHERE scored)",
    }
    aggregated = (
        shipments.selectExpr("*", f"{IS_SCORABLE} AS scored")
        .withColumnRenamed("shipment_status_normalized", "status")
        .groupBy(*RATE_KEY)
        .agg(
            *alias_exprs(
                **volume_aggs, **lateness_aggs, excluded="count_if(NOT scored)"
            )
        )
    )

    # Service level is part of the grouping key, so either all or none of a group is next-day.
    next_day_exprs = {
        "ndd_total": "total_shipments",
        "ndd_on_time_count": "on_time_delivered_count",
        "ndd_late_count": "delivered_count - on_time_delivered_count",
        "ndd_exception_count": "exception_count",
    }
    excluded_expr = (
        "excluded" if null_safe else f"if({all_not_null(*RATE_KEY)}, excluded, 0)"
    )
    return aggregated.filter("total_shipments > 0").selectExpr(
        *RATE_KEY,
        *volume_aggs,
        *(
            f"if({IS_NEXT_DAY}, {expr}, 0) AS {name}"
            for name, expr in next_day_exprs.items()
        ),
        *lateness_aggs,
        *rates_from_counts(settings),
        f"{excluded_expr} AS dq_excluded_shipment_count",
    )


def roll_up_rates(
    rates: DataFrame, *keys: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the rate table to a coarser grain, recomputing the rates from summed counts."""
    sum_aggs = alias_exprs(**{name: f"sum({name})" for name in _ADDITIVE_MEASURES})
    aggregated = rates.groupBy(*map(F.expr, keys)).agg(*sum_aggs)
    return aggregated.selectExpr("*", *rates_from_counts(settings))
