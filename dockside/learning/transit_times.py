"""Estimate carrier transit times, accounting for undelivered shipments."""

from datetime import date

from pyspark.sql import DataFrame

from dockside.functions.dates import days_between
from dockside.functions.expressions import comma_separated, alias_exprs

_SERVICE_KEY = ("carrier_id", "service_level_normalized")


def estimate_delivery_curves(shipments: DataFrame, today: date) -> DataFrame:
    """Estimate the cumulative `share_delivered` by days in transit, per carrier and service.

    Quantiles of delivered shipments underestimate transit times because they omit slow and lost
    shipments. This uses the Kaplan-Meier estimator: undelivered shipments stay in the risk set
    (`under_way`) until they are right-censored at `today`. Deliveries with no date, or dated
    before dispatch, are uninformative and excluded.
    """
    end_date = (
        f"if(shipment_status_normalized = 'DELIVERED', actual_delivery, DATE'{today}')"
    )
    counts_by_duration = (
        shipments.selectExpr(
            "*", f"{days_between('ship_date', end_date)} AS transit_days"
        )
        .filter("transit_days >= 0")
        .groupBy(*_SERVICE_KEY, "transit_days")
        .agg(*alias_exprs(last_seen="count(*)", delivered="count_if(is_delivered)"))
    )

    window_spec = f"PARTITION BY {comma_separated(_SERVICE_KEY)} ORDER BY transit_days"
    event_table = counts_by_duration.selectExpr(
        *_SERVICE_KEY,
        "transit_days",
        f"sum(last_seen) OVER ({window_spec} DESC) AS under_way",
        "delivered",
    ).filter("delivered > 0")
    survival_probability = (
        f"exp(sum(ln(1 - delivered / under_way)) OVER ({window_spec}))"
    )
    share_delivered = f"if(delivered < under_way, 1 - {survival_probability}, 1)"
    return event_table.selectExpr("*", f"{share_delivered} AS share_delivered")
