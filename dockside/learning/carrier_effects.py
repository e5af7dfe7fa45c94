"""Estimate each carrier's effect on missed next-day deliveries, controlling for lane difficulty.

A shipment's miss probability is modelled as its lane's rate times its carrier's factor. The two
are fitted alternately by iterative proportional fitting on the counts per lane and carrier.
"""

from datetime import date

from pyspark.sql import DataFrame

from dockside.functions.delivery import IS_NEXT_DAY
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.ratios import ratio
from dockside.sources.scratch import stage

_LANE = ["warehouse_id", "region"]
_ITERATIONS_PER_JOB = 5


def fit_miss_factors(
    shipments: DataFrame, as_of_date: date, iterations: int = 20
) -> DataFrame:
    """Return each carrier's actual misses, expected misses and their ratio as `miss_factor`.

    Each iteration's windows run over pre-aggregated counts, so their size is bounded by the number
    of warehouses, regions and carriers rather than by shipment volume.
    """
    counts = (
        shipments.filter(f"{IS_NEXT_DAY} AND promised_delivery < DATE'{as_of_date}'")
        .filter(all_not_null("ship_date", "carrier_id", *_LANE))
        .groupBy(*_LANE, "carrier_id")
        .agg(
            *alias_exprs(
                shipments="count(*)", misses="count_if(NOT delivery_met_promise)"
            )
        )
    )
    lane_window = f"OVER (PARTITION BY {comma_separated(_LANE)})"
    carrier_window = "OVER (PARTITION BY carrier_id)"
    lane_rate = _windowed_miss_ratio("shipments * factor", lane_window)
    estimates = counts.selectExpr("*", "1D AS factor")
    for iteration in range(iterations):
        estimates = estimates if iteration % _ITERATIONS_PER_JOB else stage(estimates)
        estimates = estimates.selectExpr(
            *counts.columns, f"shipments * {lane_rate} AS expected"
        ).selectExpr(
            "*", f"{_windowed_miss_ratio('expected', carrier_window)} AS factor"
        )
    return estimates.groupBy("carrier_id").agg(
        *alias_exprs(
            shipments="sum(shipments)",
            misses="sum(misses)",
            expected_misses="sum(expected)",
            miss_factor=_windowed_miss_ratio("expected"),
        )
    )


def _windowed_miss_ratio(exposure: str, window: str = "") -> str:
    return f"coalesce({ratio(f'sum(misses) {window}', f'sum({exposure}) {window}')}, 0)"
