"""Predict at dispatch time which shipments will miss their promised delivery date."""

from datetime import date

from pyspark.sql import DataFrame

from dockside.functions.dates import days_before
from dockside.functions.expressions import all_not_null
from dockside.learning.risk import RiskModel
from dockside.sources.scratch import stage

# Features available at dispatch time.
_FEATURES = {
    "carrier": "carrier_id",
    "service": "service_level_normalized",
    "origin": "warehouse_id",
    "destination": "region",
    "is_cross_region": "region != home_region",
    "weekday": "weekday(ship_date)",
    "promised_days": "datediff(promised_delivery, ship_date)",
}


def score_late_delivery_risk(
    shipments: DataFrame, warehouses: DataFrame, today: date, scored_days: int = 21
) -> DataFrame:
    """Score shipments from the last `scored_days` with a model trained on those due earlier.

    `missed` is the label, and is null until the promised delivery date has passed.
    """
    required_cols = ("shipment_id", "ship_date", "promised_delivery")
    warehouse_regions = warehouses.selectExpr("warehouse_id", "region AS home_region")
    examples = stage(
        shipments.filter(all_not_null(*required_cols))
        .join(warehouse_regions, "warehouse_id", "left")
        .selectExpr(
            *required_cols,
            f"if(promised_delivery < DATE'{today}', NOT delivery_met_promise, NULL) AS missed",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )

    cutoff = f"DATE'{days_before(today, scored_days)}'"
    training = examples.filter(f"ship_date < {cutoff} AND promised_delivery < {cutoff}")
    model = RiskModel.fit(training, list(_FEATURES), "missed", usual_effect=0.15)
    scored = model.score(examples.filter(f"ship_date >= {cutoff}"), "miss_probability")
    return scored.selectExpr("shipment_id", "missed", "miss_probability")
