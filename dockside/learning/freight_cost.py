"""Estimate expected shipping costs to detect overbilling.

Carriers charge a base fee plus a rate per kilogram. This tariff is fitted by least squares per
service, carrier and route type, falling back to coarser tariffs for rare or unseen combinations.
"""

from datetime import date

from pyspark.sql import DataFrame

from dockside.functions.dates import days_before
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.sources.scratch import stage, stage_with_metrics

OVERCHARGE_RATIO_THRESHOLD = 2

# A separate tariff is fitted for each prefix of this key that has enough shipments.
_TARIFF_KEY = ["service", "carrier_id", "is_cross_region"]
_MIN_SHIPMENTS = 30


def audit_freight(
    shipments: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    today: date,
    scored_days: int = 21,
) -> DataFrame:
    """Estimate `expected_cost` for shipments in the last `scored_days`, training on older ones."""
    is_training = f"ship_date < DATE'{days_before(today, scored_days)}'"
    charges, metrics = stage_with_metrics(
        _prepare_charges(shipments, products, warehouses),
        weight=f"coalesce(avg(if({is_training}, unit_weight_kg, NULL)), 1)",
    )
    weight_expr = f"units_shipped * coalesce(unit_weight_kg, {metrics['weight']}D)"
    with_weight = charges.selectExpr("*", f"{weight_expr} AS weight_kg")

    # Past overbilling would inflate the tariffs, so refit them without the suspect charges.
    training = with_weight.filter(is_training)
    inliers = _apply_tariffs(training, _fit_tariffs(training)).filter("NOT is_suspect")
    audited = _apply_tariffs(
        with_weight.filter(f"NOT {is_training}"), _fit_tariffs(inliers)
    )
    return audited.selectExpr(
        "shipment_id", "shipping_cost", "expected_cost", "is_suspect"
    )


def _prepare_charges(
    shipments: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    valid_products = products.filter(
        "unit_weight_kg >= 0 AND unit_weight_kg < double('inf')"
    )
    warehouse_regions = warehouses.selectExpr("warehouse_id", "region AS home_region")
    return (
        shipments.filter(all_not_null("shipment_id", "ship_date"))
        .filter("units_shipped > 0 AND shipping_cost > 0")
        .join(valid_products.select("sku_id", "unit_weight_kg"), "sku_id", "left")
        .join(warehouse_regions, "warehouse_id", "left")
        .selectExpr(
            "shipment_id",
            "ship_date",
            "shipping_cost",
            "units_shipped",
            "unit_weight_kg",
            "carrier_id",
            "service_level_normalized AS service",
            "region != home_region AS is_cross_region",
        )
    )


def _fit_tariffs(charges: DataFrame) -> DataFrame:
    cost = "double(shipping_cost)"
    per_kg = f"greatest(regr_slope({cost}, weight_kg), 0)"
    tariff = f"""struct(
        avg({cost}) - {per_kg} * avg(weight_kg) AS base, {per_kg} AS per_kg, min({cost}) AS minimum
    )"""
    depth = f"{len(_TARIFF_KEY)} - bit_count(grouping_id())"
    agg_exprs = alias_exprs(depth=depth, shipments="count(*)", tariff=tariff)
    tariffs = charges.rollup(*_TARIFF_KEY).agg(*agg_exprs)
    return stage(tariffs.filter(f"shipments >= {_MIN_SHIPMENTS} OR depth = 0"))


def _apply_tariffs(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    joined = charges.withColumn(
        "tariff_0", tariffs.filter("depth = 0").select("tariff").scalar()
    )
    tariff_cols = ["tariff_0"]
    for depth in range(1, len(_TARIFF_KEY) + 1):
        join_keys = _TARIFF_KEY[:depth]
        tariff_col = f"tariff_{depth}"
        lookup = tariffs.filter(f"depth = {depth}").selectExpr(
            *join_keys, f"tariff AS {tariff_col}"
        )
        joined = joined.join(lookup, join_keys, "left")
        tariff_cols = [tariff_col, *tariff_cols]

    price = "greatest(tariff.base + tariff.per_kg * weight_kg, tariff.minimum)"
    finite_price = f"if({price} < double('inf'), {price}, tariff.minimum)"
    return joined.selectExpr(
        "*", f"coalesce({comma_separated(tariff_cols)}) AS tariff"
    ).selectExpr(
        *charges.columns,
        # Without training data there is no tariff, so default to an arbitrary positive cost.
        f"coalesce({finite_price}, 1) AS expected_cost",
        f"shipping_cost > expected_cost * {OVERCHARGE_RATIO_THRESHOLD} AS is_suspect",
    )
