"""Silver shipping: the latest scan per shipment, with standardized codes and delivery metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockside.feeds import AUDIT_SCHEMA, SHIPPING
from dockside.functions.dates import days_between
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.text import (
    SERVICE_LEVELS,
    SHIPMENT_STATUSES,
    normalize_text,
    normalize_columns,
    normalize_code,
)
from dockside.operators.latest import (
    get_latest_per_key,
    get_ordering_columns,
    with_normalized_ids,
)

# Data quality flags and their conditions, evaluated against the raw scan.
SHIPPING_FLAGS = {
    "dq_flag_missing_promised_delivery": "promised_delivery IS NULL",
    "dq_flag_missing_ship_date": "ship_date IS NULL",
    "dq_flag_zero_units_shipped": "(units_shipped != 0) IS NOT TRUE",
}
_NORMALIZED_COLUMNS = (
    *SHIPPING.ids,
    "warehouse_id",
    "customer_id",
    "sku_id",
    "carrier_id",
    "region",
)
_REPLACED_COLUMNS = (
    "service_level",
    "shipment_status",
    "units_shipped",
    "shipping_cost",
)

# Raw values break ties between scans, so stored rows retain the originals of cleaned values.
_RAW_VALUE_FIELDS = comma_separated(
    [
        *(f"nullif({c}, {normalize_text(c)}) AS {c}" for c in _NORMALIZED_COLUMNS[1:]),
        *_REPLACED_COLUMNS,
    ]
)
RAW_VALUES_STRUCT = f"struct(nullif(_sent_shipment_id, shipment_id) AS shipment_id, {_RAW_VALUE_FIELDS}) AS _as_sent"

# Sort key for silver rows with `_as_sent`, matching how `deduplicate_scans` orders raw scans.
SCAN_PRECEDENCE = "struct({})".format(
    comma_separated(
        (
            f"coalesce(_as_sent.{c}, {c})"
            if c in _NORMALIZED_COLUMNS
            else f"_as_sent.{c}" if c in _REPLACED_COLUMNS else c
        )
        for c in get_ordering_columns(SHIPPING.trusted_by, SHIPPING.raw_columns)
    )
)

_ORDER_LINE_COLUMNS = (
    *SHIPPING.key,
    "warehouse_id",
    "customer_id",
    "sku_id",
    "units_shipped",
    "shipping_cost",
    "ship_date",
    "promised_delivery",
    "actual_delivery",
    "is_delivered",
    "delivery_met_promise",
)


def silver_shipping(scans: DataFrame) -> DataFrame:
    """Return one cleaned row per shipment from raw or bronze scans.

    A shipment with multiple orders reports only one order's units and cost. Use `order_lines`
    for demand and freight metrics.
    """
    return clean_shipping_scans(deduplicate_scans(scans))


def deduplicate_scans(
    scans: DataFrame, key: Sequence[str] = ("shipment_id",)
) -> DataFrame:
    """Normalize the IDs in `key` and return the latest scan per key. Other columns stay raw."""
    id_columns = [name for name in SHIPPING.ids if name in key]
    return get_latest_per_key(
        with_normalized_ids(scans, id_columns), key, SHIPPING.trusted_by
    )


def clean_shipping_scans(
    scans: DataFrame, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Convert scans to the silver schema, passing through any audit columns.

    A delivery requires both the status and a date, since returns keep their delivery date. Flags
    are false rather than null when unknown. `extra_exprs` adds columns computed from the raw scan.
    """
    return scans.selectExpr(
        *normalize_columns(_NORMALIZED_COLUMNS),
        f"{normalize_code('service_level', SERVICE_LEVELS)} AS service_level_normalized",
        f"{normalize_code('shipment_status', SHIPMENT_STATUSES)} AS shipment_status_normalized",
        "coalesce(units_shipped, 0) AS units_shipped",
        "coalesce(shipping_cost, 0BD) AS shipping_cost",
        "ship_date",
        "promised_delivery",
        "actual_delivery",
        "event_timestamp",
        f"{_build_delivered_condition('actual_delivery <= promised_delivery')} AS delivery_met_promise",
        f"{_build_delivered_condition('actual_delivery IS NOT NULL')} AS is_delivered",
        f"{days_between('promised_delivery', 'actual_delivery')} AS days_late",
        *(name for name in AUDIT_SCHEMA.names if name in scans.columns),
        *(f"{condition} AS {name}" for name, condition in SHIPPING_FLAGS.items()),
        *extra_exprs,
    )


def order_lines(
    scans: DataFrame, columns: Sequence[str] = _ORDER_LINE_COLUMNS
) -> DataFrame:
    """Return one cleaned row per shipment and order.

    Units and cost repeat across scans, so they are not summed.
    """
    deduplicated_df = deduplicate_scans(
        scans.filter(all_not_null(*SHIPPING.key)), SHIPPING.key
    )
    return clean_shipping_scans(deduplicated_df).selectExpr(*columns)


def daily_demand(order_lines_df: DataFrame) -> DataFrame:
    """Sum shipped `units` per warehouse, product and `ship_date`. Returns don't reduce demand."""
    key = ("warehouse_id", "sku_id", "ship_date")
    shipped_df = order_lines_df.filter(f"units_shipped > 0 AND {all_not_null(*key)}")
    return shipped_df.groupBy(*key).agg(*alias_exprs(units="sum(units_shipped)"))


def _build_delivered_condition(condition: str) -> str:
    return f"(shipment_status_normalized = 'DELIVERED' AND {condition}) IS TRUE"
