"""Gold alerts: the stock positions that need a buyer's attention."""

from pyspark.sql import DataFrame

from dockside.functions.expressions import comma_separated, alias_exprs
from dockside.functions.stock import (
    NO_ALERT,
    alert_tier,
    coverage_ratio,
    revenue_at_risk,
    suggested_quantity,
)
from dockside.models.silver_stock import STOCK_DQ_FLAGS
from dockside.settings import DEFAULT_SETTINGS, Settings

ALERT_KEY = ("warehouse_id", "sku_id", "alert_date")


def has_alert_or_quality_flag(settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL predicate matching silver stock rows with an alert or a data quality flag.

    Flagged rows match even when their tier is OK, because that tier is based on an imputed value.
    """
    return " OR ".join([*STOCK_DQ_FLAGS, f"{alert_tier(settings)} != '{NO_ALERT}'"])


def build_low_stock_alerts(
    snapshots: DataFrame,
    warehouses: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the alert table from silver stock rows with an alert or a data quality flag.

    The stock feed has no region, so it is joined from `warehouses`, or null if that is omitted.
    """
    flagged = snapshots.filter(has_alert_or_quality_flag(settings))
    if warehouses is None:
        with_region = flagged.selectExpr("*", "string(NULL) AS region")
    else:
        with_region = flagged.join(
            warehouses.select("warehouse_id", "region"), "warehouse_id", "left"
        )

    return with_region.selectExpr(
        "warehouse_id",
        "sku_id",
        "stock_snapshot_date AS alert_date",
        "product_name",
        "category",
        "supplier_id",
        "warehouse_zone",
        "region",
        "units_on_hand",
        "units_reserved",
        "units_available",
        "units_on_order",
        "reorder_point",
        "reorder_quantity",
        "unit_cost",
        "unit_price",
        "total_inventory_value",
        f"{alert_tier(settings)} AS alert_tier",
        f"{suggested_quantity()} AS suggested_reorder_qty",
        f"{coverage_ratio()} AS stock_coverage_ratio",
        f"{revenue_at_risk()} AS revenue_at_risk",
        *STOCK_DQ_FLAGS,
    )


def diff_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes (INSERT, UPDATE or DELETE) between two versions of the alert table."""
    value_struct = f"struct({comma_separated(name for name in new.columns if name not in ALERT_KEY)})"
    unioned = old.selectExpr(*ALERT_KEY, f"{value_struct} AS old").unionByName(
        new.selectExpr(*ALERT_KEY, f"{value_struct} AS new"), allowMissingColumns=True
    )
    paired = unioned.groupBy(*ALERT_KEY).agg(
        *alias_exprs(old="max(old)", new="max(new)")
    )
    return paired.filter("old IS DISTINCT FROM new").selectExpr(
        *ALERT_KEY,
        "if(old IS NULL, 'INSERT', if(new IS NULL, 'DELETE', 'UPDATE')) AS change_type",
        "old.alert_tier AS old_tier",
        "new.alert_tier AS new_tier",
        "old.revenue_at_risk AS old_revenue_at_risk",
        "new.revenue_at_risk AS new_revenue_at_risk",
    )
