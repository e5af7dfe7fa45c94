"""Silver stock: one deduplicated, cleaned row per warehouse, product and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockside.feeds import AUDIT_SCHEMA, STOCK
from dockside.functions.expressions import all_not_null
from dockside.functions.text import UNKNOWN, normalize_text, normalize_columns
from dockside.operators.latest import (
    get_latest_per_key_unskewed,
    get_latest_per_key,
    with_normalized_ids,
)
from dockside.operators.windows import OrderedGroups
from dockside.sources.splits import estimate_shuffle_partitions

# Snapshots per warehouse and product. Group size is bounded, with at most one row per day.
DAILY_SNAPSHOT_WINDOW = OrderedGroups(
    STOCK.ids, ["stock_snapshot_date"], sized_tasks=True
)

# The record that sorts highest by these columns is a product's current state in a warehouse.
LATEST_SNAPSHOT_ORDER = ("stock_snapshot_date", *STOCK.trusted_by)

# Data quality flags and their conditions, evaluated against the raw record.
STOCK_DQ_FLAGS = {
    "dq_flag_null_units_on_hand": "units_on_hand IS NULL",
    "dq_flag_missing_cost": "(unit_cost != 0) IS NOT TRUE",
    "dq_flag_missing_reorder_point": "(reorder_point != 0) IS NOT TRUE",
}
_QUANTITY_COLUMNS = (
    "units_on_hand",
    "units_reserved",
    "units_on_order",
    "reorder_point",
    "reorder_quantity",
)
_PRICE_COLUMNS = ("unit_cost", "unit_price")


def silver_stock(records: DataFrame) -> DataFrame:
    """Clean raw or bronze records into one row per warehouse, product and snapshot date."""
    return clean_stock_records(deduplicate_records(records))


def deduplicate_records(
    records: DataFrame, key: Sequence[str] = STOCK.key
) -> DataFrame:
    """Return the latest record per key, with normalized IDs and all other columns raw.

    IDs are normalized first so that formatting variants don't leave duplicates.
    """
    return get_latest_per_key(
        with_normalized_ids(records, STOCK.ids), key, STOCK.trusted_by
    )


def deduplicate_key_variants(variants_df: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_records`, for input that has one record per raw key."""
    return get_latest_per_key_unskewed(
        with_normalized_ids(variants_df, STOCK.ids),
        STOCK.key,
        STOCK.trusted_by,
        STOCK.ids,
    )


def get_current_records(records: DataFrame) -> DataFrame:
    """Return the latest record of the most recent snapshot for each warehouse and product."""
    return get_latest_per_key(
        with_normalized_ids(drop_null_keys(records), STOCK.ids),
        STOCK.ids,
        LATEST_SNAPSHOT_ORDER,
    )


def clean_stock_records(deduplicated_df: DataFrame) -> DataFrame:
    """Convert deduplicated records to the silver schema, passing through any audit columns.

    Missing quantities and prices default to 0 so that nulls don't propagate through arithmetic.
    Data quality flags use the raw values, which distinguishes an imputed 0 from a counted one.
    """
    audit_columns = [
        "last_counted_at",
        *(name for name in AUDIT_SCHEMA.names if name in deduplicated_df.columns),
    ]
    cleaning_exprs = {
        "product_name": "trim(product_name)",
        "category": f"coalesce({normalize_text('category')}, 'UNCATEGORIZED')",
        "supplier_id": normalize_text("supplier_id"),
        "warehouse_zone": f"coalesce({normalize_text('warehouse_zone')}, '{UNKNOWN}')",
        **{name: f"coalesce({name}, 0)" for name in _QUANTITY_COLUMNS},
        **{name: f"coalesce({name}, 0BD)" for name in _PRICE_COLUMNS},
    }
    cleaned_df = deduplicated_df.selectExpr(
        *STOCK.key,
        *audit_columns,
        *(
            f"{expr} AS {name}"
            for name, expr in (cleaning_exprs | STOCK_DQ_FLAGS).items()
        ),
    )
    return cleaned_df.selectExpr(
        *STOCK.key,
        *cleaning_exprs,
        "greatest(units_on_hand - units_reserved, 0) AS units_available",
        "units_on_hand * unit_cost AS total_inventory_value",
        *audit_columns,
        *STOCK_DQ_FLAGS,
    )


def join_daily_demand(counts_df: DataFrame, demand_df: DataFrame) -> DataFrame:
    """Full outer join stock counts with shipped `units` on warehouse, product and date."""
    shipped_df = demand_df.withColumnRenamed("ship_date", "stock_snapshot_date")
    join_keys = list(STOCK.key)
    num_partitions = estimate_shuffle_partitions(counts_df, shipped_df)
    return counts_df.repartition(num_partitions, *join_keys).join(
        shipped_df.repartition(num_partitions, *join_keys), join_keys, "full"
    )


def get_snapshot_keys(records: DataFrame) -> DataFrame:
    """Return the distinct normalized silver keys of the raw records."""
    return records.selectExpr(*normalize_columns(STOCK.key, only=STOCK.ids)).distinct()


def drop_null_keys(snapshots_df: DataFrame) -> DataFrame:
    """Drop rows with a null warehouse, product or snapshot date."""
    return snapshots_df.filter(all_not_null(*STOCK.key))


def filter_valid_counts(snapshots_df: DataFrame) -> DataFrame:
    """Keep silver rows with a complete key and a count. A missing count is not zero stock."""
    return drop_null_keys(snapshots_df).filter("NOT dq_flag_null_units_on_hand")
