"""Audit reports: point-in-time views and change history for counts, settings and statuses."""

from datetime import date

from pyspark.sql import DataFrame

from dockside.feeds import SHIPPING, STOCK
from dockside.functions.dates import MICROS_PER_SECOND, micros_between, micros_to_units
from dockside.functions.delivery import IS_NEXT_DAY, IS_SCORABLE, performance_tier
from dockside.functions.expressions import all_not_null, alias_exprs
from dockside.functions.ratios import percentage
from dockside.functions.text import normalize_columns
from dockside.models.silver_shipping import (
    clean_shipping_scans,
    silver_shipping,
    deduplicate_scans,
)
from dockside.models.silver_stock import (
    DAILY_SNAPSHOT_WINDOW,
    clean_stock_records,
    get_current_records,
    drop_null_keys,
    deduplicate_records,
)
from dockside.operators.joins import union_with_labels
from dockside.operators.latest import get_latest_per_key, with_normalized_ids
from dockside.operators.runs import collapse_consecutive_rows
from dockside.operators.windows import OrderedGroups
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.scratch import stage


def stock_as_of(records: DataFrame, audit_date: date) -> DataFrame:
    """Return each position as known on `audit_date`, compared with later corrections."""
    in_scope = drop_null_keys(records).filter(
        f"stock_snapshot_date <= DATE'{audit_date}'"
    )
    was_ingested = f"_ingestion_date <= DATE'{audit_date}'"
    as_of_records = stage(get_current_records(in_scope.filter(was_ingested)))

    corrections = with_normalized_ids(in_scope.filter(f"NOT {was_ingested}"), STOCK.ids)
    current_records = get_latest_per_key(
        as_of_records.union(corrections), STOCK.key, STOCK.trusted_by
    )
    current_units = clean_stock_records(current_records).selectExpr(
        *STOCK.key, "units_available AS corrected"
    )
    joined = clean_stock_records(as_of_records).join(current_units, list(STOCK.key))
    return joined.selectExpr(
        *STOCK.key,
        "units_on_hand",
        "units_available",
        "total_inventory_value",
        "corrected AS units_available_now",
        "corrected != units_available AS was_restated",
    )


def get_rates_as_of(
    scans: DataFrame,
    shipments: DataFrame,
    audit_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare next-day rates as of `audit_date` with current rates, per ship date and carrier.

    As-of rates use the raw `scans` ingested by that date; current rates use the silver `shipments`.
    """
    as_of_scans = scans.filter(f"_ingestion_date <= DATE'{audit_date}'")
    versions = {"then": silver_shipping(as_of_scans), "now": shipments}
    group_key = ("ship_date", "carrier_id")
    is_eligible = f"{IS_NEXT_DAY} AND {IS_SCORABLE} AND ship_date <= DATE'{audit_date}'"
    eligible_by_version, metrics = {}, {}
    for version, df in versions.items():
        eligible_by_version[version] = df.filter(is_eligible).selectExpr(
            *group_key, "delivery_met_promise"
        )
        total = f"count_if(version = '{version}')"
        rate = percentage(
            f"count_if(version = '{version}' AND delivery_met_promise)", total
        )
        metrics[f"ndd_total_{version}"] = total
        metrics[f"ndd_rate_{version}_pct"] = rate
        metrics[f"tier_{version}"] = performance_tier(rate, settings)
    return (
        union_with_labels("version", eligible_by_version)
        .groupBy(*group_key)
        .agg(*alias_exprs(**metrics))
    )


def build_correction_history(records: DataFrame) -> DataFrame:
    """Return every version of each snapshot's raw quantities, with its validity period."""
    quantity_columns = ("units_on_hand", "units_reserved", "units_on_order")
    records = drop_null_keys(records).selectExpr(*STOCK.deciding(*quantity_columns))
    deduplicated = deduplicate_records(records, [*STOCK.key, "_ingested_at"])
    keys = records.selectExpr(*normalize_columns(STOCK.key, only=STOCK.ids))
    snapshot_window = OrderedGroups.sized_on(keys, STOCK.key, ["_ingested_at"])
    return collapse_consecutive_rows(
        deduplicated, snapshot_window, quantity_columns
    ).selectExpr(
        *STOCK.key,
        "run_no AS version_no",
        *quantity_columns,
        "_ingested_at AS known_from",
        "next_start AS known_until",
    )


def build_settings_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each position's cost, price and reorder settings."""
    tracked_columns = ("unit_cost", "unit_price", "reorder_point", "reorder_quantity")
    periods = collapse_consecutive_rows(
        drop_null_keys(snapshots).selectExpr(*STOCK.key, *tracked_columns),
        DAILY_SNAPSHOT_WINDOW,
        tracked_columns,
    )
    return periods.selectExpr(
        *STOCK.ids,
        "stock_snapshot_date AS valid_from",
        "next_start AS valid_until",
        *tracked_columns,
        "run_rows AS snapshots",
    )


def build_status_history(scans: DataFrame) -> DataFrame:
    """Return each shipment's status history, with the time spent in each status."""
    event_key = ["shipment_id", "event_timestamp"]
    status_column = "shipment_status_normalized"
    scans = scans.filter(all_not_null(*event_key))
    events = clean_shipping_scans(deduplicate_scans(scans, event_key)).selectExpr(
        *event_key, status_column
    )
    shipment_ids = scans.selectExpr(*normalize_columns(["shipment_id"]))
    shipment_window = OrderedGroups.sized_on(
        shipment_ids, ["shipment_id"], ["event_timestamp"]
    )
    duration = micros_to_units(
        micros_between("event_timestamp", "next_start"), MICROS_PER_SECOND
    )
    return collapse_consecutive_rows(
        events, shipment_window, [status_column]
    ).selectExpr(
        "shipment_id",
        "run_no AS spell_no",
        status_column,
        "run_rows AS scans",
        "event_timestamp AS started_at",
        "next_start AS ended_at",
        f"{duration} AS duration_seconds",
    )


def build_audit_trail(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Union the stock correction history and the shipment status history."""
    quantity_columns = ("units_on_hand", "units_reserved", "units_on_order")
    stock_history = build_correction_history(records).withColumnsRenamed(
        {
            "version_no": "entry_no",
            "known_from": "valid_from",
            "known_until": "valid_until",
        }
    )
    status_history = build_status_history(scans).withColumnsRenamed(
        {"spell_no": "entry_no", "started_at": "valid_from", "ended_at": "valid_until"}
    )
    combined = stock_history.selectExpr(f"'{STOCK.name}' AS feed", "*").unionByName(
        status_history.selectExpr(f"'{SHIPPING.name}' AS feed", "*"),
        allowMissingColumns=True,
    )
    detail_columns = (
        *quantity_columns,
        "shipment_status_normalized",
        "scans",
        "valid_from",
        "valid_until",
    )
    return combined.select(
        "feed", *STOCK.key, "shipment_id", "entry_no", *detail_columns
    )
