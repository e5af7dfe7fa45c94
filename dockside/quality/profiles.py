"""Profiles of data quality issues, their sources and their downstream impact."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.dates import days_between
from dockside.functions.delivery import IS_SCORABLE
from dockside.functions.expressions import all_not_null, alias_exprs, quoted
from dockside.functions.ratios import percentage, ratio
from dockside.functions.stock import alert_tier, revenue_at_risk
from dockside.functions.text import (
    SERVICE_LEVELS,
    SHIPMENT_STATUSES,
    UNKNOWN,
    normalize_columns,
)
from dockside.models.delivery_rates import RATE_KEY
from dockside.models.silver_stock import silver_stock, get_snapshot_keys
from dockside.operators.joins import semi_join, null_safe_join, union_with_labels
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.scratch import stage

_FIRST_AND_LAST_SEEN = {
    "first_seen": "min(_ingestion_date)",
    "last_seen": "max(_ingestion_date)",
}


def summarize_excluded_shipments(shipments: DataFrame) -> DataFrame:
    """Count the shipments excluded from the rate table for a missing date, per group.

    `is_hidden` flags exclusions that the rate table's own count misses: it has no row for a group
    without a scorable shipment, and reports 0 for a group with a null key.
    """
    groups = shipments.groupBy(*RATE_KEY).agg(
        *alias_exprs(
            dq_excluded_count=f"count_if(NOT {IS_SCORABLE})",
            missing_promise_count="count_if(promised_delivery IS NULL)",
            valid_count=f"count_if({IS_SCORABLE})",
        )
    )
    is_hidden = f"NOT {all_not_null(*RATE_KEY)} OR valid_count = 0"
    return groups.filter("dq_excluded_count > 0").selectExpr(
        "*", f"{is_hidden} AS is_hidden"
    )


def summarize_dq_flags(silver_df: DataFrame, flags: Collection[str]) -> DataFrame:
    """Count the silver rows with each flag set, per ingestion date and warehouse."""
    group_key = ["_ingestion_date", "warehouse_id"]
    counts = silver_df.groupBy(*group_key).agg(
        *alias_exprs(
            total_rows="count(*)", **{flag: f"count_if({flag})" for flag in flags}
        )
    )
    return counts.unpivot(
        [*group_key, "total_rows"], None, "flag_name", "flagged_rows"
    ).selectExpr(
        *group_key,
        "flag_name",
        "total_rows",
        "flagged_rows",
        f"{percentage('flagged_rows', 'total_rows')} AS flagged_pct",
    )


def unmapped_codes(scans: DataFrame) -> DataFrame:
    """Find the service and status codes outside the controlled vocabularies, per carrier."""

    def build_unmapped_filter(
        column: str, vocabulary: Mapping[str, Sequence[str]]
    ) -> str:
        synonyms = (code for codes in vocabulary.values() for code in codes)
        return f"column_name = '{column}' AND code NOT IN ({quoted(*vocabulary, *synonyms)})"

    vocabularies = {
        "service_level": SERVICE_LEVELS,
        "shipment_status": SHIPMENT_STATUSES,
    }
    id_columns = ["shipment_id", "carrier_id"]
    count_aggs = {"row_count": "count(*)", "shipments": "count(DISTINCT shipment_id)"}
    return (
        scans.selectExpr(
            "_ingestion_date", *normalize_columns([*id_columns, *vocabularies])
        )
        .unpivot(["_ingestion_date", *id_columns], None, "column_name", "code")
        .filter(
            " OR ".join(build_unmapped_filter(*entry) for entry in vocabularies.items())
        )
        .filter(f"code != '{UNKNOWN}'")
        .groupBy("column_name", "code", "carrier_id")
        .agg(*alias_exprs(**count_aggs, **_FIRST_AND_LAST_SEEN))
    )


def find_orphan_ids(df: DataFrame, master_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the normalized ids in a feed that are missing from their master table.

    `master_tables` maps each id column to its master table. Ids are aggregated before the anti
    join, so each is joined only once.
    """
    id_counts = (
        df.selectExpr("_ingestion_date", *normalize_columns(master_tables))
        .unpivot("_ingestion_date", None, "column_name", "orphan_id")
        .filter(all_not_null("orphan_id"))
        .groupBy("column_name", "orphan_id")
        .agg(*alias_exprs(row_count="count(*)", **_FIRST_AND_LAST_SEEN))
    )
    master_ids = {
        name: master.selectExpr(f"{name} AS orphan_id")
        for name, master in master_tables.items()
    }
    return id_counts.join(
        union_with_labels("column_name", master_ids),
        ["column_name", "orphan_id"],
        "left_anti",
    )


def profile_ingestion_lag(arrivals: DataFrame) -> DataFrame:
    """Compute the distribution of days from `business_date` to ingestion, per `feed`."""
    lag_counts = (
        arrivals.filter(all_not_null("business_date"))
        .groupBy(
            "feed",
            *alias_exprs(lag_days=days_between("business_date", "_ingestion_date")),
        )
        .agg(*alias_exprs(row_count="count(*)"))
    )
    total = "sum(row_count) OVER (PARTITION BY feed)"
    running_total = "sum(row_count) OVER (PARTITION BY feed ORDER BY lag_days)"
    return lag_counts.selectExpr(
        "*",
        f"{total} - {running_total} AS rows_later",
        f"{ratio(running_total, total)} AS share_arrived",
    )


def detect_alert_drift(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the positions whose alert tier differs between the daily update and a full refresh.

    `early_tier` uses only records ingested within the alert lookback, and is UNSEEN if there were
    none. Only snapshots with late-arriving records can differ, so the rest are skipped.
    """

    def evaluate_alerts(df: DataFrame, version: str) -> DataFrame:
        alert_struct = (
            f"struct({alert_tier(settings)} AS tier, {revenue_at_risk()} AS risk)"
        )
        return silver_stock(df).selectExpr(*STOCK.key, f"{alert_struct} AS {version}")

    lag = days_between("stock_snapshot_date", "_ingestion_date")
    is_late = f"{lag} > {settings.alert_lookback_days}"
    affected = semi_join(
        records, stage(get_snapshot_keys(records.filter(is_late))), STOCK.ids
    )
    early_alerts = evaluate_alerts(affected.filter(f"NOT {is_late}"), "early")
    return (
        null_safe_join(
            evaluate_alerts(affected, "final"), early_alerts, STOCK.key, "left"
        )
        .filter("early.tier IS DISTINCT FROM final.tier")
        .groupBy(
            *alias_exprs(
                alert_date="stock_snapshot_date",
                early_tier="coalesce(early.tier, 'UNSEEN')",
                final_tier="final.tier",
            )
        )
        .agg(
            *alias_exprs(
                positions="count(*)",
                revenue_change="sum(final.risk - nvl(early.risk, 0))",
            )
        )
    )
