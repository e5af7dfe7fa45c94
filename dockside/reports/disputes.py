"""Evaluate customer disputes against historical stock and shipping data."""

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.text import normalize_columns
from dockside.models.silver_shipping import clean_shipping_scans, deduplicate_scans
from dockside.models.silver_stock import filter_valid_counts
from dockside.operators.as_of import as_of_join
from dockside.operators.joins import semi_join
from dockside.sources.scratch import stage

_STOCK_VERDICT_SQL = """CASE
    WHEN evidence IS NULL THEN 'NO_RECORD'
    WHEN evidence.units_available > 0 THEN 'IN_STOCK'
    ELSE 'OUT_OF_STOCK'
END"""

_DELIVERY_VERDICT_SQL = """CASE
    WHEN promised_delivery IS NULL THEN 'NO_PROMISE'
    WHEN delivery_met_promise THEN 'MET'
    WHEN is_delivered THEN 'LATE'
    ELSE 'NOT_DELIVERED'
END"""


def get_disputed_positions(disputes: DataFrame) -> DataFrame:
    """Return the distinct warehouse and product pairs referenced by stock disputes."""
    return (
        disputes.filter("kind = 'STOCK'")
        .selectExpr(*normalize_columns(STOCK.ids))
        .distinct()
    )


def evaluate_stock_disputes(disputes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Check stock availability using the latest valid count on or before the disputed date."""
    stock_disputes = disputes.filter("kind = 'STOCK'").selectExpr(
        "dispute_id", *normalize_columns(STOCK.ids), "disputed_date AS day"
    )
    stock_counts = filter_valid_counts(snapshots).selectExpr(
        *STOCK.ids,
        "stock_snapshot_date AS day",
        "struct(stock_snapshot_date, units_available, _run_id) AS evidence",
    )
    joined = as_of_join(
        stock_disputes,
        stock_counts,
        STOCK.ids,
        "day",
        "evidence",
        unbounded=[stock_disputes],
    )
    return joined.selectExpr(
        "dispute_id", "evidence.*", f"{_STOCK_VERDICT_SQL} AS verdict"
    )


def evaluate_delivery_disputes(disputes: DataFrame, scans: DataFrame) -> DataFrame:
    """Check for on-time delivery using scans ingested when the dispute opened, then all scans."""
    join_key = ["shipment_id"]
    detail_columns = ("carrier_id", "promised_delivery", "actual_delivery", "days_late")
    delivery_disputes = disputes.filter("kind = 'DELIVERY'").selectExpr(
        "dispute_id", *normalize_columns(join_key), "opened_at AS known_at"
    )
    disputed_scans = semi_join(
        scans,
        delivery_disputes.filter(all_not_null(*join_key)).select(*join_key).distinct(),
        ids=join_key,
    )

    # Deduplication leaves one scan per shipment and load, so the two timestamps fully order them.
    finding_fields = f"event_timestamp, _ingested_at, {_DELIVERY_VERDICT_SQL} AS verdict, {comma_separated(detail_columns)}"
    findings = stage(
        clean_shipping_scans(
            deduplicate_scans(disputed_scans, [*join_key, "_ingested_at"])
        ).selectExpr(
            *join_key,
            "_ingested_at AS known_at",
            f"struct({finding_fields}) AS finding",
        )
    )
    latest_findings = stage(
        findings.groupBy(*join_key).agg(*alias_exprs(final="max(finding)"))
    )
    joined = as_of_join(
        delivery_disputes, findings, join_key, "known_at", "finding"
    ).join(latest_findings, join_key, "left")
    return joined.selectExpr(
        "dispute_id",
        *(f"final.{name}" for name in detail_columns),
        "coalesce(finding.verdict, 'NO_RECORD') AS verdict_when_opened",
        "coalesce(final.verdict, 'NO_RECORD') AS verdict_now",
    )
