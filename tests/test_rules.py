"""Test business rule boundaries against manually calculated results."""

from decimal import Decimal

from dockside.functions.delivery import rates_from_counts
from dockside.models.alerts import build_low_stock_alerts
from dockside.models.delivery_rates import build_delivery_rates
from dockside.models.silver_shipping import silver_shipping
from dockside.models.silver_stock import STOCK_DQ_FLAGS, silver_stock
from dockside.settings import DEFAULT_SETTINGS, Settings
from tests.rows import (
    make_timestamp,
    day,
    make_df,
    scan,
    make_scan_df,
    make_stock_record,
    make_stock_df,
    values,
)


def evaluate_alert_cases(spark, cases, *columns, settings=DEFAULT_SETTINGS):
    """Return the alert columns for each case, using a null unit cost to retain OK rows."""
    records = [
        make_stock_record(sku_id=f"{n:02}", unit_cost=None, **case)
        for n, case in enumerate(cases)
    ]
    alerts_df = build_low_stock_alerts(
        silver_stock(make_stock_df(spark, *records)), settings=settings
    )
    return [row[1:] for row in values(alerts_df, "sku_id", *columns)]


def clean_scan_cases(spark, cases, *columns):
    scans = [scan(shipment_id=f"{n:02}", **case) for n, case in enumerate(cases)]
    shipments_df = silver_shipping(make_scan_df(spark, *scans))
    return [row[1:] for row in values(shipments_df, "shipment_id", *columns)]


def test_alert_tier_boundaries(spark):
    expected_tiers = {
        (0, 0, 10): "CRITICAL",
        (9, 0, 10): "CRITICAL",
        (10, 0, 10): "OK",
        (0, 1, 10): "WARNING",
        (10, 1, 10): "WARNING",
        (11, 0, 10): "WATCH",
        (12, 1, 10): "WATCH",
        (13, 0, 10): "OK",
        (9, -1, 10): "OK",
        (0, 0, 0): "CRITICAL",
        (0, None, None): "CRITICAL",
        (0, 1, None): "OK",
        (1, 0, 0): "OK",
        (0, 1, -5): "OK",
    }
    input_columns = ("units_on_hand", "units_on_order", "reorder_point")
    cases = [dict(zip(input_columns, inputs, strict=True)) for inputs in expected_tiers]
    assert evaluate_alert_cases(spark, cases, "alert_tier") == [
        (tier,) for tier in expected_tiers.values()
    ]


def test_watch_multiplier_is_configurable(spark):
    cases = [{"units_on_hand": 15}, {"units_on_hand": 16}]
    settings = Settings(watch_multiplier=Decimal("1.5"))
    assert evaluate_alert_cases(spark, cases, "alert_tier", settings=settings) == [
        ("WATCH",),
        ("OK",),
    ]


def test_reorder_quantity_revenue_at_risk_and_coverage_ratio(spark):
    cases = [
        {"units_on_hand": 4},
        {"units_on_hand": 4, "reorder_quantity": None},
        {"units_on_hand": 10, "unit_price": None},
        {"units_on_hand": 11},
        {"units_on_hand": 29, "reorder_point": 200},
        {"units_on_hand": 0, "reorder_point": 0},
    ]
    columns = ("suggested_reorder_qty", "revenue_at_risk", "stock_coverage_ratio")
    assert evaluate_alert_cases(spark, cases, *columns) == [
        (24, 72, 0.4),
        (16, 30, 0.4),
        (24, 0, 1.0),
        (0, 0, 1.1),
        (24, 72, 0.15),
        (0, 0, None),
    ]


def test_only_alerts_and_flagged_rows_are_kept(spark):
    flagged_record = make_stock_record(sku_id="FLAGGED", reorder_point=0)
    low_stock_record = make_stock_record(sku_id="LOW", units_on_hand=1)
    alerts_df = build_low_stock_alerts(
        silver_stock(
            make_stock_df(spark, make_stock_record(), flagged_record, low_stock_record)
        )
    )
    assert values(alerts_df, "sku_id", "alert_tier", "region") == [
        ("FLAGGED", "OK", None),
        ("LOW", "CRITICAL", None),
    ]


def test_deduplication_normalizes_keys_and_prioritizes_ingestion_time(spark):
    original = make_stock_record(last_counted_at=make_timestamp(0, 9))
    correction = make_stock_record(
        1,
        warehouse_id=" w1",
        stock_snapshot_date=day(0),
        units_on_hand=None,
        category=" ",
    )
    silver_df = silver_stock(make_stock_df(spark, original, correction))
    columns = (
        "warehouse_id",
        "units_on_hand",
        "category",
        "warehouse_zone",
        *STOCK_DQ_FLAGS,
    )
    assert values(silver_df, *columns) == [("W1", 0, "", "UNKNOWN", True, False, False)]


def test_every_carrier_code_is_normalized(spark):
    services = {
        "NDD": ["ndd", "Next_Day", " next day ", "1d", "NextDay", "overnight"],
        "2D": ["2d", "two_day", "Two Day", "2Day"],
        "STANDARD": ["std", "standard", "Ground", " economy"],
        "NDD\t": ["ndd\t"],
        "": ["  "],
        "UNKNOWN": [None],
    }
    statuses = {
        "DELIVERED": ["delivered", "del", "Complete ", "completed"],
        "IN_TRANSIT": ["in_transit", "InTransit", "In Transit", "shipped"],
        "PENDING": ["pending", "processing", "label_created"],
        "EXCEPTION": ["failed", "exception", "returned", "lost"],
        "HELD": [" held"],
        "UNKNOWN": [None],
    }
    for column, aliases in (("service_level", services), ("shipment_status", statuses)):
        cases = [{column: code} for codes in aliases.values() for code in codes]
        expected = [
            (normalized,) for normalized, codes in aliases.items() for _ in codes
        ]
        assert clean_scan_cases(spark, cases, f"{column}_normalized") == expected


def test_delivery_flags_are_never_null(spark):
    cases = [
        {},
        {"actual_delivery": day(3)},
        {"actual_delivery": None},
        {"promised_delivery": None},
        {"shipment_status": "RETURNED", "actual_delivery": day(0)},
        {"shipment_status": None},
    ]
    assert clean_scan_cases(
        spark, cases, "is_delivered", "delivery_met_promise", "days_late"
    ) == [
        (True, True, 0),
        (True, False, 2),
        (False, False, None),
        (True, False, None),
        (False, False, -1),
        (False, False, 0),
    ]


def test_performance_tier_uses_rounded_rate(spark):
    expected = [
        (0, 0, None, "NO_NDD"),
        (84_994, 100_000, 84.99, "RED"),
        (84_995, 100_000, 85.0, "AMBER"),
        (94_994, 100_000, 94.99, "AMBER"),
        (94_995, 100_000, 95.0, "GREEN"),
    ]
    counts_df = make_df(
        spark, "ndd_on_time_count long, ndd_total long", [row[:2] for row in expected]
    )
    ndd_exprs = [expr for expr in rates_from_counts() if " AS ndd_" in expr]
    assert values(counts_df.selectExpr("*", *ndd_exprs)) == expected


def test_excluded_shipment_count_skips_null_keys_unless_null_safe(spark):
    scans = [
        scan(
            shipment_id=f"{carrier}{promised_date}",
            carrier_id=carrier,
            promised_delivery=promised_date,
        )
        for carrier in ("K1", None)
        for promised_date in (day(1), None)
    ]
    unscorable_scan = scan(carrier_id="K2", promised_delivery=None)
    shipments_df = silver_shipping(make_scan_df(spark, *scans, unscorable_scan))
    columns = ("carrier_id", "total_shipments", "dq_excluded_shipment_count")
    assert values(build_delivery_rates(shipments_df), *columns) == [
        (None, 1, 0),
        ("K1", 1, 1),
    ]
    null_safe_df = build_delivery_rates(shipments_df, null_safe=True)
    assert values(null_safe_df, *columns) == [(None, 1, 1), ("K1", 1, 1)]
