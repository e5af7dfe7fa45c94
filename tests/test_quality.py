"""Boundary tests for the data quality checks against hand-calculated results."""

import pytest
from dockside.models.alerts import build_low_stock_alerts
from dockside.models.silver_shipping import silver_shipping
from dockside.models.silver_stock import silver_stock
from tests.rows import make_timestamp, day, scan, make_stock_record, values


def test_exclusions_are_flagged_hidden_for_null_key_or_no_valid_shipments(answer):
    missing_promise = {"promised_delivery": None}
    cases = [
        {},
        missing_promise,
        {"ship_date": None},
        missing_promise | {"carrier_id": "K2"},
    ]
    scans = [scan(shipment_id=str(i), **case) for i, case in enumerate(cases)]
    assert answer("ndd_excluded_shipments", shipping_feed=scans) == [
        (None, "W1", "K1", "NORTH", "NDD", 1, 0, 0, True),
        (day(0), "W1", "K1", "NORTH", "NDD", 1, 1, 1, False),
        (day(0), "W1", "K2", "NORTH", "NDD", 1, 1, 0, True),
    ]


def test_dq_summary_lists_all_flags_and_rounds_percentages_half_up(answer):
    records = [
        make_stock_record(warehouse_id=None, sku_id=str(n), reorder_point=n)
        for n in range(32)
    ]
    assert [row[2:] for row in answer("dq_flag_summary", stock_feed=records)] == [
        (None, "dq_flag_missing_cost", 32, 0, 0.0),
        (None, "dq_flag_missing_reorder_point", 32, 1, 3.13),
        (None, "dq_flag_null_units_on_hand", 32, 0, 0.0),
    ]


def test_unmapped_codes_include_empty_and_tab_padded_values_but_not_nulls(answer):
    scans = [
        scan(0, service_level="ndd\t", shipment_status=None),
        scan(2, service_level="NDD\t", shipment_id=" s1"),
        scan(
            1,
            service_level=" 1d",
            shipment_status=" ",
            shipment_id=None,
            carrier_id=None,
        ),
    ]
    assert answer("unmapped_codes", shipping_feed=scans) == [
        ("service_level", "NDD\t", "K1", 2, 1, day(0), day(2)),
        ("shipment_status", "", None, 1, 0, day(1), day(1)),
    ]


def test_key_is_orphaned_when_normalised_value_is_missing_from_master(answer):
    tables = {
        "stock_feed": [
            make_stock_record(0, warehouse_id=" w1"),
            make_stock_record(3, warehouse_id=" "),
            make_stock_record(sku_id=None),
        ],
        "warehouse_master": [{"warehouse_id": "W1"}],
        "product_master": [{"sku_id": "p1"}],
    }
    assert answer("orphan_keys", **tables) == [
        ("stock_feed", "sku_id", "P1", 2, day(0), day(3)),
        ("stock_feed", "warehouse_id", "", 1, day(3), day(3)),
    ]


def test_arrival_lag_is_measured_from_utc_event_date(answer):
    timestamps = [
        make_timestamp(2),
        make_timestamp(1, 23.5),
        make_timestamp(1),
        make_timestamp(0, 23.5),
        None,
    ]
    scans = [scan(1, event_timestamp=timestamp) for timestamp in timestamps]
    profile = [row[1:] for row in answer("late_arrival_profile", shipping_feed=scans)]
    assert profile == [(-1, 1, 3, 0.25), (0, 2, 1, 0.75), (1, 1, 0, 1.0)]


def test_alerts_drift_only_for_data_over_one_day_late(answer):
    def make_stockout_record(sku, load_day):
        return make_stock_record(
            load_day, sku_id=sku, units_on_hand=0, stock_snapshot_date=day(0)
        )

    records = [
        make_stock_record(),
        make_stockout_record("P1", 1),
        make_stock_record(sku_id=None),
        make_stockout_record(None, 2),
        make_stockout_record("P3", 2),
    ]
    assert answer("alerts_refresh_drift", stock_feed=records) == [
        (day(0), "OK", "CRITICAL", 1, 72),
        (day(0), "UNSEEN", "CRITICAL", 1, 72),
    ]
