"""Test stock reports on small datasets against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import make_timestamp, day, order, scan, make_stock_record

MARCH = date(2024, 3, 1)
WAREHOUSE_MASTER_ROWS = [{"warehouse_id": "W1", "region": "NORTH"}]


def counts(units_by_day, **overrides):
    return [
        make_stock_record(day_offset, units_on_hand=units, **overrides)
        for day_offset, units in units_by_day.items()
    ]


def make_shipped_scan(shipment_id, day_offset, units, **overrides):
    return scan(
        shipment_id=shipment_id,
        ship_date=day(day_offset),
        units_shipped=units,
        **overrides
    )


# Revenue at risk is 72 by default: 24 units at a price of 3.
SHORTAGES = [
    make_stock_record(sku_id="B", units_on_hand=0),
    make_stock_record(sku_id="A", units_on_hand=9),
    make_stock_record(
        sku_id="DEAR", units_on_hand=1, unit_price=Decimal(4), supplier_id=None
    ),
    make_stock_record(sku_id="UNSET", units_on_hand=0, reorder_point=0),
    make_stock_record(sku_id=None, units_on_hand=0),
    make_stock_record(
        sku_id="COMING", units_on_hand=10, units_on_order=5, unit_price=Decimal(9)
    ),
    make_stock_record(sku_id="NEAR", units_on_hand=12),
    make_stock_record(sku_id="FINE", units_on_hand=13),
]


def test_tied_alerts_share_rank_within_tier(answer):
    assert answer("alerts_ranked", "alert_rank", "sku_id", stock_feed=SHORTAGES) == [
        (1, "DEAR"),
        (2, None),
        (2, "A"),
        (2, "B"),
        (5, "UNSET"),
        (6, "COMING"),
        (7, "NEAR"),
    ]


def test_po_suggestions_break_ties_by_id_and_skip_null_skus(answer):
    suggestions = answer(
        "po_suggestions", "priority", "sku_id", "order_cost", stock_feed=SHORTAGES
    )
    assert suggestions == [(1, "DEAR", 48), (2, "A", 48), (3, "B", 48), (4, "UNSET", 0)]


def test_draft_orders_exclude_zero_quantity_lines_and_group_null_suppliers(answer):
    assert answer("supplier_order_drafts", stock_feed=SHORTAGES) == [
        (day(0), None, "W1", 1, 24, 48, 96, 1, ["DEAR"]),
        (day(0), "V1", "W1", 2, 48, 96, 144, 2, ["A", "B"]),
    ]


def test_working_capital_change_requires_previous_day_snapshot(answer):
    records = [
        *counts({0: 10, 1: -2, 3: 5}),
        make_stock_record(1, warehouse_id=None, unit_cost=None),
    ]
    capital = answer("working_capital", stock_feed=records)
    assert [(row[0], *row[4:]) for row in capital if row[1] == "TOTAL"] == [
        (day(0), 1, 20, 0, None),
        (day(1), 2, -4, 1, -24),
        (day(3), 1, 10, 0, None),
    ]
    assert [row[1:] for row in capital if row[0] == day(1) and row[1] != "TOTAL"] == [
        ("CATEGORY", None, "UNCATEGORIZED", 1, 0, 1, None),
        ("CATEGORY", "W1", "UNCATEGORIZED", 1, -4, 0, -24),
        ("WAREHOUSE", None, None, 1, 0, 1, None),
        ("WAREHOUSE", "W1", None, 1, -4, 0, -24),
    ]


def test_revenue_exposure_share_is_daily_and_null_for_zero_total(answer):
    records = [
        make_stock_record(units_on_hand=0),
        make_stock_record(
            units_on_hand=0, warehouse_id="UNLISTED", unit_price=Decimal(1)
        ),
        make_stock_record(1, units_on_hand=0, unit_price=None),
    ]
    assert answer(
        "revenue_exposure", stock_feed=records, warehouse_master=WAREHOUSE_MASTER_ROWS
    ) == [
        (day(0), None, "CRITICAL", 1, 0, 24, 0.25),
        (day(0), "NORTH", "CRITICAL", 1, 0, 72, 0.75),
        (day(1), "NORTH", "CRITICAL", 1, 1, 0, None),
    ]


def test_turnover_counts_only_shipments_on_days_with_a_snapshot(answer):
    records = [
        *counts({0: 10, 1: 30}),
        make_stock_record(warehouse_id="W2", units_on_hand=0),
        make_stock_record(sku_id=None),
    ]
    scans = [
        make_shipped_scan("A", 0, 4),
        make_shipped_scan("B", 1, 6),
        make_shipped_scan("RETURN", 1, -3),
        make_shipped_scan("UNCOUNTED", 2, 50),
    ]
    assert answer("inventory_turnover", stock_feed=records, shipping_feed=scans) == [
        (MARCH, "W1", "UNCATEGORIZED", 10, 20, 40.0, 0.5),
        (MARCH, "W2", "UNCATEGORIZED", 0, 0, 0.0, None),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_skus(answer):
    units_by_sku = {"TOP": 80, "NEXT": 10, "TIE1": 5, "TIE2": 5, "UNPRICED": 7, None: 9}
    records = [
        make_stock_record(sku_id=sku) for sku in units_by_sku if sku != "UNPRICED"
    ]
    records += [make_stock_record(1, sku_id="UNPRICED")]
    scans = [
        make_shipped_scan(str(sku), 0, units, sku_id=sku)
        for sku, units in units_by_sku.items()
    ]
    assert answer("sku_abc_classes", stock_feed=records, shipping_feed=scans) == [
        ("NEXT", 10, 30, 2, 270, "B"),
        ("TIE1", 5, 15, 3, 285, "B"),
        ("TIE2", 5, 15, 4, 300, "C"),
        ("TOP", 80, 240, 1, 240, "A"),
        ("UNPRICED", 7, 0, 5, 300, "C"),
    ]


def test_stock_count_is_forward_filled_for_at_most_seven_days(answer):
    records = [*counts({0: 5, 2: None, 9: 6}), make_stock_record(9, sku_id=None)]
    filled = answer(
        "stock_daily_filled",
        "stock_date",
        "units_on_hand",
        "days_carried",
        stock_feed=records,
    )
    assert filled == [*((day(n), 5, n) for n in range(8)), (day(9), 6, 0)]


def test_date_gap_or_null_count_does_not_end_stockout(answer):
    records = counts({0: 0, 1: 12, 2: 0, 3: None, 6: 0, 7: 50, 8: 0}) + counts(
        {0: 0}, sku_id=None
    )
    assert [row[2:] for row in answer("stockout_episodes", stock_feed=records)] == [
        (day(0), day(0), 1, day(1), None),
        (day(2), day(6), 2, day(7), "WATCH"),
        (day(8), day(8), 1, None, "OK"),
    ]


def test_tier_transitions_require_consecutive_days(answer):
    records = counts({0: 50, 1: 50, 2: 0, 3: 12, 5: 0}) + counts(
        {0: 0, 1: 0}, warehouse_id=None
    )
    assert answer("alert_tier_transitions", stock_feed=records) == [
        ("W1", "CRITICAL", "WATCH", 1, 1.0),
        ("W1", "OK", "CRITICAL", 1, 0.5),
        ("W1", "OK", "OK", 1, 0.5),
    ]


def test_successor_chain_ends_at_current_sku_unlisted_sku_or_cycle(answer):
    successors = {
        "OLD": "MID",
        "MID": "NEW",
        "NEW": None,
        "GONE": "new",
        "IN": "LOOP",
        "LOOP": "LOOP",
    }
    products = [
        {"sku_id": sku, "replaced_by": successor}
        for sku, successor in successors.items()
    ]
    records = counts({0: 9, 1: 2}, sku_id="OLD") + counts({0: 5}, sku_id="NEW")
    records += counts({0: 70}, sku_id="NEW", warehouse_id=None)
    assert answer(
        "sku_successor_stock", stock_feed=records, product_master=products
    ) == [
        ("GONE", "new", 1, False, 0, 0),
        ("IN", None, None, True, 0, None),
        ("LOOP", None, None, True, 0, None),
        ("MID", "NEW", 1, False, 0, 7),
        ("NEW", "NEW", 0, False, 5, 7),
        ("OLD", "NEW", 2, False, 2, 7),
    ]


def test_stock_as_of_includes_corrections_only_through_audit_date(answer):
    records = counts({0: 5, 1: 6, 2: 77}, stock_snapshot_date=day(0))
    records += [make_stock_record(8), make_stock_record(0, sku_id=None)]
    assert answer("stock_as_of", stock_feed=records) == [
        ("W1", "P1", day(0), 6, 6, 12, 77, True)
    ]


def test_correction_history_ignores_duplicates_and_distinguishes_null_from_zero(answer):
    records = counts({0: 0, 1: 0, 2: None}, stock_snapshot_date=day(0)) + [
        make_stock_record(sku_id=None)
    ]
    records += counts({0: -1}, sku_id=" p1")
    columns = ("version_no", "units_on_hand", "known_from", "known_until")
    versions = answer("stock_correction_history", *columns, stock_feed=records)
    assert versions == [
        (1, 0, make_timestamp(0, 1), make_timestamp(2, 1)),
        (2, None, make_timestamp(2, 1), None),
    ]


def test_reverted_setting_starts_new_validity_period(answer):
    reorder_points = {0: 10, 4: 10, 5: None, 6: 0, 7: 10}
    records = [
        make_stock_record(n, reorder_point=point) for n, point in reorder_points.items()
    ] + [make_stock_record(sku_id=None)]
    columns = ("valid_from", "valid_until", "reorder_point", "snapshots")
    assert answer("stock_settings_history", *columns, stock_feed=records) == [
        (day(0), day(5), 10, 2),
        (day(5), day(7), 0, 2),
        (day(7), None, 10, 1),
    ]


def test_stock_dispute_uses_latest_count_as_of_disputed_date(answer):
    cases = [
        (" p1", day(-1)),
        (" p1", day(0)),
        ("P1", day(2)),
        ("P1", day(9)),
        (None, day(0)),
    ]
    disputes = [
        {
            "dispute_id": n,
            "kind": "STOCK",
            "warehouse_id": "w1",
            "sku_id": sku,
            "disputed_date": disputed_date,
        }
        for n, (sku, disputed_date) in enumerate(cases)
    ]
    records = counts({0: 1, 2: 0, 3: None}) + [make_stock_record(sku_id=None)]
    columns = ("dispute_id", "stock_snapshot_date", "verdict")
    assert answer(
        "stock_disputes", *columns, stock_feed=records, disputes=disputes
    ) == [
        (0, None, "NO_RECORD"),
        (1, day(0), "IN_STOCK"),
        (2, day(2), "OUT_OF_STOCK"),
        (3, day(2), "OUT_OF_STOCK"),
        (4, None, "NO_RECORD"),
    ]


def test_excess_stock_must_exceed_both_demand_and_reorder_point(answer):
    units_by_sku = {"P1": 61, "EXACT": 60, "IDLE": 11, None: 500}
    records = [
        make_stock_record(28, sku_id=sku, units_on_hand=units)
        for sku, units in units_by_sku.items()
    ]
    scans = [
        make_shipped_scan("A", 0, 28),
        make_shipped_scan("B", 27, 28, sku_id="EXACT"),
        make_shipped_scan("C", -1, 9, sku_id="IDLE"),
    ]
    columns = ("sku_id", "is_idle", "excess_units", "excess_value")
    excess = answer("excess_stock", *columns, stock_feed=records, shipping_feed=scans)
    assert excess == [("IDLE", True, 1, 2), ("P1", False, 1, 2)]


def test_days_of_cover_excludes_shipments_backdated_out_of_demand_window(answer):
    scans = [
        make_shipped_scan("A", 20, 28),
        make_shipped_scan("B", 20, 99),
        make_shipped_scan(" b", -5, 99, event_timestamp=make_timestamp(21)),
    ]
    tables = {"stock_feed": [make_stock_record(28)], "shipping_feed": scans}
    assert answer("days_of_cover", "days_of_cover", **tables) == [(100.0,)]


def test_alert_backtest_counts_stockouts_within_seven_days(answer):
    records = counts({0: 50, 1: 12, 8: 0}) + counts({0: 50, 1: 0}, sku_id=None)
    assert answer("alert_backtest", stock_feed=records) == [
        ("W1", "OK", 1, 0, 0.0, 0.0),
        ("W1", "WATCH", 1, 1, 100.0, 1.0),
    ]


@pytest.mark.parametrize(
    ("held_and_on_order", "expected"),
    [
        ({0: (100, 0), 2: (10, 0)}, [(5, 0, 0, -85, -170)]),
        ({0: (100, 0), 1: (50, 0), 3: (95, 0)}, []),
        ({0: (100, 20), 1: (50, 20), 3: (95, 20)}, []),
        ({0: (100, 24), 2: (119, 24)}, [(5, 0, 24, 0, 0)]),
        ({0: (100, 20), 2: (112, 0), 3: (None, 0)}, [(5, 20, 0, -3, -6)]),
    ],
    ids=[
        "loss over a gap",
        "miscount",
        "miscount on order",
        "order renewed",
        "short delivery",
    ],
)
def test_shrinkage_compares_successive_counts(answer, held_and_on_order, expected):
    records = [
        make_stock_record(n, units_on_hand=on_hand, units_on_order=on_order)
        for n, (on_hand, on_order) in held_and_on_order.items()
    ]
    monthly_rows = answer(
        "stock_shrinkage",
        stock_feed=records,
        shipping_feed=[make_shipped_scan("A", 1, 5)],
    )
    assert [row[4:] for row in monthly_rows] == expected


def test_replenishment_eta_requires_active_order_with_known_start(answer):
    on_order = {
        "P1": {0: 0, 1: 9, 11: 0, 27: 9, 28: 9},
        "LATE": {17: 0, 18: 9, 21: 9},
        "GONE": {17: 0, 18: 9, 20: 9},
        "UNSEEN": {28: 9},
    }
    records = [
        make_stock_record(
            day_offset, sku_id=sku, units_on_hand=10, units_on_order=units
        )
        for sku, units_by_day in on_order.items()
        for day_offset, units in units_by_day.items()
    ]
    records += [
        make_stock_record(27 + n, sku_id="NEW", supplier_id="V2", units_on_order=n)
        for n in (0, 1)
    ]
    columns = ("sku_id", "status", "last_seen_on", "due_on", "units_short")
    assert answer(
        "replenishment_eta",
        *columns,
        stock_feed=records,
        shipping_feed=[make_shipped_scan("A", 5, 56)]
    ) == [
        ("GONE", "LEFT_FEED", day(20), None, None),
        ("LATE", "OVERDUE", day(21), day(28), 0),
        ("NEW", "NO_LEAD_TIME", day(28), None, None),
        ("P1", "DUE", day(28), day(37), 8),
        ("UNSEEN", "START_UNKNOWN", day(28), None, None),
    ]


def test_reorder_point_tuning_uses_all_days_and_latest_valid_settings(answer):
    records = [make_stock_record(n, reorder_point=None) for n in (0, 99)]
    records += [
        make_stock_record(98, sku_id="SET"),
        make_stock_record(99, sku_id="SET", reorder_point=None),
    ]
    records += [make_stock_record(99, sku_id="IDLE", reorder_quantity=0)]
    scans = [
        make_shipped_scan("OLD", 0, 100),
        make_shipped_scan("NO COUNT", 50, 60),
        make_shipped_scan("TODAY", 99, 40),
    ]
    columns = (
        "sku_id",
        "reason",
        "daily_demand",
        "suggested_reorder_quantity",
        "current_service_level",
    )
    # Of the 93 eight-day lead-time windows, 1 contains the first shipment, 8 the second and 1 the last.
    assert answer(
        "reorder_point_tuning", *columns, stock_feed=records, shipping_feed=scans
    ) == [
        ("IDLE", "NO_DEMAND", 0.0, None, None),
        ("P1", "MISSING_SETTINGS", 2.0, 28, 83 / 93),
    ]


def test_supplier_scorecard_includes_only_due_uncancelled_orders(answer):
    due_fields = {"promised_date": day(5), "unit_cost": Decimal(2)}
    orders = [
        order(1, 0, **due_fields, receipt_date=day(5), units_received=12),
        order(
            2, 0, **due_fields, receipt_date=day(4), units_received=9, supplier_id=" v1"
        ),
        order(3, 0, promised_date=day(5), receipt_date=day(8), units_received=10),
        order(4, 0, **due_fields, units_received=10),
        order(5, 0, **due_fields, supplier_id=None),
        order(6, 0, **due_fields, cancelled_date=day(1)),
        order(7, 9, promised_date=day(9)),
    ]
    assert [
        row[1:] for row in answer("supplier_scorecard", purchase_orders=orders)
    ] == [
        (None, 1, 1, 0, 0, 0.0, 0.0, None, 0),
        ("V1", 4, 1, 2, 1, 0.25, 29 / 40, 3.0, 42),
    ]


def test_order_is_open_from_order_date_through_day_before_close(answer):
    records = [
        *counts({0: 5, 1: 5, 2: 5}),
        make_stock_record(3, units_on_hand=5, units_on_order=4),
    ]
    orders = [
        order(1, 1, receipt_date=day(3)),
        order(2, 1, receipt_date=day(9), cancelled_date=day(2), sku_id="p1 "),
        order(3, 1, receipt_date=day(0)),
        order(4, 0, sku_id=None),
    ]
    differences = answer(
        "on_order_reconciliation", stock_feed=records, purchase_orders=orders
    )
    assert [row[2:] for row in differences] == [
        (day(1), 0, 2, 20, "CRITICAL", "WARNING"),
        (day(2), 0, 1, 10, "CRITICAL", "WARNING"),
        (day(3), 4, 0, 0, "WARNING", "CRITICAL"),
    ]


def test_fifo_allocates_oldest_lots_without_backfilling_shortfalls(answer):
    orders = [
        order(1, 0, receipt_date=day(0), units_received=99),
        order(3, 0, receipt_date=day(2), units_received=4),
        order(2, 0, receipt_date=day(2), units_received=1, unit_cost=Decimal(7)),
    ]
    scans = [
        make_shipped_scan("EARLY", -1, 1),
        make_shipped_scan("A", 1, 3),
        make_shipped_scan("B", 1, 4),
        make_shipped_scan("C", 2, 3),
        make_shipped_scan("D", 3, 2),
    ]
    tables = {
        "stock_feed": counts({0: 5, 2: 900}),
        "shipping_feed": scans,
        "purchase_orders": orders,
    }
    assert answer(
        "fifo_cost_of_goods",
        "shipment_id",
        "source",
        "po_id",
        "units",
        "cost",
        **tables
    ) == [
        ("A", "OPENING", None, 3, 6),
        ("B", "OPENING", None, 2, 4),
        ("B", "UNCOVERED", None, 2, None),
        ("C", "RECEIPT", 2, 1, 7),
        ("C", "RECEIPT", 3, 2, None),
        ("D", "RECEIPT", 3, 2, None),
        ("EARLY", "UNCOVERED", None, 1, None),
    ]
