"""Tests for the shipping reports, using small inputs and hand-calculated expected results."""

from datetime import date

from tests.rows import make_timestamp, day, scan, make_stock_record

LATE = {"actual_delivery": day(3)}
IN_TRANSIT = {"shipment_status": "SHIPPED", "actual_delivery": None}
STANDARD = {"service_level": "STD"}


def shipments(*cases, loaded=0):
    """Build one shipment scan per case, using its index as the ID. Defaults to on-time delivery."""
    return [
        scan(loaded, **{"shipment_id": str(i)} | case) for i, case in enumerate(cases)
    ]


def with_carrier(carrier_id, *cases):
    return [{"carrier_id": carrier_id} | case for case in cases]


def with_ship_date(day_offset, *cases):
    return [{"ship_date": day(day_offset)} | case for case in cases]


def test_monitor_ndd_gives_tied_lanes_the_same_rank_for_previous_day(answer):
    cases = (
        with_carrier(None, LATE)
        + with_carrier("K1", LATE)
        + with_carrier("K2", {}, LATE)
        + with_carrier("K3", STANDARD, *with_ship_date(1, LATE))
    )
    assert answer("monitor_ndd", shipping_feed=shipments(*cases, loaded=1)) == [
        (None, "W1", "NORTH", 0.0, "RED", 1),
        ("K1", "W1", "NORTH", 0.0, "RED", 1),
        ("K2", "W1", "NORTH", 50.0, "RED", 3),
    ]


def test_ndd_ranked_sorts_null_rates_first_per_day_and_includes_horizon_boundary(
    answer,
):
    cases = (
        with_carrier(None, STANDARD)
        + with_carrier("K1", STANDARD, {})
        + with_carrier("K2", LATE)
        + with_ship_date(-90, {})
        + with_ship_date(-91, {})
    )
    columns = ("report_rank", "ship_date", "carrier_id", "ndd_success_rate_pct")
    assert answer("ndd_ranked", *columns, shipping_feed=shipments(*cases)) == [
        (1, day(0), None, None),
        (1, day(0), "K1", None),
        (3, day(0), "K2", 0.0),
        (4, day(0), "K1", 100.0),
        (5, day(-90), "K1", 100.0),
    ]


def test_scorecard_sums_counts_and_ranks_only_known_carriers(answer):
    cases = with_carrier("K1", {}, {}, *with_ship_date(27, LATE)) + with_carrier(
        "K2", {}, {}, LATE, *with_ship_date(28, LATE)
    )
    cases += with_carrier("K3", STANDARD) + with_carrier(None, {})
    columns = ("quarter_start", "carrier_id", "ndd_success_rate_pct", "carrier_rank")
    assert answer("carrier_scorecard", *columns, shipping_feed=shipments(*cases)) == [
        (date(2024, 1, 1), None, 100.0, None),
        (date(2024, 1, 1), "K1", 66.67, 1),
        (date(2024, 1, 1), "K2", 66.67, 1),
        (date(2024, 1, 1), "K3", None, None),
        (date(2024, 4, 1), "K2", 0.0, 1),
    ]


def test_regional_delivery_breaks_worst_carrier_ties_by_volume(answer):
    cases = (
        with_carrier("K1", {}, LATE)
        + with_carrier("K2", *with_ship_date(6, {}, {}, LATE, LATE))
        + with_carrier(None, LATE, LATE)
    )
    cases += with_ship_date(7, STANDARD | {"region": None})
    assert answer("regional_delivery", shipping_feed=shipments(*cases)) == [
        (day(0), "NORTH", 8, 8, 37.5, 37.5, 0.0, "RED", "K2"),
        (day(7), None, 1, 0, None, 100.0, 0.0, "NO_NDD", None),
    ]


def test_failure_streak_ends_on_week_at_threshold_or_without_shipments(answer):
    def make_late_cases(*weeks):
        return [case for week in weeks for case in with_ship_date(7 * week, LATE)]

    cases = with_carrier("K1", *make_late_cases(0, 1, 2, 4, 5), {}) + with_carrier(
        None, *make_late_cases(0, 1, 2)
    )
    cases += with_carrier("K2", *make_late_cases(0, 0, 0, 1, 2), *[{}] * 17)
    streaks = answer("chronic_ndd_failures", shipping_feed=shipments(*cases))
    assert streaks == [("W1", "K1", day(0), day(14), 3, 4, 1, 25.0)]


def test_rolling_windows_count_calendar_days(answer):
    cases = with_carrier(
        None,
        *with_ship_date(0, LATE),
        *with_ship_date(6, {}),
        *with_ship_date(7, {}, {"region": "SOUTH"}),
        *with_ship_date(28, {}),
    )
    assert [
        row[2:] for row in answer("ndd_rolling_rate", shipping_feed=shipments(*cases))
    ] == [
        (day(0), 1, 0.0, 1, 0.0),
        (day(6), 2, 50.0, 2, 50.0),
        (day(7), 3, 100.0, 4, 75.0),
        (day(28), 1, 100.0, 4, 100.0),
    ]


def test_key_account_is_notified_when_its_carrier_misses_ndd_for_other_customers(
    answer,
):
    cases = with_carrier(
        "K1", {"customer_id": "C2"} | LATE, {"customer_id": " c1"} | STANDARD
    )
    cases += with_carrier("K2", *[{}] * 17, *[LATE] * 3) + with_carrier(None, LATE)
    accounts = [{"customer_id": "C1", "is_key_account": True}, {"customer_id": "C2"}]
    notices = answer(
        "key_account_notices",
        shipping_feed=shipments(*cases),
        customer_accounts=accounts,
    )
    assert notices == [(day(0), "NORTH", "K1", "C1", None, 0.0, 1, 0)]


def test_order_line_takes_all_columns_from_latest_scan(answer):
    scans = [
        scan(0, units_shipped=9),
        scan(1, units_shipped=2, order_id="o1 "),
        scan(1, units_shipped=7),
        scan(0, order_id="O2", units_shipped=None, **IN_TRANSIT),
        scan(2, order_id=None),
    ]
    columns = ("order_id", "units_shipped", "is_delivered")
    lines = answer("shipment_order_lines", *columns, shipping_feed=scans)
    assert lines == [("O1", 2, True), ("O2", 0, False)]


def test_order_fulfilment_uses_worst_shipment_status(answer):
    second_shipment_by_order = {
        "A": {"warehouse_id": None},
        "B": LATE,
        "C": IN_TRANSIT,
        "D": {"promised_delivery": None},
    }
    cases = [
        {"order_id": order_id} | case
        for order_id, overrides in second_shipment_by_order.items()
        for case in ({}, overrides)
    ]
    assert answer("order_fulfilment", shipping_feed=shipments(*cases)) == [
        ("A", 2, 1, 2, 10, day(0), day(1), "ON_TIME"),
        ("B", 2, 1, 2, 10, day(0), day(3), "LATE"),
        ("C", 2, 1, 2, 10, day(0), None, "INCOMPLETE"),
        ("D", 2, 1, 2, 10, day(0), day(1), "NO_PROMISE"),
    ]


def test_enrichment_matches_only_master_ids_that_are_already_normalized(answer):
    tables = {
        "shipping_feed": shipments(
            {"sku_id": " p1", "units_shipped": 3},
            {"warehouse_id": None, "sku_id": None},
        ),
        "warehouse_master": [{"warehouse_id": "W1", "region": "north"}],
        "product_master": [{"sku_id": "P1", "unit_weight_kg": 0.5}],
        "customer_accounts": [{"customer_id": "c1", "account_name": "Shop"}],
    }
    columns = ("shipment_id", "weight_kg", "is_cross_region", "account_name")
    enriched = answer("shipments_enriched", *columns, **tables)
    assert enriched == [("0", 1.5, True, None), ("1", None, None, None)]


def test_stockout_impact_groups_due_shipments_by_stock_level_on_ship_date(answer):
    cases = [
        {},
        LATE,
        {"promised_delivery": day(5)},
        {"sku_id": "P2"},
        {"warehouse_id": None},
    ]
    stock_records = [
        make_stock_record(units_on_hand=0),
        make_stock_record(sku_id="P2", units_on_hand=None),
        make_stock_record(warehouse_id=None),
    ]
    tables = {"shipping_feed": shipments(*cases, loaded=5), "stock_feed": stock_records}
    assert answer("stockout_delivery_impact", **tables) == [
        (None, "NO_COUNT", 1, 1, 100.0, None),
        ("W1", "CRITICAL", 2, 1, 50.0, 2.0),
        ("W1", "NO_COUNT", 1, 1, 100.0, None),
    ]


def test_backlog_counts_shipment_until_day_before_close_date(answer):
    lost = {
        "shipment_status": "LOST",
        "event_timestamp": make_timestamp(1, 23.5),
        "units_shipped": 5,
    }
    no_promised_date = IN_TRANSIT | {"promised_delivery": None}
    cases = [
        LATE,
        lost,
        {"actual_delivery": day(0)},
        *with_carrier(None, *with_ship_date(3, no_promised_date)),
    ]
    assert answer(
        "open_shipment_backlog", shipping_feed=shipments(*cases, loaded=3)
    ) == [
        (day(0), "W1", "K1", 2, 6, 0),
        (day(1), "W1", "K1", 1, 1, 1),
        (day(2), "W1", "K1", 1, 1, 1),
        (day(3), "W1", None, 1, 1, 0),
    ]


def test_clusters_link_shipments_by_shared_order_not_null_or_colliding_ids(answer):
    edges = [
        ("C", "1"),
        ("b ", "1"),
        ("B", "2"),
        ("A", "2"),
        ("D", "A"),
        ("D", None),
        ("A", None),
    ]
    scans = [
        scan(shipment_id=shipment_id, order_id=order_id)
        for shipment_id, order_id in edges * 2
    ]
    clusters = answer("order_shipment_clusters", shipping_feed=scans)
    assert clusters == [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 1),
    ]


def test_status_history_starts_new_interval_when_status_recurs(answer):
    status_by_day = {0: "shipped", 1: "IN TRANSIT", 2: None, 3: "SHIPPED"}
    scans = [
        scan(day_offset, shipment_status=status)
        for day_offset, status in status_by_day.items()
    ]
    scans += [
        scan(3, shipment_status="LOST"),
        scan(4, event_timestamp=None),
        scan(shipment_id=None),
    ]
    assert [
        row[1:] for row in answer("shipment_status_history", shipping_feed=scans)
    ] == [
        (1, "IN_TRANSIT", 2, make_timestamp(0), make_timestamp(2), 172_800),
        (2, "UNKNOWN", 1, make_timestamp(2), make_timestamp(3), 86_400),
        (3, "IN_TRANSIT", 1, make_timestamp(3), None, None),
    ]


def test_dispute_uses_scans_loaded_as_of_opened_at(answer):
    dispute_cases = [
        ("s1 ", make_timestamp(0)),
        ("S1", make_timestamp(0, 1)),
        ("S1", make_timestamp(3, 1)),
        (None, make_timestamp(9)),
    ]
    disputes = [
        {
            "dispute_id": dispute_id,
            "kind": "DELIVERY",
            "shipment_id": shipment_id,
            "opened_at": opened_at,
        }
        for dispute_id, (shipment_id, opened_at) in enumerate(dispute_cases)
    ]
    scans = [scan(0, **IN_TRANSIT), scan(3, **LATE), scan(shipment_id=None)]
    columns = ("dispute_id", "days_late", "verdict_when_opened", "verdict_now")
    assert answer(
        "delivery_disputes", *columns, shipping_feed=scans, disputes=disputes
    ) == [
        (0, 2, "NO_RECORD", "LATE"),
        (1, 2, "NOT_DELIVERED", "LATE"),
        (2, 2, "LATE", "LATE"),
        (3, None, "NO_RECORD", "NO_RECORD"),
    ]


def test_late_arriving_delivery_scan_restates_previous_week_rate(answer):
    scans = [scan(1, carrier_id=None, **IN_TRANSIT), scan(8, carrier_id=None)]
    restated = answer("ndd_rates_as_of", shipping_feed=scans)
    assert restated == [(day(0), None, 1, 0.0, "RED", 1, 100.0, "GREEN")]


def test_customer_reach_returns_grand_total_row_when_no_scans_qualify(answer):
    reach = answer("approx_customer_reach", shipping_feed=[scan(carrier_id=None)])
    assert reach == [(None, None, 0, 0, 0)]
