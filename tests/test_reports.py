"""Test reports on small datasets against manually calculated results."""

import pytest

from dockside.learning.transit_times import estimate_delivery_curves
from dockside.models.delivery_rates import build_delivery_rates
from dockside.models.silver_shipping import silver_shipping
from dockside.models.silver_stock import silver_stock
from dockside.reports.carriers import find_best_carriers
from dockside.reports.movements import compute_stock_ageing
from dockside.reports.procurement import build_transfer_plan
from tests.rows import day, scan, make_scan_df, make_stock_record, make_stock_df, values


def make_shipments_df(spark, cases):
    scans = [scan(shipment_id=str(index), **case) for index, case in enumerate(cases)]
    return silver_shipping(make_scan_df(spark, *scans))


def test_stock_ageing_uses_fifo(spark):
    units_by_day = {0: 10, 10: 4, 50: 24, 70: 29, 95: 12}
    stock_df = make_stock_df(
        spark,
        *(
            make_stock_record(n, units_on_hand=units)
            for n, units in units_by_day.items()
        )
    )
    ageing_df = compute_stock_ageing(silver_stock(stock_df), day(100))
    assert values(ageing_df) == [
        ("W1", "P1", 12, day(50), (7 * 50 + 5 * 30) / 12, 5, 7, 0, 0)
    ]


def test_transfer_plan_exhausts_largest_surplus_first(spark):
    units_by_warehouse = {"A": 2, "B": 6, "BIG": 25, "SMALL": 24, "NONE": 20}
    records = [
        make_stock_record(warehouse_id=warehouse, units_on_hand=units)
        for warehouse, units in units_by_warehouse.items()
    ]
    plan_df = build_transfer_plan(silver_stock(make_stock_df(spark, *records)))
    transfers = values(plan_df, "from_warehouse_id", "to_warehouse_id", "units")
    assert transfers == [("BIG", "A", 5), ("SMALL", "A", 3), ("SMALL", "B", 1)]


def test_best_carrier_accounts_for_sample_size(spark):
    counts_by_carrier = {"LUCKY": (3, 0), "GOOD": (95, 5), "MAIN": (120, 80)}
    cases = [
        {"carrier_id": carrier, "actual_delivery": delivery_date}
        for carrier, (on_time, late) in counts_by_carrier.items()
        for delivery_date in [day(1)] * on_time + [day(2)] * late
    ]
    (lane,) = find_best_carriers(
        build_delivery_rates(make_shipments_df(spark, cases))
    ).collect()
    assert (lane.main_carrier_id, lane.best_carrier_id) == ("MAIN", "GOOD")
    assert (lane.assured_rate, lane.avoidable_misses) == (
        pytest.approx(0.9008, abs=1e-4),
        54,
    )


def test_delivery_curves_censor_open_shipments_at_elapsed_days(spark):
    undelivered = {"shipment_status": "SHIPPED", "actual_delivery": None}
    cases = [
        {},
        {"actual_delivery": day(3)},
        undelivered,
        undelivered | {"ship_date": day(8)},
    ]
    curve_df = estimate_delivery_curves(make_shipments_df(spark, cases), day(10))
    assert values(curve_df, "transit_days", "under_way", "share_delivered") == [
        (1, 4, pytest.approx(0.25)),
        (3, 2, pytest.approx(0.625)),
    ]
