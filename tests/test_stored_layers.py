"""Test the raw, bronze and alert jobs on small datasets against manually calculated results."""

from decimal import Decimal

from tests.rows import make_timestamp, day, scan, make_stock_record


def test_bronze_stock_ranks_by_ingestion_time_count_time_and_values_descending(answer):
    undated = {"stock_snapshot_date": None}
    records = [
        make_stock_record(
            0, units_on_hand=1, last_counted_at=make_timestamp(5), **undated
        ),
        make_stock_record(
            1, units_on_hand=2, last_counted_at=make_timestamp(0), **undated
        ),
        make_stock_record(1, units_on_hand=3, **undated),
        make_stock_record(1, units_on_hand=4, **undated),
        make_stock_record(0, units_on_hand=5, sku_id="p1", **undated),
    ]
    ranked_rows = answer(
        "bronze_stock", "units_on_hand", "_row_num", stock_feed=records
    )
    assert ranked_rows == [(1, 4), (2, 1), (3, 3), (4, 2), (5, 1)]


def test_alert_restatement_lists_changes_within_lookback_window(answer):
    out_of_stock = {"units_on_hand": 0}
    higher_price = {"units_on_hand": 0, "unit_price": Decimal(4)}
    versions_by_sku = {
        None: ({}, out_of_stock),
        "CLEARED": (out_of_stock, {}),
        "DEARER": (out_of_stock, higher_price),
        "SAME": (out_of_stock, out_of_stock),
    }
    records = [
        make_stock_record(
            ingestion_day, sku_id=sku, stock_snapshot_date=day(0), **overrides
        )
        for sku, versions in versions_by_sku.items()
        for ingestion_day, overrides in zip((0, 90), versions, strict=True)
    ]
    records += [
        make_stock_record(
            90, sku_id="TOO OLD", stock_snapshot_date=day(-1), **out_of_stock
        )
    ]
    assert [
        (row[1], *row[3:]) for row in answer("alerts_restate", stock_feed=records)
    ] == [
        (None, "INSERT", None, "CRITICAL", None, 72),
        ("CLEARED", "DELETE", "CRITICAL", None, 72, None),
        ("DEARER", "UPDATE", "CRITICAL", "CRITICAL", 72, 96),
    ]
