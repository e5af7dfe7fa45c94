"""Tests for the purchase order review reports on small inputs with hand-calculated results."""

from decimal import Decimal

from tests.rows import day, order, make_stock_record


def test_duplicate_detection_keeps_received_order(answer):
    orders = [
        order(1, 0),
        order(2, 0, sku_id=" p1", receipt_date=day(3)),
        order(3, 0, receipt_date=day(2)),
        order(4, 0, cancelled_date=day(1)),
        order(5, 1),
        order(6, 0, units_ordered=11),
        order(7, 0, sku_id=None),
        order(8, 0, sku_id=None),
    ]
    columns = ("po_id", "duplicate_of", "action")
    assert answer("duplicate_purchase_orders", *columns, purchase_orders=orders) == [
        (1, 2, "CANCEL"),
        (3, 2, "CHECK_INVOICE"),
    ]


def test_overdue_order_action_depends_on_units_on_order(answer):
    stock_records = [
        make_stock_record(19, units_on_hand=10, units_on_order=10),
        make_stock_record(20, units_on_order=None),
        make_stock_record(6, sku_id="P2"),
        make_stock_record(5, sku_id="GONE", units_on_order=10),
        make_stock_record(20, sku_id="P3", units_on_order=10),
    ]
    orders = [
        order(1, 0, promised_date=day(5)),
        order(2, 10, promised_date=day(19)),
        order(3, 7, promised_date=day(10), sku_id="p2 "),
        order(4, 0, promised_date=day(10), sku_id="GONE"),
        order(5, 0, promised_date=day(10), sku_id=None),
        order(6, 0, promised_date=day(10), sku_id="P3"),
        order(7, 15, promised_date=day(20), sku_id="P3"),
        order(8, 11, promised_date=day(12), receipt_date=day(14)),
        order(9, 11, promised_date=day(12), cancelled_date=day(14)),
    ]
    tables = {"stock_feed": stock_records, "purchase_orders": orders}
    assert answer(
        "overdue_purchase_orders", "po_id", "days_overdue", "action", **tables
    ) == [
        (1, 15, "CONFIRM_RECEIPT"),
        (2, 1, "EXPEDITE"),
        (3, 10, "CHASE"),
        (4, 10, "REVIEW"),
        (5, 10, "REVIEW"),
        (6, 10, "CONFIRM_RECEIPT"),
    ]


def test_prices_are_compared_per_sku_across_months_without_orders(answer):
    orders = [
        order(1, 0, unit_cost=Decimal(5)),
        order(2, 1, unit_cost=Decimal(1), units_ordered=30),
        order(3, 1, unit_cost=Decimal(1), sku_id=None),
        order(4, 60, unit_cost=Decimal(3)),
        order(5, 60, unit_cost=Decimal(50), sku_id="NEW"),
        order(6, 60, unit_cost=Decimal(7), sku_id=None),
        order(7, 60, unit_cost=Decimal(0)),
    ]
    columns = ("spend", "products_compared", "spend_at_former_prices", "price_index")
    assert answer("supplier_price_changes", *columns, purchase_orders=orders) == [
        (90, 0, None, None),
        (600, 1, 20.0, 1.5),
    ]
