SELECT po_id,
    first_value(po_id) OVER (
        PARTITION BY supplier_id, warehouse_id, sku_id, order_date, units_ordered
        ORDER BY receipt_date IS NULL, po_id
    ) AS duplicate_of,
    supplier_id, warehouse_id, sku_id, order_date, units_ordered,
    (units_ordered * unit_cost)::DECIMAL(33, 4) AS order_value,
    if(receipt_date IS NULL, 'CANCEL', 'CHECK_INVOICE') AS action
FROM @standing_orders
WHERE supplier_id IS NOT NULL AND warehouse_id IS NOT NULL AND sku_id IS NOT NULL
    AND order_date IS NOT NULL
QUALIFY po_id <> duplicate_of
