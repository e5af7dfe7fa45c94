WITH clock AS (SELECT max(_ingestion_date) AS today FROM stock_feed),
latest AS (
    SELECT warehouse_id, sku_id, stock_snapshot_date, units_on_order,
        greatest(units_on_hand - ifnull(units_reserved, 0), 0) AS units_available,
        ifnull(reorder_point, 0) AS reorder_point
    FROM @trusted_stock_records
    WHERE stock_snapshot_date >= (FROM clock) - 14
        AND units_on_hand IS NOT NULL AND units_on_order IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date DESC
    ) = 1
),
still_open AS (
    SELECT * FROM @standing_orders LEFT JOIN latest USING (warehouse_id, sku_id)
    WHERE receipt_date IS NULL
),
claims AS (
    SELECT *, sum(if(order_date > stock_snapshot_date, 0, units_ordered)) OVER (
        PARTITION BY warehouse_id, sku_id ORDER BY order_date DESC NULLS LAST, po_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newer_units
    FROM still_open
)
SELECT po_id, supplier_id, warehouse_id, sku_id, promised_date,
    (FROM clock) - promised_date AS days_overdue, units_ordered,
    stock_snapshot_date, units_available, units_on_order, reorder_point,
    CASE
        WHEN stock_snapshot_date IS NULL THEN 'REVIEW'
        WHEN order_date > stock_snapshot_date OR units_on_order > ifnull(newer_units, 0)
            THEN if(units_available = 0 OR units_available <= reorder_point, 'EXPEDITE', 'CHASE')
        ELSE 'CONFIRM_RECEIPT'
    END AS action
FROM claims WHERE promised_date < (FROM clock)
