WITH compared AS (
    SELECT s.warehouse_id, s.sku_id, stock_snapshot_date, units_on_order,
        count(po_id) AS open_orders, ifnull(sum(units_ordered), 0)::BIGINT AS units_on_book,
        alert_tier, units_available, reorder_point, is_low
    FROM @judged_snapshots s LEFT JOIN @cleaned_orders o
        ON o.warehouse_id = s.warehouse_id AND o.sku_id = s.sku_id AND units_ordered > 0
            AND order_date <= stock_snapshot_date
            AND (stock_snapshot_date < least(receipt_date, cancelled_date)) IS NOT FALSE
    WHERE is_identified GROUP BY ALL
)
SELECT * EXCLUDE (units_available, reorder_point, is_low),
    CASE
        WHEN units_on_book = 0 AND units_available < greatest(reorder_point, 1) THEN 'CRITICAL'
        WHEN is_low THEN if(units_on_book > 0, 'WARNING', 'OK')
        ELSE if(reorder_point > 0 AND 5 * units_available <= 6 * reorder_point, 'WATCH', 'OK')
    END AS tier_by_book
FROM compared WHERE units_on_order <> units_on_book
