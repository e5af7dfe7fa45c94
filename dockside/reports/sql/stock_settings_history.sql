WITH series AS (
    SELECT *,
        row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date)
        - row_number() OVER (
            PARTITION BY warehouse_id, sku_id, unit_cost, unit_price, reorder_point,
                reorder_quantity
            ORDER BY stock_snapshot_date
        ) AS island
    FROM @judged_snapshots WHERE is_identified
)
SELECT warehouse_id, sku_id, min(stock_snapshot_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY warehouse_id, sku_id ORDER BY valid_from) AS valid_until,
    unit_cost, unit_price, reorder_point, reorder_quantity, count(*) AS snapshots
FROM series
GROUP BY warehouse_id, sku_id, unit_cost, unit_price, reorder_point, reorder_quantity, island
