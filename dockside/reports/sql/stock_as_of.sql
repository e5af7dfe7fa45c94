WITH known AS (
    FROM stock_feed WHERE _ingestion_date <= @stock_day - 7
        AND stock_snapshot_date <= @stock_day - 7
), known_snapshots AS (WITH stock_feed AS (FROM known) FROM @silver_stock)
SELECT warehouse_id, sku_id, stock_snapshot_date, k.units_on_hand, k.units_available,
    k.total_inventory_value, n.units_available AS units_available_now,
    k.units_available <> n.units_available AS was_restated
FROM known_snapshots k JOIN @silver_stock n USING (warehouse_id, sku_id, stock_snapshot_date)
QUALIFY stock_snapshot_date = max(stock_snapshot_date) OVER (PARTITION BY warehouse_id, sku_id)
