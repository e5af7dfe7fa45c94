SELECT * FROM @keyed_stock_records
QUALIFY precedence = min(precedence) OVER (PARTITION BY warehouse_id, sku_id, stock_snapshot_date)
