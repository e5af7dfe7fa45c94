SELECT * EXCLUDE (precedence), row_number() OVER (
    PARTITION BY warehouse_id, sku_id, stock_snapshot_date ORDER BY precedence
)::INTEGER AS _row_num
FROM @ordered_stock_records
