SELECT dispute_id, stock_snapshot_date, units_available, _run_id,
    CASE WHEN units_available > 0 THEN 'IN_STOCK' WHEN units_available = 0 THEN 'OUT_OF_STOCK'
        ELSE 'NO_RECORD' END AS verdict
FROM disputes d
LEFT JOIN (FROM @silver_stock WHERE NOT dq_flag_null_units_on_hand) s
    ON s.warehouse_id = upper(trim(d.warehouse_id, ' ')) AND s.sku_id = upper(trim(d.sku_id, ' '))
    AND stock_snapshot_date <= disputed_date
WHERE kind = 'STOCK'
QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY stock_snapshot_date DESC) = 1
