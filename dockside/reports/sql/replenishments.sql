WITH series AS (
    SELECT warehouse_id, sku_id, upper(trim(supplier_id, ' ')) AS supplier_id, units_on_order,
        lag(units_on_order) OVER days AS units_before,
        min(stock_snapshot_date) FILTER (units_on_order = 0)
            OVER (days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            - stock_snapshot_date AS lead_days
    FROM @trusted_stock_records
    WHERE warehouse_id || sku_id || stock_snapshot_date IS NOT NULL AND units_on_order >= 0
    WINDOW days AS (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date)
)
SELECT warehouse_id, sku_id, supplier_id, lead_days
FROM series WHERE units_on_order > 0 AND units_before = 0 AND lead_days IS NOT NULL
