-- Every silver stock row with its alert figures, whatever its date and tier.
SELECT *,
    warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND stock_snapshot_date IS NOT NULL
        AS is_identified,
    reorder_point > 0 AND units_available <= reorder_point AS is_low,
    CASE
        WHEN units_on_order = 0 AND units_available < greatest(reorder_point, 1) THEN 'CRITICAL'
        WHEN is_low THEN if(units_on_order > 0, 'WARNING', 'OK')
        ELSE if(reorder_point > 0 AND 5 * units_available <= 6 * reorder_point, 'WATCH', 'OK')
    END AS alert_tier,
    is_low::INTEGER
        * if(reorder_quantity = 0, 2 * reorder_point - units_available, reorder_quantity)
        AS suggested_reorder_qty,
    CASE WHEN reorder_point > 0
        THEN (200 * units_available + reorder_point) // (2 * reorder_point) / 100
    END AS stock_coverage_ratio,
    (is_low::INTEGER * if(reorder_quantity = 0, reorder_point, reorder_quantity) * unit_price)
        ::DECIMAL(33, 4) AS revenue_at_risk
FROM @silver_stock
