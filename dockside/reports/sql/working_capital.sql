WITH levels AS (
    SELECT stock_snapshot_date,
        CASE grouping(warehouse_id, category) WHEN 0 THEN 'CATEGORY' WHEN 1 THEN 'WAREHOUSE'
            ELSE 'TOTAL' END AS report_level,
        warehouse_id, category, count(*) AS positions,
        sum(total_inventory_value) AS inventory_value,
        count(*) FILTER (dq_flag_missing_cost OR dq_flag_null_units_on_hand) AS unvalued_positions
    FROM @silver_stock WHERE stock_snapshot_date IS NOT NULL
    GROUP BY stock_snapshot_date, ROLLUP (warehouse_id, category)
)
SELECT l.*, l.inventory_value - p.inventory_value AS value_change
FROM levels l LEFT JOIN levels p ON p.stock_snapshot_date = l.stock_snapshot_date - 1
    AND p.report_level = l.report_level AND p.warehouse_id IS NOT DISTINCT FROM l.warehouse_id
    AND p.category IS NOT DISTINCT FROM l.category
