WITH carried AS (
    SELECT *, unnest(range(8)) AS days_carried
    FROM @judged_snapshots WHERE is_identified AND NOT dq_flag_null_units_on_hand
)
SELECT warehouse_id, sku_id, stock_snapshot_date + days_carried::INTEGER AS stock_date,
    units_on_hand, units_available, total_inventory_value, days_carried
FROM carried WHERE stock_date <= @stock_day
QUALIFY days_carried = min(days_carried) OVER (PARTITION BY warehouse_id, sku_id, stock_date)
