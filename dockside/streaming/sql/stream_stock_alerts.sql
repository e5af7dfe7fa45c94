SELECT warehouse_id, sku_id, stock_snapshot_date AS alert_date, alert_tier, units_available,
    suggested_reorder_qty, revenue_at_risk
FROM @judged_snapshots WHERE is_identified
QUALIFY alert_tier <> 'OK'
    AND stock_snapshot_date = max(stock_snapshot_date) OVER (PARTITION BY warehouse_id, sku_id)
