WITH old AS (FROM @alerts_of_day_before WHERE alert_date >= @stock_day - 90),
new AS @low_stock_alerts,
gone AS (FROM old EXCEPT FROM new),
come AS (FROM new EXCEPT FROM old)
SELECT coalesce(o.warehouse_id, n.warehouse_id) AS warehouse_id,
    coalesce(o.sku_id, n.sku_id) AS sku_id, coalesce(o.alert_date, n.alert_date) AS alert_date,
    CASE WHEN o.alert_tier IS NULL THEN 'INSERT' WHEN n.alert_tier IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS change_type,
    o.alert_tier AS old_tier, n.alert_tier AS new_tier,
    o.revenue_at_risk AS old_revenue_at_risk, n.revenue_at_risk AS new_revenue_at_risk
FROM gone o FULL JOIN come n ON o.alert_date = n.alert_date
    AND o.warehouse_id IS NOT DISTINCT FROM n.warehouse_id
    AND o.sku_id IS NOT DISTINCT FROM n.sku_id
