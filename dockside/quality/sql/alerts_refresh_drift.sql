WITH prompt AS (FROM stock_feed WHERE _ingestion_date <= stock_snapshot_date + 1),
early AS (WITH stock_feed AS (FROM prompt) FROM @judged_snapshots)
SELECT f.stock_snapshot_date AS alert_date, ifnull(e.alert_tier, 'UNSEEN') AS early_tier,
    f.alert_tier AS final_tier, count(*) AS positions,
    sum(f.revenue_at_risk - ifnull(e.revenue_at_risk, 0)) AS revenue_change
FROM @judged_snapshots f
LEFT JOIN early e ON e.stock_snapshot_date = f.stock_snapshot_date
    AND e.warehouse_id IS NOT DISTINCT FROM f.warehouse_id
    AND e.sku_id IS NOT DISTINCT FROM f.sku_id
WHERE f.stock_snapshot_date IS NOT NULL AND e.alert_tier IS DISTINCT FROM f.alert_tier
GROUP BY ALL
