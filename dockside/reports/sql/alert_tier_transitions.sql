WITH snapshots AS @judged_snapshots
SELECT a.warehouse_id, a.alert_tier AS from_tier, b.alert_tier AS to_tier, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.warehouse_id, a.alert_tier) AS share_of_from
FROM snapshots a JOIN snapshots b ON a.warehouse_id = b.warehouse_id AND a.sku_id = b.sku_id
    AND a.stock_snapshot_date + 1 = b.stock_snapshot_date
GROUP BY 1, 2, 3
