WITH series AS (
    SELECT *, count(*) FILTER (units_available > 0) OVER days AS episode,
        lag(alert_tier) OVER days AS tier_before, lead(stock_snapshot_date) OVER days AS next_date
    FROM @judged_snapshots WHERE is_identified AND NOT dq_flag_null_units_on_hand
    WINDOW days AS (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date)
)
SELECT warehouse_id, sku_id, min(stock_snapshot_date) AS start_date,
    max(stock_snapshot_date) AS end_date, count(*) AS snapshots,
    last(next_date ORDER BY stock_snapshot_date) AS recovered_on,
    first(tier_before ORDER BY stock_snapshot_date) AS prior_tier
FROM series WHERE units_available = 0 GROUP BY warehouse_id, sku_id, episode
