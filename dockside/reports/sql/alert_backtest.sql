WITH counts AS (
    FROM @judged_snapshots WHERE is_identified AND NOT dq_flag_null_units_on_hand
), outlooks AS (
    SELECT warehouse_id, sku_id, c.stock_snapshot_date, c.alert_tier,
        bool_or(later.units_available = 0) AS ran_out
    FROM counts c JOIN counts later USING (warehouse_id, sku_id)
    WHERE later.stock_snapshot_date - c.stock_snapshot_date BETWEEN 1 AND 7
        AND c.units_available > 0 AND c.stock_snapshot_date <= @stock_day - 7
    GROUP BY ALL
), tiers AS (
    SELECT warehouse_id, alert_tier, count(*) AS snapshots, count(*) FILTER (ran_out) AS stockouts
    FROM outlooks GROUP BY ALL
)
SELECT *, (20000 * stockouts + snapshots) // (2 * snapshots) / 100 AS stockout_pct,
    stockouts / nullif(sum(stockouts) OVER (PARTITION BY warehouse_id), 0) AS share_of_stockouts
FROM tiers
