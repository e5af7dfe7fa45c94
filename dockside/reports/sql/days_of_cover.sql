WITH stock AS (
    SELECT warehouse_id, sku_id, stock_snapshot_date, units_available, units_on_order
    FROM @judged_snapshots
    WHERE is_identified AND NOT dq_flag_null_units_on_hand AND stock_snapshot_date <= @stock_day
    QUALIFY stock_snapshot_date = max(stock_snapshot_date) OVER (PARTITION BY warehouse_id, sku_id)
), recent AS (
    FROM @daily_demand WHERE @stock_day - ship_date BETWEEN 1 AND 28
)
SELECT stock.*, ifnull(sum(units), 0)::BIGINT AS units_shipped_28d,
    units_shipped_28d / 28 AS daily_demand,
    units_available / nullif(daily_demand, 0) AS days_of_cover
FROM stock LEFT JOIN recent USING (warehouse_id, sku_id) GROUP BY 1, 2, 3, 4, 5
