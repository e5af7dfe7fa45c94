SELECT s.warehouse_id, ifnull(alert_tier, 'NO_COUNT') AS stock_tier, count(*) AS shipments,
    count(*) FILTER (delivery_met_promise) AS on_time_count,
    (20000 * on_time_count + count(*)) // (2 * count(*)) / 100 AS on_time_rate_pct,
    avg(days_late) FILTER (days_late > 0) AS avg_days_late
FROM @silver_shipping s
LEFT JOIN (FROM @judged_snapshots WHERE NOT dq_flag_null_units_on_hand) p
    ON p.warehouse_id = s.warehouse_id AND p.sku_id = s.sku_id AND stock_snapshot_date = ship_date
WHERE ship_date IS NOT NULL AND promised_delivery < @shipping_day GROUP BY 1, 2
