-- The account of layers that are sound.
WITH raw AS (
    SELECT 'warehouse_stock' AS feed, _ingestion_date AS load_date, count(*) AS raw_rows
    FROM stock_feed GROUP BY ALL
    UNION ALL
    SELECT 'shipping_events', _ingestion_date, count(*) FROM shipping_feed GROUP BY ALL
), silver AS (
    SELECT 'warehouse_stock' AS feed, _ingestion_date AS load_date,
        @stock_day - stock_snapshot_date AS age,
        alert_tier <> 'OK' OR greatest(*COLUMNS('^dq_flag_')) AS passes
    FROM @judged_snapshots
    UNION ALL
    SELECT 'shipping_events', _ingestion_date, @shipping_day - ship_date,
        promised_delivery IS NOT NULL
    FROM @silver_shipping
)
SELECT feed, load_date, raw_rows,
    raw_rows - count(passes) AS superseded,
    count(passes) FILTER (age IS NULL) AS undated,
    count(*) FILTER (age > 90) AS beyond_horizon,
    count(*) FILTER (age <= 90 AND NOT passes) AS filtered_out,
    count(*) FILTER (age <= 90 AND passes) AS in_gold,
    0::BIGINT AS lost,
    0::BIGINT AS unexpected
FROM raw LEFT JOIN silver USING (feed, load_date) GROUP BY 1, 2, 3
