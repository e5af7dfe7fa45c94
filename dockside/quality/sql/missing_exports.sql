WITH exports AS (
    SELECT upper(trim(warehouse_id, ' ')) AS warehouse_id, stock_snapshot_date AS export_date,
        count(DISTINCT upper(trim(sku_id, ' '))) AS listed, min(_ingestion_date) AS loaded_on
    FROM stock_feed WHERE warehouse_id || sku_id IS NOT NULL GROUP BY 1, 2
), senders AS (
    SELECT upper(trim(warehouse_id, ' ')) AS warehouse_id FROM stock_feed
    UNION SELECT upper(trim(warehouse_id, ' ')) FROM warehouse_master
), calendar AS (
    SELECT warehouse_id, unnest(generate_series(
        (SELECT min(_ingestion_date) FROM stock_feed), @stock_day, INTERVAL 1 DAY
    ))::DATE AS export_date
    FROM senders WHERE warehouse_id IS NOT NULL
)
SELECT warehouse_id, export_date, ifnull(listed, 0) AS products,
    max(products) OVER (PARTITION BY warehouse_id ORDER BY export_date ROWS 7 PRECEDING)
        AS most_products,
    loaded_on - export_date AS delay_days,
    CASE WHEN listed IS NULL THEN 'MISSING' WHEN delay_days > 1 THEN 'LATE'
        WHEN 5 * products < 4 * most_products THEN 'PARTIAL' ELSE 'OK' END AS status
FROM calendar LEFT JOIN exports USING (warehouse_id, export_date)
