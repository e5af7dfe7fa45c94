WITH folders AS (
    SELECT 'warehouse_stock' AS feed, folder_date FROM stock_landing
    UNION SELECT 'shipping_events', folder_date FROM shipping_landing
), days AS (
    SELECT folder_date AS process_date FROM folders UNION SELECT max(folder_date) + 1 FROM folders
), stock_feed AS (
    SELECT *, folder_date AS _ingestion_date, 0 AS _ingested_at, 0 AS _source_name, 0 AS _run_id
    FROM @scan_stock_csv
), shipping_feed AS (
    SELECT *, folder_date AS _ingestion_date, 0 AS _ingested_at, 0 AS _source_name, 0 AS _run_id
    FROM @scan_shipping_json
), read AS (
    SELECT 'warehouse_stock' AS feed, folder_date, count(*) AS n FROM stock_feed GROUP BY ALL
    UNION ALL SELECT 'shipping_events', folder_date, count(*) FROM shipping_feed GROUP BY ALL
), kept AS (
    SELECT feed, batch_date AS folder_date, total_rows AS n,
        count(*) FILTER (20 * null_count > total_rows) AS issues
    FROM @batch_null_counts GROUP BY ALL
), loadable AS (
    FROM folders
    EXCEPT SELECT 'warehouse_stock', folder_date FROM @parsed_stock_lines WHERE has_wrong_header
), runs AS (
    SELECT process_date, wanted.feed, folder_date
    FROM (SELECT *, unnest(['warehouse_stock', 'shipping_events']) AS feed FROM days) wanted
    LEFT JOIN folders ON folders.feed = wanted.feed AND folder_date = process_date
    WHERE process_date IS NOT NULL
)
-- The wording of an error is free, so that column is left out.
SELECT process_date, r.feed, r.folder_date IS NULL AS used_fallback,
    if(l.feed IS NULL, 'FAILED', 'SUCCESS') AS status,
    if(l.feed IS NULL, NULL, ifnull(read.n, 0)) AS rows_read,
    if(l.feed IS NULL, NULL, ifnull(kept.n, 0)) AS rows_ingested,
    rows_read - rows_ingested AS duplicates_removed,
    if(l.feed IS NULL, NULL, ifnull(kept.issues, 1)) AS issue_count,
    if(count(l.feed) OVER (PARTITION BY process_date) = 2, 'SUCCESS', 'PARTIAL_FAILURE')
        AS overall_status
FROM runs r
LEFT JOIN loadable l ON l.feed = r.feed AND l.folder_date IS NOT DISTINCT FROM r.folder_date
LEFT JOIN read ON read.feed = r.feed AND read.folder_date IS NOT DISTINCT FROM r.folder_date
LEFT JOIN kept ON kept.feed = r.feed AND kept.folder_date IS NOT DISTINCT FROM r.folder_date
