WITH read AS (
    SELECT * EXCLUDE (folder_date),
        ifnull(folder_date, (SELECT max(folder_date) + 1 FROM shipping_landing)) AS _ingestion_date
    FROM @scan_shipping_json
), shipping_feed AS (
    SELECT *, _ingestion_date AS _ingested_at, 'shipping_events' AS _source_name,
        strftime(_ingestion_date, 'run_%Y%m%d') AS _run_id
    FROM read WHERE _ingestion_date IS NOT NULL
)
SELECT * EXCLUDE (_ingested_at, merge_action) FROM @raw_shipping_upsert
