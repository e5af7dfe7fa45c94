WITH shipping_feed AS (
    SELECT *, 0 AS _ingestion_date, 0 AS _ingested_at, 0 AS _source_name, 0 AS _run_id
    FROM @scan_shipping_json
)
SELECT * EXCLUDE (folder_date, _ingestion_date, _ingested_at, _source_name, _run_id)
FROM @shipping_batches
