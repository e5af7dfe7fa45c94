-- The records that each successful run has read, stamped with the run's scheduled time.
SELECT records.* EXCLUDE (folder_date), process_date AS _ingestion_date,
    timezone('UTC', process_date + INTERVAL 1 HOUR) AS _ingested_at, feed AS _source_name,
    strftime(process_date, 'run_%Y%m%d') AS _run_id
FROM @ingest_run_report runs JOIN @scan_shipping_json records
    ON folder_date IS NOT DISTINCT FROM if(used_fallback, NULL, process_date)
WHERE feed = 'shipping_events' AND status = 'SUCCESS'
