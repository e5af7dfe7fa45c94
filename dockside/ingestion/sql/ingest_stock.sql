WITH read AS (
    SELECT * EXCLUDE (folder_date),
        ifnull(folder_date, (SELECT max(folder_date) + 1 FROM stock_landing)) AS _ingestion_date
    FROM @scan_stock_csv records
    WHERE NOT EXISTS (
        FROM @parsed_stock_lines lines
        WHERE has_wrong_header AND lines.folder_date IS NOT DISTINCT FROM records.folder_date
    )
), stock_feed AS (
    SELECT *, _ingestion_date AS _ingested_at, 'warehouse_stock' AS _source_name,
        strftime(_ingestion_date, 'run_%Y%m%d') AS _run_id
    FROM read WHERE _ingestion_date IS NOT NULL
)
SELECT * EXCLUDE (_ingested_at, merge_action) FROM @raw_stock_upsert
