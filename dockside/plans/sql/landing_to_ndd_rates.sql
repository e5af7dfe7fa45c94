WITH shipping_feed AS (SELECT *, _ingestion_date::TIMESTAMP AS _ingested_at FROM @ingest_shipping)
SELECT * FROM @rates_of_any_date
WHERE ship_date >= (SELECT max(folder_date) + 1 FROM shipping_landing) - 90
