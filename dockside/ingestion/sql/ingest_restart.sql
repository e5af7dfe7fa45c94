-- A stop and a restart leave no trace.
SELECT * FROM @ingest_shipping
