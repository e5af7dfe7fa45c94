-- The day of the latest shipping load.
SELECT max(_ingestion_date) FROM shipping_feed
