-- The day of the latest stock load.
SELECT max(_ingestion_date) FROM stock_feed
