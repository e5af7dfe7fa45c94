SELECT * FROM shipping_feed WHERE _ingestion_date < @shipping_day
