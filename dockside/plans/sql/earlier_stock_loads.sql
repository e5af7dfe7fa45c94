SELECT * FROM stock_feed WHERE _ingestion_date < @stock_day
