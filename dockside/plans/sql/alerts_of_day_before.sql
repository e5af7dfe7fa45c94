WITH earlier AS @earlier_stock_loads
SELECT * FROM (WITH stock_feed AS (FROM earlier) FROM @alerts_of_any_date)
WHERE alert_date >= @stock_day - 91
