WITH earlier AS @earlier_shipping_loads
SELECT * FROM (WITH shipping_feed AS (FROM earlier) FROM @rates_of_any_date)
WHERE ship_date >= @shipping_day - 91
