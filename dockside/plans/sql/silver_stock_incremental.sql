WITH earlier AS @earlier_stock_loads,
stored AS (WITH stock_feed AS (FROM earlier) FROM @silver_stock)
SELECT *, @stock_day AS written_on FROM @silver_stock WHERE stock_snapshot_date >= @stock_day - 3
UNION ALL
SELECT *, @stock_day - 1 FROM stored WHERE (stock_snapshot_date >= @stock_day - 3) IS NOT TRUE
