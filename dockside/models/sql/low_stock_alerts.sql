SELECT * FROM @alerts_of_any_date WHERE alert_date >= @stock_day - 90
