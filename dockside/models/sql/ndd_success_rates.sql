SELECT * FROM @rates_of_any_date WHERE ship_date >= @shipping_day - 90
