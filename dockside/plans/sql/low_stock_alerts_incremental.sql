FROM (
    SELECT *, @stock_day AS written_on FROM @alerts_of_any_date WHERE alert_date >= @stock_day - 1
    UNION ALL
    SELECT *, @stock_day - 1 FROM @alerts_of_day_before
)
QUALIFY written_on = max(written_on) OVER (PARTITION BY warehouse_id, sku_id, alert_date)
