SELECT alert_tier, count(*) AS alert_count, sum(revenue_at_risk) AS total_revenue_at_risk
FROM @low_stock_alerts WHERE alert_date = @stock_day GROUP BY ALL
