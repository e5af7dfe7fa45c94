SELECT alert_date, region, alert_tier, count(*) AS alert_count,
    count(*) FILTER (unit_price = 0) AS unpriced_count,
    sum(revenue_at_risk) AS total_revenue_at_risk,
    sum(revenue_at_risk)::DOUBLE
        / nullif(sum(sum(revenue_at_risk)) OVER (PARTITION BY alert_date), 0) AS share_of_day
FROM @low_stock_alerts GROUP BY 1, 2, 3
