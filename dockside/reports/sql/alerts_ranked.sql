SELECT warehouse_id, sku_id, alert_date, alert_tier, revenue_at_risk, rank() OVER (
    ORDER BY list_position(['CRITICAL', 'WARNING', 'WATCH', 'OK'], alert_tier), revenue_at_risk DESC
) AS alert_rank
FROM @low_stock_alerts
