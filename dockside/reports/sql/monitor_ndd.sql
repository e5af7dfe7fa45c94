SELECT carrier_id, warehouse_id, region, ndd_success_rate_pct, ndd_performance_tier,
    rank() OVER (ORDER BY ndd_success_rate_pct) AS worst_rank
FROM @ndd_success_rates WHERE ndd_total > 0 AND ship_date = @shipping_day - 1
