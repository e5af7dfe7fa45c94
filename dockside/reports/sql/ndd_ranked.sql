SELECT ship_date, warehouse_id, carrier_id, region, service_level_normalized, ndd_success_rate_pct,
    rank() OVER (ORDER BY ship_date DESC, ndd_success_rate_pct NULLS FIRST) AS report_rank
FROM @ndd_success_rates
