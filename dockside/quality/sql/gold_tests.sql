WITH tests (model, names, accepted) AS (
    VALUES
        ('low_stock_alerts', ['warehouse_id', 'sku_id', 'alert_date', 'alert_tier',
            'units_available', 'suggested_reorder_qty'], NULL),
        ('low_stock_alerts', ['alert_tier'], ['CRITICAL', 'WARNING', 'WATCH']),
        ('ndd_success_rates', ['ship_date', 'warehouse_id', 'carrier_id',
            'service_level_normalized', 'total_shipments'], NULL),
        ('ndd_success_rates', ['service_level_normalized'], ['NDD', '2D', 'STANDARD', 'UNKNOWN']),
        ('ndd_success_rates', ['ndd_performance_tier'], ['GREEN', 'AMBER', 'RED', 'NO_NDD'])
), gold AS (
    SELECT 'low_stock_alerts' AS model, to_json(alert) AS fields FROM @low_stock_alerts alert
    UNION ALL SELECT 'ndd_success_rates', to_json(rate) FROM @ndd_success_rates rate
), cells AS (
    SELECT model, column_name, if(accepted IS NULL, 'not_null', 'accepted_values') AS test_name,
        json_extract_string(fields, '$.' || column_name) AS cell,
        fields IS NOT NULL AND if(accepted IS NULL, cell IS NULL, NOT list_contains(accepted, cell))
            AS fails
    FROM (SELECT *, unnest(names) AS column_name FROM tests) LEFT JOIN gold USING (model)
)
SELECT model, column_name, test_name, count(*) FILTER (fails) AS failures,
    count(DISTINCT cell) FILTER (fails) AS bad_value_count,
    if(failures = 0, 'PASS', 'FAIL') AS status
FROM cells GROUP BY 1, 2, 3
