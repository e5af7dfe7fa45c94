SELECT ship_date, warehouse_id, carrier_id, region, service_level_normalized,
    count(*) - count(promised_delivery - ship_date) AS dq_excluded_count,
    count(*) - count(promised_delivery) AS missing_promise_count,
    count(promised_delivery - ship_date) AS valid_count,
    valid_count = 0 OR warehouse_id || carrier_id || region IS NULL AS is_hidden
FROM @silver_shipping
GROUP BY 1, 2, 3, 4, 5 HAVING dq_excluded_count > 0
