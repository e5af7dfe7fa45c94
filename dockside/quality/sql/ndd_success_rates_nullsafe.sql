SELECT rates.* REPLACE (ifnull(dq_excluded_count, 0) AS dq_excluded_shipment_count)
FROM @ndd_success_rates rates
LEFT JOIN @ndd_excluded_shipments left_out
    ON rates.ship_date = left_out.ship_date
    AND rates.service_level_normalized = left_out.service_level_normalized
    AND rates.warehouse_id IS NOT DISTINCT FROM left_out.warehouse_id
    AND rates.carrier_id IS NOT DISTINCT FROM left_out.carrier_id
    AND rates.region IS NOT DISTINCT FROM left_out.region
