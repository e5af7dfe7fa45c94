-- Percentages are rounded half up in integers: (20000 x + n) // 2n is x of n in hundredths.
WITH shipments AS (
    SELECT *, service_level_normalized = 'NDD' AS is_ndd, shipment_status_normalized AS status,
        count(*) FILTER (promised_delivery IS NULL) OVER (
            PARTITION BY ship_date, warehouse_id, carrier_id, region, service_level_normalized
        ) AS unscorable
    FROM @silver_shipping
)
SELECT ship_date, warehouse_id, carrier_id, region, service_level_normalized,
    count(*) AS total_shipments,
    sum(units_shipped)::BIGINT AS total_units_shipped,
    sum(shipping_cost)::DECIMAL(22, 4) AS total_shipping_cost,
    count(*) FILTER (is_delivered) AS delivered_count,
    count(*) FILTER (status = 'IN_TRANSIT') AS in_transit_count,
    count(*) FILTER (status = 'EXCEPTION') AS exception_count,
    count(*) FILTER (status = 'PENDING') AS pending_count,
    count(*) FILTER (delivery_met_promise) AS on_time_delivered_count,
    count(*) FILTER (is_ndd) AS ndd_total,
    count(*) FILTER (is_ndd AND delivery_met_promise) AS ndd_on_time_count,
    count(*) FILTER (is_ndd AND is_delivered AND days_late > 0) AS ndd_late_count,
    count(*) FILTER (is_ndd AND status = 'EXCEPTION') AS ndd_exception_count,
    avg(days_late) FILTER (days_late > 0) AS avg_days_late,
    max(days_late) AS max_days_late,
    avg(shipping_cost) AS avg_shipping_cost,
    (20000 * ndd_on_time_count + ndd_total) // nullif(2 * ndd_total, 0) / 100
        AS ndd_success_rate_pct,
    (20000 * on_time_delivered_count + count(*)) // (2 * count(*)) / 100 AS on_time_rate_pct,
    (20000 * exception_count + count(*)) // (2 * count(*)) / 100 AS exception_rate_pct,
    (20000 * delivered_count + count(*)) // (2 * count(*)) / 100 AS delivery_rate_pct,
    CASE WHEN ndd_success_rate_pct < 85 THEN 'RED' WHEN ndd_success_rate_pct < 95 THEN 'AMBER'
        WHEN ndd_total > 0 THEN 'GREEN' ELSE 'NO_NDD' END AS ndd_performance_tier,
    if(warehouse_id || carrier_id || region IS NULL, 0, max(unscorable))
        AS dq_excluded_shipment_count
FROM shipments
WHERE ship_date IS NOT NULL AND promised_delivery IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
