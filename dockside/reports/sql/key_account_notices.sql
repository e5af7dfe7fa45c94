WITH shipments AS (
    SELECT *, date_trunc('week', ship_date)::DATE AS week_start
    FROM @silver_shipping WHERE promised_delivery IS NOT NULL
), lanes AS (
    SELECT week_start, region, carrier_id,
        (20000 * count(*) FILTER (delivery_met_promise) + count(*)) // (2 * count(*)) / 100
            AS ndd_success_rate_pct
    FROM shipments WHERE service_level_normalized = 'NDD' GROUP BY 1, 2, 3
)
SELECT week_start, region, carrier_id, customer_id, account_manager, ndd_success_rate_pct,
    count(*) AS shipments, count(*) FILTER (NOT delivery_met_promise) AS missed_shipments
FROM shipments JOIN lanes USING (week_start, region, carrier_id)
JOIN (SELECT * EXCLUDE (region) FROM customer_accounts) USING (customer_id)
WHERE is_key_account AND ndd_success_rate_pct < 85 GROUP BY ALL
