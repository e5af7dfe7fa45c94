-- Next-day results per ship date and carrier.
SELECT ship_date, carrier_id, count(*) AS total,
    (20000 * count(*) FILTER (delivery_met_promise) + total) // (2 * total) / 100 AS rate,
    CASE WHEN rate >= 95 THEN 'GREEN' WHEN rate >= 85 THEN 'AMBER' ELSE 'RED' END AS tier
FROM @silver_shipping
WHERE service_level_normalized = 'NDD' AND promised_delivery IS NOT NULL GROUP BY 1, 2
