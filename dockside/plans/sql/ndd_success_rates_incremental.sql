WITH earlier AS @earlier_shipping_loads,
before AS (WITH shipping_feed AS (FROM earlier) FROM @silver_shipping),
recent AS (FROM @silver_shipping WHERE _ingestion_date >= @shipping_day - 7),
touched AS (
    SELECT DISTINCT
        to_json([ship_date::VARCHAR, warehouse_id, carrier_id, region, service_level_normalized])
    FROM (
        FROM recent
        UNION ALL
        FROM before SEMI JOIN recent ON before.shipment_id IS NOT DISTINCT FROM recent.shipment_id
    )
), versions AS (
    SELECT *, true AS is_new FROM @rates_of_any_date
    UNION ALL
    SELECT *, false FROM @rates_of_day_before
)
SELECT * EXCLUDE (is_new), @shipping_day - if(is_new, 0, 1) AS written_on
FROM versions
WHERE is_new = (
    to_json([ship_date::VARCHAR, warehouse_id, carrier_id, region, service_level_normalized])
    IN (FROM touched)
)
