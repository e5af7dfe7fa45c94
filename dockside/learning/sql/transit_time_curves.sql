WITH trips AS (
    SELECT carrier_id, service_level_normalized, is_delivered,
        if(shipment_status_normalized = 'DELIVERED', actual_delivery, @shipping_day) - ship_date
            AS transit_days
    FROM @silver_shipping
), followed AS (
    SELECT *, count(*) OVER (
        PARTITION BY carrier_id, service_level_normalized ORDER BY transit_days DESC
    ) AS under_way
    FROM trips WHERE transit_days >= 0
), steps AS (
    SELECT carrier_id, service_level_normalized, transit_days, under_way, count(*) AS delivered
    FROM followed WHERE is_delivered GROUP BY ALL
)
SELECT *, 1 - product(1 - delivered / under_way) OVER (
    PARTITION BY carrier_id, service_level_normalized ORDER BY transit_days
) AS share_delivered
FROM steps
