WITH shipment_days AS (
    SELECT *, @shipping_day - unnest(range(91))::INTEGER AS backlog_date,
        CASE WHEN is_delivered THEN actual_delivery
            WHEN shipment_status_normalized IN ('DELIVERED', 'EXCEPTION')
            THEN ifnull(make_timestamp(epoch_us(event_timestamp))::DATE, ship_date) END AS closes
    FROM @silver_shipping
)
SELECT backlog_date, warehouse_id, carrier_id, count(*) AS open_shipments,
    sum(units_shipped)::BIGINT AS open_units,
    count(*) FILTER (promised_delivery <= backlog_date) AS overdue_shipments
FROM shipment_days
WHERE ship_date <= backlog_date AND (closes IS NULL OR backlog_date < closes) GROUP BY 1, 2, 3
