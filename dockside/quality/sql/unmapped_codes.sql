WITH scans AS @cleaned_scans, codes AS (
    SELECT 'service_level' AS column_name, service_level_normalized AS code, * FROM scans
    WHERE code NOT IN ('NDD', '2D', 'STANDARD', 'UNKNOWN')
    UNION ALL
    SELECT 'shipment_status', shipment_status_normalized AS code, * FROM scans
    WHERE code NOT IN ('DELIVERED', 'IN_TRANSIT', 'PENDING', 'EXCEPTION', 'UNKNOWN')
)
SELECT column_name, code, carrier_id, count(*) AS row_count,
    count(DISTINCT shipment_id) AS shipments,
    min(_ingestion_date) AS first_seen, max(_ingestion_date) AS last_seen
FROM codes GROUP BY ALL
