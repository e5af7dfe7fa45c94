WITH scans AS (
    SELECT shipment_id, event_timestamp AS silent_since,
        bool_or(shipment_status_normalized IN ('DELIVERED', 'EXCEPTION')) AS is_final
    FROM @cleaned_scans WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
), silences AS (
    SELECT *, lead(silent_since) OVER (PARTITION BY shipment_id ORDER BY silent_since)
        AS resumed_at,
        (SELECT max(_ingested_at) FROM shipping_feed) AS clock
    FROM scans
)
SELECT shipment_id, silent_since, resumed_at FROM silences
WHERE NOT is_final AND epoch_us(ifnull(resumed_at, clock)) - epoch_us(silent_since) > 72 * 3600e6
