WITH events AS (
    FROM @cleaned_scans WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY shipment_id, event_timestamp)
), series AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp)
        - row_number() OVER (
            PARTITION BY shipment_id, shipment_status_normalized ORDER BY event_timestamp
        ) AS island
    FROM events
), spells AS (
    SELECT shipment_id, shipment_status_normalized, island, count(*) AS scans,
        min(event_timestamp) AS started_at
    FROM series GROUP BY ALL
)
SELECT shipment_id, row_number() OVER timeline AS spell_no, shipment_status_normalized, scans,
    started_at, lead(started_at) OVER timeline AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds
FROM spells WINDOW timeline AS (PARTITION BY shipment_id ORDER BY started_at)
