SELECT timezone('UTC', date_trunc('hour', make_timestamp(epoch_us(event_timestamp)))) AS hour_start,
    carrier_id, shipment_status_normalized, count(DISTINCT (shipment_id, event_timestamp)) AS scans
FROM @cleaned_scans
WHERE shipment_id IS NOT NULL
    AND (epoch_us(_ingested_at) - epoch_us(event_timestamp)) / 3600e6 BETWEEN -24 AND 168
GROUP BY ALL
