WITH judged AS (
    SELECT *, CASE WHEN promised_delivery IS NULL THEN 'NO_PROMISE'
        WHEN delivery_met_promise THEN 'MET' WHEN is_delivered THEN 'LATE'
        ELSE 'NOT_DELIVERED' END AS verdict
    FROM @cleaned_scans
)
SELECT dispute_id, first(carrier_id ORDER BY precedence) AS carrier_id,
    first(promised_delivery ORDER BY precedence) AS promised_delivery,
    first(actual_delivery ORDER BY precedence) AS actual_delivery,
    first(days_late ORDER BY precedence) AS days_late,
    ifnull(arg_min(verdict, precedence) FILTER (_ingested_at <= opened_at), 'NO_RECORD')
        AS verdict_when_opened,
    ifnull(arg_min(verdict, precedence), 'NO_RECORD') AS verdict_now
FROM disputes d LEFT JOIN judged s ON s.shipment_id = upper(trim(d.shipment_id, ' '))
WHERE kind = 'DELIVERY' GROUP BY dispute_id
