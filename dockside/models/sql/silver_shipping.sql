SELECT * EXCLUDE (precedence) FROM @cleaned_scans
QUALIFY precedence = min(precedence) OVER (PARTITION BY shipment_id)
