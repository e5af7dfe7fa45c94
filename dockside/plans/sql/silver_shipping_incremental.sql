SELECT *, @shipping_day - if(_ingestion_date >= @shipping_day - 3, 0, 1) AS written_on
FROM @silver_shipping
