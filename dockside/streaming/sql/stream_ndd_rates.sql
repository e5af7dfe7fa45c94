SELECT ship_date, warehouse_id, carrier_id, region, COLUMNS('^ndd_')
FROM @rates_of_any_date WHERE service_level_normalized = 'NDD'
