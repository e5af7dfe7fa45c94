SELECT * REPLACE (upper(trim(supplier_id, ' ')) AS supplier_id)
FROM @cleaned_orders WHERE units_ordered > 0 AND cancelled_date IS NULL
