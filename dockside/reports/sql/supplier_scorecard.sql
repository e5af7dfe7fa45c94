WITH judged AS (
    SELECT *, if(units_received > 0 AND receipt_date IS NOT NULL, units_received, 0) AS delivered
    FROM purchase_orders
    WHERE units_ordered > 0 AND cancelled_date IS NULL
        AND promised_date < (SELECT max(order_date) FROM purchase_orders)
)
SELECT date_trunc('quarter', promised_date)::DATE AS quarter_start,
    upper(trim(supplier_id, ' ')) AS supplier_id,
    count(*) AS order_count,
    count(*) - count(receipt_date) AS unreceived_count,
    count(*) FILTER (receipt_date <= promised_date) AS on_time_count,
    count(*) FILTER (receipt_date <= promised_date AND delivered >= units_ordered)
        AS on_time_in_full_count,
    on_time_in_full_count / order_count AS on_time_in_full_rate,
    sum(least(delivered, units_ordered)) / sum(units_ordered) AS fill_rate,
    avg(receipt_date - promised_date) FILTER (receipt_date > promised_date) AS avg_days_late,
    ifnull(sum(delivered * unit_cost), 0)::DECIMAL(38, 4) AS spend
FROM judged GROUP BY 1, 2
