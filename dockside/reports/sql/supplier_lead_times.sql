SELECT supplier_id, count(*) AS replenishments, avg(lead_days) AS avg_lead_days,
    median(lead_days) AS median_lead_days, max(lead_days) AS max_lead_days
FROM @replenishments GROUP BY ALL
