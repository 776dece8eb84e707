-- The last quarter of 2024 against that of 2023.
SELECT vendor_id, trip_type,
    count(*) FILTER (pickup_year = 2024) AS trip_count,
    coalesce(sum(total_amount) FILTER (pickup_year = 2024), 0) AS revenue,
    count(*) FILTER (pickup_year = 2023) AS prior_trip_count,
    coalesce(sum(total_amount) FILTER (pickup_year = 2023), 0) AS prior_revenue,
    revenue / nullif(prior_revenue, 0) AS revenue_ratio
FROM silver
WHERE pickup_year IN (2023, 2024) AND pickup_month >= 10
GROUP BY vendor_id, trip_type
