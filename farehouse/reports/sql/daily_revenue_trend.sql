-- Each vendor's day against its earlier days.
WITH days AS (
    SELECT vendor_id, pickup_datetime::DATE AS pickup_date,
        count(*) AS trip_count, sum(total_amount) AS revenue
    FROM silver
    GROUP BY ALL
), pairs AS (
    SELECT today.*, today.pickup_date - earlier.pickup_date AS age, earlier.revenue AS earned
    FROM days AS today
    JOIN days AS earlier ON today.vendor_id IS NOT DISTINCT FROM earlier.vendor_id
        AND earlier.pickup_date BETWEEN today.pickup_date - 30 AND today.pickup_date
)
SELECT vendor_id, pickup_date, trip_count, revenue,
    sum(earned) FILTER (age < 7) AS revenue_7d,
    sum(earned) FILTER (age < day(pickup_date)) AS revenue_month_to_date,
    revenue / nullif(sum(earned) FILTER (age = 7), 0) AS week_ratio
FROM pairs
GROUP BY vendor_id, pickup_date, trip_count, revenue
