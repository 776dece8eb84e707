-- The five payment methods by month.
WITH folded AS (
    SELECT *, date_trunc('month', pickup_datetime)::DATE AS month_start,
        CASE lower(regexp_extract(payment_type, '^ *([ -~]*?) *$', 1))
            WHEN 'credit' THEN 'Credit' WHEN 'cash' THEN 'Cash'
            WHEN 'no charge' THEN 'No Charge' WHEN 'dispute' THEN 'Dispute'
            ELSE 'Other' END AS payment_method,
        isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0 AS comparable
    FROM silver
)
SELECT month_start, payment_method,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS trip_share,
    sum(total_amount) AS revenue,
    sum(tip_amount) FILTER (comparable) / sum(fare_amount) FILTER (comparable) AS tip_rate
FROM folded
GROUP BY month_start, payment_method
