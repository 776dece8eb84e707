-- Payments, amounts and tips per payment type.
SELECT payment_type,
    count(*) AS payment_count,
    avg(total_amount) AS avg_amount,
    avg(tip_amount) AS avg_tip,
    sum(total_amount) AS total_revenue
FROM silver
GROUP BY ALL
