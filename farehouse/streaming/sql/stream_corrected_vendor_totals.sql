-- Daily totals over each trip's highest revision.
SELECT vendor_id, pickup_datetime::DATE AS pickup_date,
    count(*) AS trip_count,
    count(*) FILTER (revision > 0) AS corrected_trips,
    sum(total_amount) AS revenue
FROM standing_reports
GROUP BY ALL
