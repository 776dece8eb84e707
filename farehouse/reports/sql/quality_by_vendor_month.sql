-- Failures per rule for each vendor and month.
SELECT vendor_id, date_trunc('month', pickup_datetime)::DATE AS month_start,
    count(*) AS raw_rows,
    count(*) FILTER ('distance' IN failed_rules) AS bad_distance,
    count(*) FILTER ('passengers' IN failed_rules) AS bad_passengers,
    count(*) FILTER ('total' IN failed_rules) AS bad_total,
    count(*) FILTER ('coordinates' IN failed_rules) AS bad_coordinates,
    count(*) FILTER ('duration' IN failed_rules) AS bad_duration,
    count(*) FILTER (len(failed_rules) > 0) AS rejected_rows,
    rejected_rows / raw_rows AS rejected_share
FROM judged_reports
WHERE origin = 'history'
GROUP BY vendor_id, month_start
