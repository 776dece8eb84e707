-- Per month and vendor: what the feed takes out of the published figures, and what it puts in.
WITH entries AS (
    SELECT false AS added, * FROM silver SEMI JOIN trip_feed USING (trip_id)
    UNION ALL BY NAME
    SELECT true AS added, * FROM standing_reports
)
SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, vendor_id,
    count(*) FILTER (NOT added) AS removed_trips,
    coalesce(sum(total_amount) FILTER (NOT added), 0) AS removed_revenue,
    count(*) FILTER (added) AS added_trips,
    coalesce(sum(total_amount) FILTER (added), 0) AS added_revenue,
    added_revenue - removed_revenue AS revenue_change
FROM entries
GROUP BY 1, 2
