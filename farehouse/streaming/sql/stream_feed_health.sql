-- Rows and distinct reports per hour of arrival and vendor.
SELECT date_trunc('hour', received_at) AS received_hour, vendor_id,
    count(*) AS row_count,
    count(DISTINCT (trip_id, revision)) AS reports,
    count(DISTINCT (trip_id, revision)) FILTER (revision > 0) AS corrections,
    count(DISTINCT (trip_id, revision)) FILTER (len(failed_rules) > 0) AS rejected_reports,
    max(floor(epoch_us(received_at) / 1e6) - floor(epoch_us(dropoff_datetime) / 1e6))
        FILTER (revision = 0 AND len(failed_rules) = 0)::BIGINT AS max_delay_seconds
FROM judged_reports
WHERE origin = 'feed'
GROUP BY ALL
