-- The rows left after each group of rules.
WITH stages AS (
    SELECT unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['raw', 'required', 'valid', 'positive_duration']) AS stage,
        unnest([
            count(*),
            count(seconds + trip_distance + pickup_latitude + pickup_longitude + total_amount),
            count(seconds) FILTER (list_has_all(['duration'], failed_rules)),
            count(*) FILTER (len(failed_rules) = 0)
        ]) AS row_count
    FROM judged_reports
    WHERE origin = 'history'
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS dropped FROM stages
