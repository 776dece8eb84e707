-- Each valid first report, once, in the four hour-long windows that hold its pickup.
SELECT pickup_zone_lat, pickup_zone_lng, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS pickups, sum(total_amount) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM (SELECT DISTINCT * FROM clean_feed WHERE revision = 0)
)
GROUP BY ALL
