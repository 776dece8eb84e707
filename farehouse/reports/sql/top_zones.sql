-- The five busiest cells.
SELECT
    (row_number() OVER (ORDER BY pickup_count DESC, pickup_zone_lat, pickup_zone_lng))::INT
        AS zone_rank,
    *,
    pickup_count / sum(pickup_count) OVER () AS trip_share
FROM gold_by_zone
QUALIFY zone_rank <= 5
ORDER BY zone_rank
