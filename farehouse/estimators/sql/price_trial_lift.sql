-- Bookings and revenue at each tried price against the normal fare in the same cell and hour.
WITH sound AS (
    SELECT DISTINCT * FROM price_trials
    WHERE COLUMNS(*) IS NOT NULL AND price_factor BETWEEN 0.5 AND 2 AND quotes > 0
      AND bookings BETWEEN 0 AND quotes AND pickup_hour BETWEEN 0 AND 23
      AND (pickup_zone_lat != 0 OR pickup_zone_lng != 0)
), pooled AS (
    SELECT pickup_zone_lat, pickup_zone_lng, pickup_hour, price_factor,
           count(*) AS n, sum(quotes) AS q, sum(bookings) AS b
    FROM sound GROUP BY ALL
), periods AS (
    SELECT CASE WHEN pickup_hour <= 5 THEN 'Night' WHEN pickup_hour <= 9 THEN 'Morning_Rush'
                WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening_Rush' ELSE 'Off_Peak' END AS time_period,
           t.price_factor, sum(t.n)::BIGINT AS trial_count, sum(t.q)::BIGINT AS quotes,
           sum(t.b)::BIGINT AS bookings, sum(t.q * c.b / c.q) AS expected_bookings,
           sum(c.b * (t.q / c.q) ** 2) AS v
    FROM pooled t JOIN pooled c USING (pickup_zone_lat, pickup_zone_lng, pickup_hour)
    WHERE c.price_factor = 1 AND t.price_factor != 1
    GROUP BY ALL
)
SELECT * EXCLUDE (v), bookings / nullif(expected_bookings, 0) - 1 AS booking_lift,
       price_factor * (booking_lift + 1) - 1 AS revenue_lift,
       (revenue_lift + 1) * sqrt(1 / nullif(bookings, 0) + v / nullif(expected_bookings, 0) ** 2)
           AS revenue_lift_error
FROM periods
