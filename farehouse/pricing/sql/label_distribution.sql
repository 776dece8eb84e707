-- Trips per fare class.
SELECT fare_label, count(*) AS trip_count, p33, p66 FROM labelled_rows GROUP BY ALL
