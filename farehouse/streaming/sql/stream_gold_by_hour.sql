-- The same figures as the batch job writes, without the median.
SELECT * EXCLUDE (median_duration) FROM gold_by_hour
