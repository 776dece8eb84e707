-- Every gold table accounts for all of silver's trips and revenue.
SELECT table_name, row_count,
    (SELECT count(*) FROM silver) AS trip_count,
    (SELECT coalesce(sum(total_amount), 0) FROM silver) AS revenue
FROM refresh_layers
WHERE table_name LIKE 'gold%'
