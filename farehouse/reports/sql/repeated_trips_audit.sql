-- Ids with more than one valid row.
SELECT trip_id,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS variant_count,
    sum(total_amount) AS counted_revenue,
    sum(total_amount) FILTER (place > 1) AS excess_revenue
FROM (
    SELECT trip_id, total_amount, silver AS whole_row,
        row_number() OVER (PARTITION BY trip_id ORDER BY total_amount DESC) AS place
    FROM silver
)
GROUP BY ALL
HAVING count(*) > 1
