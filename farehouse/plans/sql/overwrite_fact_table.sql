-- The history's months after the first two writes, and only the feed's after the third.
SELECT write_no, pickup_year, pickup_month, write_no <> 2 AS accepted,
    count(*) AS row_count, sum(total_amount) AS revenue
FROM (SELECT *, unnest(if(origin = 'history', [1, 2], [3])) AS write_no FROM clean_reports)
GROUP BY ALL
