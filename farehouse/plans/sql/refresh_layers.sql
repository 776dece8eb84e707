-- The size of every table after a full refresh.
SELECT * FROM (VALUES
    ('bronze', (SELECT count(*) FROM trips), 21),
    ('silver', (SELECT count(*) FROM silver), 30),
    ('gold_by_hour', (SELECT count(*) FROM gold_by_hour), 10),
    ('gold_by_zone', (SELECT count(*) FROM gold_by_zone), 5),
    ('gold_by_vendor', (SELECT count(*) FROM gold_by_vendor), 7),
    ('gold_temporal_patterns', (SELECT count(*) FROM gold_temporal_patterns), 6),
    ('gold_payment_analysis', (SELECT count(*) FROM gold_payment_analysis), 5),
    ('gold_fact_table', (SELECT count(*) FROM gold_fact_table), 26)
) AS sizes(table_name, row_count, column_count)
