-- Nulls, NaN, distinct values and range of every raw column.
WITH cells AS (
    UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0' FROM trips)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
), typed AS (
    SELECT column_name, cell.text AS text, cell.kind = 'DOUBLE' AND text LIKE '%nan' AS is_nan,
        CASE WHEN cell.kind IN ('INTEGER', 'BIGINT', 'DOUBLE') AND NOT is_nan
            THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN cell.kind = 'TIMESTAMP' THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT column_name,
    (SELECT count(*) FROM trips) AS row_count,
    (SELECT count(*) FROM trips) - count(text) AS null_count,
    count(*) FILTER (is_nan) AS nan_count,
    count(DISTINCT if(number = 0, '0', text)) FILTER (NOT is_nan) AS distinct_count,
    min(number) AS min_number, max(number) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time
FROM (SELECT column_name FROM (DESCRIBE trips)) LEFT JOIN typed USING (column_name)
GROUP BY column_name
