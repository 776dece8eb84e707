-- Each file with its rows and their running total, or why it cannot be read.
WITH files AS (
    SELECT file_path,
        len(split(split_part(file_text, chr(10), 1), ',')) AS header_fields,
        coalesce(file_text, '') = '' AS is_empty,
        count(*) FILTER (sound) AS row_count,
        count(*) FILTER (NOT sound) AS malformed_lines
    FROM trip_files LEFT JOIN delivered_lines USING (file_path)
    GROUP BY ALL
)
SELECT file_path, NOT is_empty AND header_fields = 18 AS readable, row_count, malformed_lines,
    (sum(row_count) OVER (ORDER BY file_path))::BIGINT AS running_rows,
    CASE WHEN is_empty THEN 'the file is empty'
        WHEN header_fields <> 18
        THEN printf('the first line has %d fields instead of 18', header_fields) END AS error
FROM files
