-- The trips of every file that starts below the limit.
SELECT row_limit, file_path, unnest(trip)
FROM delivered_lines
JOIN (SELECT *, unnest([4000000, 1000]) AS row_limit FROM scan_manifest) USING (file_path)
WHERE sound AND running_rows - row_count < row_limit
