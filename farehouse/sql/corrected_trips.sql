-- Silver as a full rebuild would give it after the feed's corrections.
SELECT * FROM silver ANTI JOIN trip_feed USING (trip_id)
UNION ALL BY NAME
SELECT * FROM standing_reports
