-- The valid trips of the history, with the derived columns and their grid cells.
SELECT * EXCLUDE (origin, revision, received_at) FROM clean_reports WHERE origin = 'history'
