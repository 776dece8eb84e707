-- The valid rows of the feed, with all revisions and repeats.
SELECT * EXCLUDE (origin) FROM clean_reports WHERE origin = 'feed'
