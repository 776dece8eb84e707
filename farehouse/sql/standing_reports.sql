-- Each reported trip's highest revision, once, if that revision is valid.
SELECT DISTINCT *
FROM clean_feed
SEMI JOIN (SELECT trip_id, max(revision) AS revision FROM trip_feed GROUP BY ALL)
    USING (trip_id, revision)
