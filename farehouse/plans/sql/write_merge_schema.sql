-- The valid feed rows under silver's columns, followed by the two that the feed adds.
SELECT * EXCLUDE (revision, received_at), revision, received_at
FROM (SELECT COLUMNS(lambda name: name NOT LIKE '%zone%') FROM clean_feed)
