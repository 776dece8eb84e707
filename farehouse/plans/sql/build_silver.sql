-- The silver table without its lineage columns.
SELECT COLUMNS(lambda name: name NOT LIKE '%zone%') FROM silver
