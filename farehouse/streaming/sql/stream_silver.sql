-- The same rows as the batch job writes.
SELECT * FROM build_silver
