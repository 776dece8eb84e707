-- The Production model's texts for every request.
WITH answers AS (
    SELECT request_id, list(band_text ORDER BY position) AS texts
    FROM scored_records LEFT JOIN served_band_texts USING (prediction)
    WHERE model_alias = 'Production'
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN records IS NULL THEN 'bad_payload'
        WHEN list_count(texts) < len(texts) THEN 'bad_record' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN coalesce(texts, []) END AS predictions
FROM request_bodies LEFT JOIN answers USING (request_id)
