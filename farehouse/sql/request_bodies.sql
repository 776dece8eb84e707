-- Each request once, with the elements of its list of records; null if the payload is no request.
SELECT request_id, received_at,
    CASE WHEN json_type(body, '$.dataframe_records') = 'ARRAY'
        THEN json_extract(body, '$.dataframe_records[*]') END AS records
FROM (SELECT DISTINCT request_id, received_at, try_cast(payload AS JSON) AS body FROM fare_requests)
