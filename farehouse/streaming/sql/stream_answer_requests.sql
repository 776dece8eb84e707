-- The batch job's answers, with when each request came and which model answered it.
SELECT request_id, received_at,
    (SELECT model_version FROM pricing_models WHERE model_alias = 'Production') AS model_version,
    status, predictions
FROM answer_requests JOIN request_bodies USING (request_id)
