-- Per predicted class and tenth of confidence: how sure the Production model was, and how right.
SELECT prediction::INT AS prediction,
    least(floor(confidence * 10), 9) / 10 AS confidence_from,
    count(*) AS trip_count,
    avg(confidence) AS mean_confidence,
    avg((fare_label = prediction)::INT) AS accuracy
FROM scored_trips
WHERE model_alias = 'Production' AND fare_label IS NOT NULL AND prediction IS NOT NULL
GROUP BY ALL
